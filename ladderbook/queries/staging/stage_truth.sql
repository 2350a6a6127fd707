SELECT * REPLACE (
    accident_year::INT AS accident_year,
    ultimate_loss::DECIMAL(18, 2) AS ultimate_loss,
    make_timestamp(epoch_us(created_at)) AS created_at
)
FROM claims_truth

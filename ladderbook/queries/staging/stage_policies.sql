SELECT * REPLACE (
    annual_premium::DECIMAL(18, 2) AS annual_premium,
    active_years::INT AS active_years,
    make_timestamp(epoch_us(created_at)) AS created_at
)
FROM policies

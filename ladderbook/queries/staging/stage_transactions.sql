SELECT *, (paid_amount + case_reserve_change)::DECIMAL(18, 2) AS incurred_change
FROM (
    SELECT transaction_id, claim_id, line_of_business, accident_year::INT AS accident_year,
        transaction_date, transaction_year::INT AS transaction_year, transaction_type,
        paid_amount::DECIMAL(18, 2) AS paid_amount,
        case_reserve_change::DECIMAL(18, 2) AS case_reserve_change,
        make_timestamp(epoch_us(created_at)) AS created_at
    FROM claim_transactions
)

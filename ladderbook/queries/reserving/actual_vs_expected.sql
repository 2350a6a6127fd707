WITH earlier_ledger AS (
    FROM claim_transactions
    WHERE transaction_year < (SELECT max(transaction_year) FROM claim_transactions)
),
predicted AS (
    WITH claim_transactions AS (FROM earlier_ledger)
    SELECT t.line_of_business, t.measure, accident_year, from_age,
        cumulative_amount AS opening_amount,
        (cumulative_amount * (ata_factor - 1))::DECIMAL(18, 2) AS expected_amount
    FROM $loss_triangle t
    JOIN $development_factors f ON f.line_of_business = t.line_of_business
        AND f.measure = t.measure AND f.from_age = t.development_age
    WHERE is_latest_diagonal AND NOT is_tail
)
SELECT p.*, a.incremental_amount AS actual_amount,
    (a.incremental_amount - expected_amount)::DECIMAL(18, 2) AS deviation
FROM predicted p
JOIN $loss_triangle a ON a.line_of_business = p.line_of_business AND a.measure = p.measure
    AND a.accident_year = p.accident_year AND a.development_age = p.from_age + 1

WITH whole_ledger AS (FROM claim_transactions),
last_year AS (SELECT max(transaction_year) AS transaction_year FROM whole_ledger),
known AS (
    SELECT t.*, year(c.report_date) AS report_year
    FROM whole_ledger t
    JOIN $latest_claims c USING (claim_id)
    WHERE t.accident_year <= t.transaction_year AND year(c.report_date) <= t.transaction_year
),
-- A row with nothing but a year sets the valuation year.
report_year_factors AS (
    WITH claim_transactions AS (
        SELECT * REPLACE (report_year AS accident_year) FROM known
        UNION ALL BY NAME FROM last_year
    )
    FROM $development_factors WHERE measure = 'incurred'
),
development AS (
    SELECT f.line_of_business, k.accident_year,
        sum((paid_amount::DECIMAL(18, 2) + case_reserve_change::DECIMAL(18, 2))
            * (cdf_to_ultimate - 1)) AS amount
    FROM known k
    JOIN report_year_factors f ON f.line_of_business IN (k.line_of_business, 'All lines')
        AND f.from_age = (FROM last_year) - k.report_year + 1
    GROUP BY ALL
)
SELECT line_of_business, r.accident_year, ibnr_reserve,
    coalesce(amount, 0)::DECIMAL(18, 2) AS known_development,
    (ibnr_reserve - known_development)::DECIMAL(18, 2) AS unreported_reserve
FROM $chain_ladder_reserve r
LEFT JOIN development USING (line_of_business, accident_year)
WHERE method = 'incurred'

-- In each ledger, a row with nothing but a year sets the valuation year.
WITH prior_ledger AS (
    FROM prior_transactions WHERE transaction_year <= 2022
    UNION ALL BY NAME SELECT 2022 AS transaction_year
),
restated_ledger AS (
    FROM claim_transactions WHERE transaction_year <= 2022
    UNION ALL BY NAME SELECT 2022 AS transaction_year
),
current_ledger AS (
    FROM claim_transactions WHERE transaction_year <= 2025
    UNION ALL BY NAME SELECT 2025 AS transaction_year
),
a AS (WITH claim_transactions AS (FROM prior_ledger) FROM $chain_ladder_reserve),
b AS (WITH claim_transactions AS (FROM restated_ledger) FROM $chain_ladder_reserve),
c AS (WITH claim_transactions AS (FROM current_ledger) FROM $chain_ladder_reserve),
new_factors AS (WITH claim_transactions AS (FROM current_ledger) FROM $development_factors),
h AS (
    SELECT b.line_of_business, method, accident_year,
        if(method = 'paid', paid_to_date, incurred_to_date) * f.cdf_to_ultimate AS ultimate_loss
    FROM b
    JOIN new_factors f ON f.line_of_business = b.line_of_business AND f.measure = b.method
        AND f.from_age = b.age_at_valuation
),
ultimates AS (
    SELECT line_of_business, method, accident_year,
        coalesce(a.ultimate_loss, 0)::DECIMAL(18, 2) AS prior_ultimate,
        coalesce(b.ultimate_loss, 0)::DECIMAL(18, 2) AS restated_ultimate,
        coalesce(c.ultimate_loss, 0)::DECIMAL(18, 2) AS current_ultimate,
        coalesce(h.ultimate_loss, 0)::DECIMAL(18, 2) AS refactored
    FROM a
    FULL JOIN b USING (line_of_business, method, accident_year)
    FULL JOIN c USING (line_of_business, method, accident_year)
    FULL JOIN h USING (line_of_business, method, accident_year)
)
SELECT * EXCLUDE (refactored),
    (restated_ultimate - prior_ultimate)::DECIMAL(18, 2) AS data_change,
    (refactored - restated_ultimate)::DECIMAL(18, 2) AS factor_change,
    if(accident_year <= 2022, current_ultimate - refactored, 0)::DECIMAL(18, 2) AS experience_change,
    if(accident_year > 2022, current_ultimate - refactored, 0)::DECIMAL(18, 2) AS new_year_change
FROM ultimates

WITH bounds AS $valuation_bounds,
lines AS (SELECT line_of_business FROM claim_transactions UNION SELECT 'All lines'),
years AS (
    SELECT line_of_business, (SELECT valuation_year FROM bounds) AS valuation_year,
        unnest((SELECT generate_series(first_accident_year, valuation_year) FROM bounds))::INT
            AS accident_year
    FROM lines
)
SELECT *, unnest(generate_series(accident_year, valuation_year))::INT AS transaction_year
FROM years

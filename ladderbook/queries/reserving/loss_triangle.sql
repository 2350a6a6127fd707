SELECT line_of_business, measure, accident_year, development_age,
    12 * development_age AS development_months, calendar_year, incremental_amount,
    (sum(incremental_amount) OVER ages)::DECIMAL(18, 2) AS cumulative_amount,
    calendar_year = valuation_year AS is_latest_diagonal, valuation_year
FROM $claim_development
WINDOW ages AS (PARTITION BY line_of_business, measure, accident_year ORDER BY calendar_year)

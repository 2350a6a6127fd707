WITH amounts AS $stack_measures,
booked AS (
    SELECT * FROM amounts
    UNION ALL
    SELECT * REPLACE ('All lines' AS line_of_business) FROM amounts
),
grid AS (
    SELECT *, transaction_year - accident_year + 1 AS development_age,
        unnest(['paid', 'incurred']) AS measure
    FROM $development_spine
)
SELECT line_of_business, measure, accident_year, development_age, transaction_year AS calendar_year,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS incremental_amount, valuation_year
FROM grid
LEFT JOIN booked USING (line_of_business, measure, accident_year, development_age)
GROUP BY ALL

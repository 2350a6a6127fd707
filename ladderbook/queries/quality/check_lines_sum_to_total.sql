WITH triangle AS $loss_triangle,
lines AS (
    SELECT measure, accident_year, development_age,
        sum(cumulative_amount)::DECIMAL(18, 2) AS sum_of_lines
    FROM triangle
    WHERE line_of_business <> 'All lines'
    GROUP BY ALL
)
SELECT measure, accident_year, development_age, cumulative_amount, sum_of_lines
FROM (FROM triangle WHERE line_of_business = 'All lines')
FULL JOIN lines USING (measure, accident_year, development_age)
WHERE cumulative_amount IS DISTINCT FROM sum_of_lines

SELECT line_of_business, measure, accident_year, development_age AS from_age,
    cumulative_amount AS from_amount, lead(cumulative_amount) OVER ages AS to_amount
FROM $loss_triangle
WHERE line_of_business IS NOT NULL
WINDOW ages AS (PARTITION BY line_of_business, measure, accident_year ORDER BY calendar_year)
QUALIFY to_amount IS NOT NULL

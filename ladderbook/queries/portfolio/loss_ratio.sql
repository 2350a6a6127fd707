WITH losses AS (
    SELECT line_of_business AS line, accident_year AS year, sum(incurred_change) AS amount
    FROM $stage_transactions
    GROUP BY ALL
),
earned AS (
    SELECT line_of_business AS line, earned_year AS year, sum(earned_premium) AS amount
    FROM $stage_premiums
    GROUP BY ALL
)
SELECT coalesce(l.line, e.line) AS line_of_business, coalesce(l.year, e.year) AS experience_year,
    coalesce(l.amount, 0)::DECIMAL(18, 2) AS incurred_loss,
    coalesce(e.amount, 0)::DECIMAL(18, 2) AS earned_premium,
    incurred_loss::DOUBLE / nullif(earned_premium, 0) AS loss_ratio
FROM losses l
FULL JOIN earned e ON l.line IS NOT DISTINCT FROM e.line AND l.year IS NOT DISTINCT FROM e.year

WITH increments AS (
    SELECT measure AS part, accident_year, development_age AS age, sum(amount) AS amount
    FROM $stack_measures
    WHERE development_age BETWEEN 1 AND 2026 - accident_year
    GROUP BY ALL
)
SELECT part AS measure, accident_year, age::INT AS age_at_valuation,
    amount::DECIMAL(18, 2) AS latest_amount, cdf AS cdf_to_ultimate, amount * cdf AS ultimate_loss
FROM $projection_without_tail

WITH increments AS (
    SELECT line_of_business AS part, accident_year, year(report_date) - accident_year + 1 AS age,
        count(*) AS amount
    FROM $latest_claims
    WHERE line_of_business IS NOT NULL AND year(report_date) BETWEEN accident_year AND 2025
    GROUP BY ALL
)
SELECT part AS line_of_business, accident_year, amount::BIGINT AS reported_claims,
    cdf AS cdf_to_ultimate, amount * cdf AS ultimate_claims,
    amount * cdf - amount AS unreported_claims
FROM $projection_without_tail

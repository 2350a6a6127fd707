WITH reported AS (
    SELECT line_of_business, state, count(*) AS claims FROM $latest_claims GROUP BY ALL
),
covered AS (
    SELECT line_of_business, state,
        sum(exposure_end_date - effective_date + 1) FILTER (exposure_end_date >= effective_date)
            AS days
    FROM $latest_policies
    GROUP BY ALL
)
SELECT coalesce(r.line_of_business, c.line_of_business) AS line_of_business,
    coalesce(r.state, c.state) AS state, coalesce(r.claims, 0) AS claim_count,
    coalesce(days, 0) / 365 AS exposure_years, claim_count / nullif(exposure_years, 0) AS frequency
FROM reported r
FULL JOIN covered c
    ON r.line_of_business IS NOT DISTINCT FROM c.line_of_business
    AND r.state IS NOT DISTINCT FROM c.state

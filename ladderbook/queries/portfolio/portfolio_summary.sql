WITH facts AS (
    SELECT line_of_business, state, earned_year AS experience_year, earned_premium, earned_days
    FROM $stage_premiums
    UNION ALL BY NAME
    SELECT line_of_business, state, accident_year AS experience_year, claim_id, incurred_to_date
    FROM $latest_claims
    LEFT JOIN $claim_balances USING (claim_id)
)
SELECT *, incurred_loss::DOUBLE / nullif(earned_premium, 0) AS loss_ratio,
    claim_count / nullif(exposure_years, 0) AS frequency,
    incurred_loss::DOUBLE / nullif(claim_count, 0) AS severity
FROM (
    SELECT line_of_business, state, experience_year, grouping(line_of_business) = 1 AS all_lines,
        grouping(state) = 1 AS all_states, grouping(experience_year) = 1 AS all_years,
        coalesce(sum(earned_premium), 0)::DECIMAL(18, 2) AS earned_premium,
        coalesce(sum(earned_days), 0) / 365 AS exposure_years, count(claim_id) AS claim_count,
        coalesce(sum(incurred_to_date), 0)::DECIMAL(18, 2) AS incurred_loss
    FROM facts
    GROUP BY CUBE (line_of_business, state, experience_year)
    HAVING count(*) > 0
)

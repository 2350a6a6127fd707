WITH losses AS (FROM $latest_claims LEFT JOIN $claim_balances USING (claim_id))
SELECT *, incurred_loss::DOUBLE / nullif(earned_premium, 0) AS loss_ratio
FROM (
    SELECT y.policy_id, year_index, start_date, exposure_days,
        (annual_premium::DOUBLE * exposure_days / 365)::DECIMAL(18, 2) AS earned_premium,
        count(claim_id) AS claim_count,
        coalesce(sum(incurred_to_date), 0)::DECIMAL(18, 2) AS incurred_loss
    FROM $policy_years y
    JOIN $latest_policies p ON p.policy_id = y.policy_id
    LEFT JOIN losses l ON l.policy_id = y.policy_id
        AND accident_date BETWEEN start_date AND end_date
    GROUP BY ALL
)

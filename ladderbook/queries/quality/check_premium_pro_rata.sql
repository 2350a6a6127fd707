SELECT policy_id, premium_rows, earned_total, (owed::DOUBLE / 365)::DECIMAL(18, 2) AS expected_total
FROM (
    SELECT policy_id, annual_premium * (exposure_end_date - effective_date + 1) AS owed,
        count(premium_id) AS premium_rows,
        coalesce(sum(earned_premium), 0)::DECIMAL(18, 2) AS earned_total
    FROM $latest_policies
    LEFT JOIN $stage_premiums USING (policy_id)
    GROUP BY ALL
)
WHERE abs(earned_total::DECIMAL(30, 2) * 365 - owed) > 3.65 * premium_rows

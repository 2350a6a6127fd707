SELECT DISTINCT premium_id, violation
FROM (
    SELECT premium_id, earned_period < date_trunc('month', effective_date) AS month_before_cover,
        earned_period > exposure_end_date AS month_after_cover,
        earned_premium <= 0 AS premium_not_positive, earned_days < 1 AS no_earned_days
    FROM $stage_premiums
    LEFT JOIN $latest_policies USING (policy_id)
) UNPIVOT (is_broken FOR violation IN (COLUMNS(* EXCLUDE (premium_id))))
WHERE is_broken

SELECT DISTINCT policy_id, violation
FROM (
    SELECT policy_id, exposure_end_date < effective_date AS end_before_start,
        exposure_end_date > DATE '2025-12-31' AS end_after_horizon,
        active_years < 1 AS no_active_year,
        is_lapsed = false AND exposure_end_date < DATE '2025-12-31' AS unlapsed_ends_early,
        annual_premium <= 0 AS premium_not_positive
    FROM $stage_policies
) UNPIVOT (is_broken FOR violation IN (COLUMNS(* EXCLUDE (policy_id))))
WHERE is_broken

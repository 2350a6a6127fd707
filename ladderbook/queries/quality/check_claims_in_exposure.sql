SELECT DISTINCT claim_id, violation
FROM (
    SELECT claim_id, accident_date < effective_date AS accident_before_cover,
        accident_date > exposure_end_date AS accident_after_cover,
        accident_year <> year(accident_date) AS wrong_accident_year,
        report_date < accident_date AS report_before_accident,
        ultimate_loss <= 0 AS loss_not_positive
    FROM $stage_truth
    LEFT JOIN $latest_policies USING (policy_id)
) UNPIVOT (is_broken FOR violation IN (COLUMNS(* EXCLUDE (claim_id))))
WHERE is_broken

WITH early_images AS (FROM policy_changes WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
earlier AS (
    WITH policy_changes AS (FROM early_images)
    SELECT * EXCLUDE (version_no, is_current) FROM $policy_dimension_scd2
),
later AS (SELECT * EXCLUDE (version_no, is_current) FROM $policy_dimension_scd2)
SELECT policy_id, valid_from, action, valid_to, policy_holder_id, line_of_business, state,
    annual_premium, is_lapsed
FROM (
    SELECT *, 'insert' AS action FROM later ANTI JOIN earlier USING (policy_id, valid_from)
    UNION ALL
    SELECT *, 'delete' FROM earlier ANTI JOIN later USING (policy_id, valid_from)
    UNION ALL
    SELECT *, 'update'
    FROM (FROM later EXCEPT FROM earlier) SEMI JOIN earlier USING (policy_id, valid_from)
)

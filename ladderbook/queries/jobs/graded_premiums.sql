SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY premium_id ORDER BY created_at DESC) > 1
            THEN 'duplicate'
        WHEN policy_id IS NULL OR earned_days IS NULL OR earned_premium IS NULL
            OR line_of_business IS NULL THEN 'missing_value'
        WHEN line_of_business NOT IN $accepted_lines THEN 'unknown_value'
        WHEN policy_id NOT IN (SELECT policy_id FROM $graded_policies WHERE outcome = 'kept')
            THEN 'orphan'
        ELSE 'kept'
    END AS outcome
FROM premiums

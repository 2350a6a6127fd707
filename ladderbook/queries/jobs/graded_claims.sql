SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC) > 1 THEN 'duplicate'
        WHEN policy_id IS NULL OR report_date IS NULL OR line_of_business IS NULL OR status IS NULL
            THEN 'missing_value'
        WHEN line_of_business NOT IN $accepted_lines OR status NOT IN ('Open', 'Closed', 'Reopened')
            THEN 'unknown_value'
        WHEN policy_id NOT IN (SELECT policy_id FROM $graded_policies WHERE outcome = 'kept')
            THEN 'orphan'
        ELSE 'kept'
    END AS outcome
FROM claims

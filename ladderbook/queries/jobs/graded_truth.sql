SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC) > 1 THEN 'duplicate'
        WHEN policy_id IS NULL OR report_date IS NULL OR line_of_business IS NULL
            OR is_reported IS NULL OR ultimate_loss IS NULL THEN 'missing_value'
        WHEN line_of_business NOT IN $accepted_lines THEN 'unknown_value'
        ELSE 'kept'
    END AS outcome
FROM claims_truth

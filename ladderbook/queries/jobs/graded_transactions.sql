SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) > 1
            THEN 'duplicate'
        WHEN claim_id IS NULL OR transaction_type IS NULL OR paid_amount IS NULL
            OR case_reserve_change IS NULL OR accident_year IS NULL OR line_of_business IS NULL
            THEN 'missing_value'
        WHEN line_of_business NOT IN $accepted_lines
            OR transaction_type NOT IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN') THEN 'unknown_value'
        WHEN claim_id NOT IN (SELECT claim_id FROM $graded_claims WHERE outcome = 'kept')
            THEN 'orphan'
        ELSE 'kept'
    END AS outcome
FROM claim_transactions

FROM (
    SELECT 'claims' AS table_name, 'claim_id' AS column_name, claim_id AS record_id,
        claim_id AS missing_id
    FROM claims ANTI JOIN claims_truth USING (claim_id)
    UNION ALL
    SELECT 'claims', 'policy_id', claim_id, policy_id
    FROM claims ANTI JOIN policies USING (policy_id)
    UNION ALL
    SELECT 'claim_transactions', 'claim_id', transaction_id, claim_id
    FROM claim_transactions ANTI JOIN claims USING (claim_id)
    UNION ALL
    SELECT 'premiums', 'policy_id', premium_id, policy_id
    FROM premiums ANTI JOIN policies USING (policy_id)
)
WHERE missing_id IS NOT NULL

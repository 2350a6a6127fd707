-- Every required value of every source row, and whether it is null.
SELECT 'policies' AS table_name, policy_id AS record_id,
    unnest(['policy_id', 'line_of_business', 'effective_date', 'exposure_end_date']) AS column_name,
    unnest([policy_id IS NULL, line_of_business IS NULL, effective_date IS NULL,
        exposure_end_date IS NULL]) AS is_null
FROM policies
UNION ALL
SELECT 'premiums', premium_id, unnest(['premium_id', 'policy_id', 'earned_premium']),
    unnest([premium_id IS NULL, policy_id IS NULL, earned_premium IS NULL])
FROM premiums
UNION ALL
SELECT 'claims', claim_id, unnest(['claim_id', 'policy_id', 'accident_year']),
    unnest([claim_id IS NULL, policy_id IS NULL, accident_year IS NULL])
FROM claims
UNION ALL
SELECT 'claim_transactions', transaction_id,
    unnest(['transaction_id', 'claim_id', 'paid_amount', 'case_reserve_change']),
    unnest([transaction_id IS NULL, claim_id IS NULL, paid_amount IS NULL,
        case_reserve_change IS NULL])
FROM claim_transactions
UNION ALL
SELECT 'claims_truth', claim_id, unnest(['claim_id', 'ultimate_loss']),
    unnest([claim_id IS NULL, ultimate_loss IS NULL])
FROM claims_truth

SELECT *, count(*) AS row_count
FROM (
    SELECT 'policies' AS table_name, outcome FROM $graded_policies
    UNION ALL SELECT 'premiums', outcome FROM $graded_premiums
    UNION ALL SELECT 'claims', outcome FROM $graded_claims
    UNION ALL SELECT 'claim_transactions', outcome FROM $graded_transactions
    UNION ALL SELECT 'claims_truth', outcome FROM $graded_truth
)
GROUP BY ALL

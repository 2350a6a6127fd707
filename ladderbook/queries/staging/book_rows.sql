-- Every row of the five tables, with its id, year and main amount.
SELECT 'policies' AS table_name, policy_id AS id, NULL::INT AS folder_year,
    annual_premium AS amount, created_at, 10 AS source_columns
FROM $stage_policies
UNION ALL
SELECT 'premiums', premium_id, earned_year, earned_premium, created_at, 9 FROM $stage_premiums
UNION ALL
SELECT 'claims', claim_id, accident_year, NULL, created_at, 10 FROM $stage_claims
UNION ALL
SELECT 'claim_transactions', transaction_id, transaction_year, incurred_change, created_at, 10
FROM $stage_transactions
UNION ALL
SELECT 'claims_truth', claim_id, accident_year, ultimate_loss, created_at, 9 FROM $stage_truth

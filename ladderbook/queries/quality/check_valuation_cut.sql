WITH reported AS (SELECT claim_id FROM claims_truth WHERE is_reported)
SELECT 'report_after_valuation' AS violation, claim_id AS record_id
FROM claims
WHERE year(report_date) > 2025
UNION
SELECT 'transaction_after_valuation', transaction_id
FROM claim_transactions
WHERE year(transaction_date) > 2025
UNION
SELECT 'claim_not_reported_in_truth', claim_id FROM claims ANTI JOIN reported USING (claim_id)
UNION
SELECT 'reported_truth_without_claim', claim_id FROM reported ANTI JOIN claims USING (claim_id)

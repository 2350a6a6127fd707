SELECT 'claims' AS table_name, claim_id, NULL::BIGINT AS transaction_id, report_date AS event_date
FROM claims
WHERE year(report_date) <= 2023
UNION ALL
SELECT 'claim_transactions', claim_id, transaction_id, transaction_date
FROM claim_transactions
WHERE year(transaction_date) <= 2023

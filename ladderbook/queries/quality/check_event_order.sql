SELECT transaction_id, accident_date, report_date, transaction_date
FROM claim_transactions
JOIN claims USING (claim_id)
WHERE report_date NOT BETWEEN accident_date AND transaction_date

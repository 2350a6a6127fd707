SELECT e.transaction_id, feed_id, e.claim_id, e.transaction_date,
    year(e.transaction_date)::INT AS transaction_year, e.transaction_type, e.paid_amount,
    e.case_reserve_change, e.accident_year, e.line_of_business
FROM $ledger_feed_ingest e
JOIN ledger_feed USING (feed_id)
WHERE reject_reason IS NULL
    AND e.transaction_id NOT IN (SELECT transaction_id FROM claim_transactions)
QUALIFY row_number() OVER (PARTITION BY e.transaction_id ORDER BY batch_date, feed_id) = 1

SELECT claim_id, claim_status AS status, closed_date, transaction_type AS last_transaction_type
FROM $latest_claims
LEFT JOIN $latest_transaction USING (claim_id)
WHERE (claim_status IS NOT DISTINCT FROM 'Closed') <> (closed_date IS NOT NULL)
    OR (transaction_type IS NOT DISTINCT FROM 'CLOSE') <> (closed_date IS NOT NULL)

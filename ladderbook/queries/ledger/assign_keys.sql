SELECT claim_id, transaction_date, transaction_id,
    row_number() OVER (ORDER BY claim_id NULLS FIRST, transaction_date, transaction_id) AS event_key
FROM (
    FROM claim_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
)

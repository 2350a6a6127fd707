WITH statuses AS (
    SELECT claim_id,
        MAP {'OPEN': 'Open', 'CLOSE': 'Closed', 'REOPEN': 'Reopened'}[transaction_type] AS status
    FROM claim_transactions
    WHERE transaction_type IN ('OPEN', 'CLOSE', 'REOPEN')
    QUALIFY row_number()
        OVER (PARTITION BY claim_id ORDER BY transaction_id DESC, created_at DESC) = 1
),
activity AS (
    SELECT claim_id, max(transaction_date) AS last_activity_date
    FROM claim_transactions GROUP BY ALL
)
SELECT claim_id, paid_to_date, case_reserve, last_activity_date, status
FROM $claim_balances
JOIN activity USING (claim_id)
LEFT JOIN statuses USING (claim_id)

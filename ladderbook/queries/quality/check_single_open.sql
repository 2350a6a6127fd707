WITH events AS (
    SELECT claim_id, count(*) FILTER (transaction_type = 'OPEN') AS opens,
        max(transaction_date) FILTER (transaction_type = 'OPEN') AS opened_on
    FROM claim_transactions
    WHERE claim_id IS NOT NULL
    GROUP BY claim_id
)
SELECT claim_id,
    CASE
        WHEN created_at IS NULL THEN 'no_header'
        WHEN opens IS NULL THEN 'no_transactions'
        WHEN opens = 0 THEN 'no_open'
        WHEN opens > 1 THEN 'multiple_opens'
        WHEN report_date IS NULL OR opened_on <> report_date THEN 'open_not_on_report_date'
    END AS violation,
    coalesce(opens, 0) AS open_count
FROM $latest_claims
FULL JOIN events USING (claim_id)
WHERE violation IS NOT NULL

WITH first_arrivals AS (
    FROM $stage_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at) = 1
),
running AS (
    SELECT *,
        sum(incurred_change) OVER (PARTITION BY claim_id ORDER BY created_at, transaction_id)
            AS so_far
    FROM first_arrivals
    WHERE claim_id IS NOT NULL AND incurred_change IS NOT NULL
)
SELECT claim_id, transaction_id, transaction_date, so_far::DECIMAL(18, 2) AS incurred_at_alert
FROM running
WHERE so_far >= 25000
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at, transaction_id) = 1

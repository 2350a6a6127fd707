-- The counts that approx_active_claims estimates.
WITH handled AS (
    SELECT line_of_business, date_trunc('month', transaction_date)::DATE AS month_start, claim_id,
        count(*) AS events
    FROM claim_transactions
    WHERE claim_id IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT line_of_business, month_start, sum(events)::BIGINT AS transaction_count,
        count(*) AS active_claims
    FROM handled
    GROUP BY ALL
)
SELECT m.*, count(DISTINCT h.claim_id) AS active_claims_12m
FROM months m
JOIN handled h ON h.line_of_business IS NOT DISTINCT FROM m.line_of_business
    AND h.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
GROUP BY ALL

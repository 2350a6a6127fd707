-- Looks at every claim at every month end.
WITH events AS (
    SELECT claim_id, transaction_date, transaction_type,
        first(line_of_business) OVER history AS line,
        first(transaction_date) OVER history AS started,
        sum(coalesce(case_reserve_change, 0)) OVER (PARTITION BY claim_id ORDER BY transaction_date)
            AS reserve
    FROM $stage_transactions
    WHERE claim_id IS NOT NULL
    WINDOW history AS (PARTITION BY claim_id ORDER BY transaction_date, transaction_id, created_at)
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, transaction_date ORDER BY transaction_id DESC, created_at DESC
    ) = 1
),
month_ends AS (
    SELECT claim_id,
        last_day(unnest(generate_series(
            date_trunc('month', min(started)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH
        ))) AS month_end
    FROM events
    GROUP BY claim_id
)
SELECT line AS line_of_business, month_end, count(*) AS open_claims,
    count(*) FILTER (month_end - started > 365) AS aged_claims,
    sum(reserve)::DECIMAL(18, 2) AS case_reserve
FROM month_ends m
ASOF JOIN events e ON e.claim_id = m.claim_id AND m.month_end >= e.transaction_date
WHERE transaction_type IS DISTINCT FROM 'CLOSE'
GROUP BY ALL

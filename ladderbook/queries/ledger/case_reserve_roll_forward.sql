WITH events AS (
    SELECT line_of_business, date_trunc('month', transaction_date)::DATE AS month, transaction_type,
        sum(case_reserve_change) AS change, sum(paid_amount) AS paid
    FROM $stage_transactions
    WHERE year(transaction_date) <= 2025
    GROUP BY ALL
),
months AS (
    SELECT line_of_business,
        unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM events
    GROUP BY line_of_business
),
movements AS (
    SELECT m.*, change, if(month = month_start, paid, 0) AS paid,
        CASE
            WHEN month < month_start THEN 'before'
            WHEN transaction_type IN ('OPEN', 'REOPEN') THEN transaction_type
            ELSE 'other'
        END AS cause
    FROM months m
    JOIN events e ON e.line_of_business IS NOT DISTINCT FROM m.line_of_business
        AND month <= month_start
)
SELECT line_of_business, month_start,
    coalesce(sum(change) FILTER (cause = 'before'), 0)::DECIMAL(18, 2) AS opening_reserve,
    coalesce(sum(change) FILTER (cause = 'OPEN'), 0)::DECIMAL(18, 2) AS new_reserves,
    coalesce(sum(change) FILTER (cause = 'REOPEN'), 0)::DECIMAL(18, 2) AS reopened_reserves,
    coalesce(sum(change) FILTER (cause = 'other'), 0)::DECIMAL(18, 2) AS other_changes,
    coalesce(sum(change), 0)::DECIMAL(18, 2) AS closing_reserve,
    coalesce(sum(paid), 0)::DECIMAL(18, 2) AS paid_amount
FROM movements
GROUP BY ALL

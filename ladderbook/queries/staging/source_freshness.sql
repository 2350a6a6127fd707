WITH arrivals AS (
    SELECT 'premiums' AS table_name, created_at, last_day(earned_period) AS business_date
    FROM $stage_premiums
    UNION ALL
    SELECT 'claims', created_at, coalesce(closed_date, report_date) FROM $stage_claims
    UNION ALL
    SELECT 'claim_transactions', created_at, transaction_date FROM $stage_transactions
)
SELECT table_name, date_trunc('month', created_at)::DATE AS arrival_month, count(*) AS row_count,
    count(*) FILTER (created_at::DATE - business_date > 30) AS late_rows,
    max(created_at::DATE - business_date)::INT AS max_lag_days,
    max(created_at) AS last_created_at
FROM arrivals
GROUP BY ALL

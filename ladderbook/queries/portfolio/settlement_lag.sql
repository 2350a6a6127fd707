SELECT line_of_business, count(*) AS claim_count, median(lag_days)::DOUBLE AS median_lag_days
FROM (
    SELECT claim_id, c.line_of_business, min(transaction_date - report_date) AS lag_days
    FROM $latest_claims c
    JOIN claim_transactions USING (claim_id)
    WHERE transaction_type = 'CLOSE' AND report_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

SELECT 'batch-' || year(created_at) AS batch_name, transaction_year, count(*) AS row_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS paid_total
FROM $stage_transactions
GROUP BY ALL

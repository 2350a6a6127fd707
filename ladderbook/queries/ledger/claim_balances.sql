SELECT claim_id, count(*) AS transaction_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS paid_to_date,
    coalesce(sum(case_reserve_change), 0)::DECIMAL(18, 2) AS case_reserve,
    coalesce(sum(incurred_change), 0)::DECIMAL(18, 2) AS incurred_to_date
FROM $stage_transactions
WHERE claim_id IS NOT NULL
GROUP BY claim_id

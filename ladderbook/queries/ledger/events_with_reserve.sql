SELECT *, (sum(coalesce(case_reserve_change, 0)) OVER so_far)::DECIMAL(18, 2) AS case_reserve
FROM $stage_transactions
WINDOW so_far AS (
    PARTITION BY claim_id ORDER BY transaction_date, transaction_id, created_at
    ROWS UNBOUNDED PRECEDING
)

SELECT claim_id, transaction_id, transaction_date, transaction_type, paid_amount,
    case_reserve_change
FROM $stage_transactions
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY transaction_id DESC, created_at DESC) = 1

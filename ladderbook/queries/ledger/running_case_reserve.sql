SELECT claim_id, transaction_id, transaction_date, case_reserve_change, case_reserve
FROM $events_with_reserve
WHERE claim_id IS NOT NULL

FROM (
    SELECT claim_id, transaction_id, transaction_date, paid_amount,
        if(claim_id IS NULL, NULL, case_reserve) AS case_reserve
    FROM $events_with_reserve
)
WHERE paid_amount < 0 OR case_reserve < 0

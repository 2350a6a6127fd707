SELECT claim_id, case_reserve AS case_reserve_at_valuation
FROM $claim_balances
WHERE case_reserve <> 0 AND claim_id IN (SELECT claim_id FROM claims WHERE status = 'Closed')

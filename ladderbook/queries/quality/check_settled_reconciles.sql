SELECT claim_id, claim_status AS status, ultimate_loss,
    coalesce(b.paid_to_date, 0)::DECIMAL(18, 2) AS paid_to_date,
    coalesce(b.case_reserve, 0)::DECIMAL(18, 2) AS case_reserve,
    ultimate_loss IS DISTINCT FROM coalesce(b.paid_to_date, 0) AS paid_differs,
    coalesce(b.case_reserve, 0) <> 0 AS reserve_left,
    claim_status IS DISTINCT FROM 'Closed' AS not_closed
FROM $latest_claims
FULL JOIN $latest_truth USING (claim_id)
FULL JOIN $claim_balances b USING (claim_id)
WHERE paid_differs OR reserve_left OR not_closed

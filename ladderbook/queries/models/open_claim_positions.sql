-- The rows of open_claim_ultimate_model, without the prediction.
SELECT claim_id, coalesce(paid_to_date, 0)::DECIMAL(18, 2) AS paid_to_date,
    coalesce(incurred_to_date, 0)::DECIMAL(18, 2) AS incurred_to_date,
    ultimate_loss AS true_ultimate_loss
FROM $latest_claims
LEFT JOIN $claim_balances USING (claim_id)
LEFT JOIN $latest_truth USING (claim_id)
WHERE claim_status IN ('Open', 'Reopened')

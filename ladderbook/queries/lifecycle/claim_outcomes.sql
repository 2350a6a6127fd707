SELECT claim_id, f.policy_id, accident_date, report_date, accident_year, line_of_business,
    report_date <= DATE '2025-12-31' AS is_reported,
    ((base_loss_cents + coalesce(reopen_loss_cents, 0)) * 0.01)::DECIMAL(18, 2) AS ultimate_loss
FROM claim_facts f
JOIN $enrich_claims USING (claim_id)

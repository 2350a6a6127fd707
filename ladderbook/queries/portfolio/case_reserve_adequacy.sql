SELECT c.line_of_business, year(report_date)::INT AS report_year,
    count(DISTINCT claim_id) AS closed_claims,
    coalesce(sum(case_reserve_change) FILTER (transaction_type = 'OPEN'), 0)::DECIMAL(18, 2)
        AS opening_reserves,
    coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS final_paid,
    opening_reserves::DOUBLE / nullif(final_paid, 0) AS adequacy,
    count(DISTINCT claim_id) FILTER (transaction_type = 'REOPEN') / closed_claims AS reopen_rate
FROM $latest_claims c
JOIN $stage_transactions USING (claim_id)
WHERE claim_status = 'Closed'
GROUP BY 1, 2

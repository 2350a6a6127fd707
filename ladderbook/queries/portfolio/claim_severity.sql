SELECT line_of_business, accident_year, count(*) AS claim_count,
    sum(incurred_to_date)::DECIMAL(18, 2) AS incurred_loss,
    avg(incurred_to_date) AS average_incurred,
    count(*) FILTER (claim_status = 'Closed') AS closed_count,
    avg(paid_to_date) FILTER (claim_status = 'Closed') AS average_closed_paid
FROM $latest_claims
JOIN $claim_balances USING (claim_id)
GROUP BY ALL

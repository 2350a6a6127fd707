-- Each policy's covered claims and days before 2025 and in it, which grade claim_frequency_model.
SELECT p.policy_id, count(claim_id) FILTER (year(accident_date) < 2025) AS earlier,
    count(claim_id) FILTER (year(accident_date) = 2025) AS claims,
    greatest(least(exposure_end_date, DATE '2024-12-31') - effective_date + 1, 0) AS days_before,
    least(exposure_end_date, DATE '2025-12-31') - greatest(effective_date, DATE '2025-01-01') + 1
        AS days
FROM $latest_policies p
LEFT JOIN $latest_claims c
    ON c.policy_id = p.policy_id AND accident_date BETWEEN effective_date AND exposure_end_date
WHERE effective_date <= exposure_end_date
GROUP BY ALL

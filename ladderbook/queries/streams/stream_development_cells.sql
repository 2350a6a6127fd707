SELECT line_of_business, accident_year, transaction_year - accident_year + 1 AS development_age,
    count(*) AS transaction_count,
    coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS incremental_paid,
    coalesce(sum(incurred_change), 0)::DECIMAL(18, 2) AS incremental_incurred
FROM $stage_transactions
WHERE accident_year <= transaction_year
GROUP BY ALL

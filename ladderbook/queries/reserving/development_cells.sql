SELECT line_of_business, accident_year, transaction_year,
    sum(paid_amount)::DECIMAL(18, 2) AS paid_amount,
    sum(incurred_change)::DECIMAL(18, 2) AS incurred_amount
FROM $stage_transactions
GROUP BY ALL

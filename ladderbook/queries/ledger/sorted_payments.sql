-- All payments in order, against which an approximate quantile's rank is measured.
SELECT line_of_business, transaction_year, list(paid_amount ORDER BY paid_amount) AS payments
FROM $stage_transactions
WHERE paid_amount > 0
GROUP BY ALL

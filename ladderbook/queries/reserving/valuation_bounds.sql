SELECT min(accident_year) AS first_accident_year, max(transaction_year) AS valuation_year
FROM $stage_transactions

SELECT transaction_id, line_of_business, accident_year,
    transaction_year - accident_year + 1 AS development_age,
    unnest(['paid', 'incurred']) AS measure, unnest([paid_amount, incurred_change]) AS amount
FROM $stage_transactions

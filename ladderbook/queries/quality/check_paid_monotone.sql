SELECT line_of_business, measure, accident_year, development_age, incremental_amount
FROM $claim_development
WHERE measure = 'paid' AND incremental_amount < 0

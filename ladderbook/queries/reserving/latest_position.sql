SELECT line_of_business, accident_year, max(development_age) AS age_at_valuation, valuation_year,
    sum(incremental_amount) FILTER (measure = 'paid')::DECIMAL(18, 2) AS paid_to_date,
    sum(incremental_amount) FILTER (measure = 'incurred')::DECIMAL(18, 2) AS incurred_to_date
FROM $claim_development
GROUP BY ALL

SELECT 'factor_not_positive' AS violation, line_of_business, measure, NULL::INT AS accident_year,
    from_age AS development_age, ata_factor, NULL::DECIMAL(18, 2) AS incremental_amount
FROM $check_factors_positive
UNION ALL BY NAME
SELECT 'paid_decreases' AS violation, * FROM $check_paid_monotone

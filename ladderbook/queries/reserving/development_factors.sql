SELECT line_of_business, measure, from_age, to_age, is_tail, ata_factor, simple_average_factor,
    n_accident_years,
    product(ata_factor) OVER (PARTITION BY line_of_business, measure ORDER BY from_age DESC)
        AS cdf_to_ultimate
FROM (
    SELECT *, false AS is_tail FROM $link_ratios
    UNION ALL BY NAME
    SELECT *, true AS is_tail, 0 AS n_accident_years FROM $tail_factors
)

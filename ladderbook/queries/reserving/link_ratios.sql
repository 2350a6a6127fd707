SELECT line_of_business, measure, from_age, from_age + 1 AS to_age,
    sum(to_amount)::DOUBLE / nullif(sum(from_amount), 0) AS ata_factor,
    avg(to_amount::DOUBLE / from_amount) FILTER (from_amount <> 0) AS simple_average_factor,
    count(accident_year) AS n_accident_years
FROM $development_pairs
GROUP BY ALL

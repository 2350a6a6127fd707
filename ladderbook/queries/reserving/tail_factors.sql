SELECT line_of_business, age_at_valuation AS from_age, unnest(['paid', 'incurred']) AS measure,
    unnest([incurred_to_date::DOUBLE / nullif(paid_to_date, 0), 1.0]) AS ata_factor
FROM (SELECT * FROM $latest_position QUALIFY accident_year = min(accident_year) OVER ())

SELECT line_of_business, measure, from_age, ata_factor
FROM $development_factors WHERE ata_factor <= 0

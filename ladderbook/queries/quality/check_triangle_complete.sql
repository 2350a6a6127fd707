SELECT line_of_business, measure, accident_year,
    valuation_year - accident_year + 1 AS expected_cells,
    count(*) AS cells,
    count(DISTINCT development_age) FILTER (calendar_year BETWEEN accident_year AND valuation_year)
        AS ages_present
FROM $loss_triangle
GROUP BY line_of_business, measure, accident_year, valuation_year
HAVING list_sort(list(development_age)) <> generate_series(1, expected_cells)

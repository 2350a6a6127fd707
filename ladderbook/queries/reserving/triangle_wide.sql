SELECT line_of_business, measure, accident_year,
    max(cumulative_amount) FILTER (development_age = 1) AS age_1,
    max(cumulative_amount) FILTER (development_age = 2) AS age_2,
    max(cumulative_amount) FILTER (development_age = 3) AS age_3,
    max(cumulative_amount) FILTER (development_age = 4) AS age_4,
    max(cumulative_amount) FILTER (development_age = 5) AS age_5,
    max(cumulative_amount) FILTER (development_age = 6) AS age_6,
    max(cumulative_amount) FILTER (development_age = 7) AS age_7,
    max(cumulative_amount) FILTER (development_age = 8) AS age_8,
    max(cumulative_amount) FILTER (development_age = 9) AS age_9,
    max(cumulative_amount) FILTER (development_age = 10) AS age_10,
    max(cumulative_amount) FILTER (is_latest_diagonal) AS latest_amount
FROM $loss_triangle
GROUP BY ALL

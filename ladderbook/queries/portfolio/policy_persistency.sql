WITH faced AS (
    SELECT *, unnest(generate_series(1, if(is_lapsed, active_years, active_years - 1)))::INT
        AS anniversary
    FROM $latest_policies
    WHERE effective_date IS NOT NULL AND is_lapsed IS NOT NULL AND active_years >= 1
)
SELECT *, renewed / at_risk AS renewal_rate,
    product(renewed / at_risk)
        OVER (PARTITION BY line_of_business, cohort_year ORDER BY anniversary)
        AS persistency
FROM (
    SELECT line_of_business, year(effective_date)::INT AS cohort_year, anniversary,
        count(*) AS at_risk, count(*) FILTER (anniversary < active_years) AS renewed
    FROM faced
    GROUP BY ALL
)

-- Counts the covered days one by one.
WITH months AS (
    SELECT policy_id, date_trunc('month', day)::DATE AS earned_period, count(*)::INT AS earned_days,
        annual_premium, line_of_business, state
    FROM (
        SELECT *, unnest(generate_series(effective_date, exposure_end_date, INTERVAL 1 DAY)) AS day
        FROM $exposure_window
    )
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY policy_id, earned_period) AS premium_id, policy_id,
    earned_period, year(earned_period)::INT AS earned_year, earned_days,
    (annual_premium::DOUBLE * earned_days / 365)::DECIMAL(18, 2) AS earned_premium,
    line_of_business, state
FROM months

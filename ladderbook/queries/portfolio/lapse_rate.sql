SELECT *, lapses / nullif(anniversaries, 0) AS lapse_rate, 1 - lapse_rate AS persistency
FROM (
    SELECT line_of_business, state, count(*) AS policy_count, count(*) FILTER (is_lapsed) AS lapses,
        sum(if(is_lapsed, active_years, active_years - 1))::BIGINT AS anniversaries
    FROM $latest_policies
    WHERE is_lapsed IS NOT NULL AND active_years >= 1
    GROUP BY ALL
)

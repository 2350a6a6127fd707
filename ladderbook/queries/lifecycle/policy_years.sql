WITH anniversaries AS (
    SELECT policy_id, year_index, exposure_end_date,
        (effective_date + to_years(year_index))::DATE AS start_date,
        (effective_date + to_years(year_index + 1))::DATE AS renewal_date
    FROM (SELECT *, unnest(range(active_years))::INT AS year_index FROM $latest_policies)
)
SELECT policy_id, year_index, start_date, least(exposure_end_date, renewal_date - 1) AS end_date,
    (end_date - start_date + 1)::INT AS exposure_days,
    (renewal_date - start_date)::INT AS full_days,
    exposure_days / full_days AS exposure_share
FROM anniversaries
WHERE start_date <= exposure_end_date

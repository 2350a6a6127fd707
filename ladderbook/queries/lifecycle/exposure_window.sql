SELECT policy_id, policy_holder_id, effective_date,
    least((effective_date + to_years(years))::DATE - 1, DATE '2025-12-31') AS exposure_end_date,
    line_of_business, state, annual_premium::DECIMAL(18, 2) AS annual_premium,
    years AS active_years, years < 2026 - year(effective_date) AS is_lapsed
FROM (
    SELECT *, least(years_to_lapse, 2026 - year(effective_date))::INT AS years
    FROM policy_facts
    WHERE effective_date <= DATE '2025-12-31' AND (years_to_lapse IS NULL OR years_to_lapse >= 1)
)

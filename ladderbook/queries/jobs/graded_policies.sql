SELECT *,
    CASE
        WHEN row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) > 1
            THEN 'duplicate'
        WHEN effective_date IS NULL OR exposure_end_date IS NULL OR line_of_business IS NULL
            OR annual_premium IS NULL OR active_years IS NULL OR is_lapsed IS NULL
                THEN 'missing_value'
        WHEN line_of_business NOT IN $accepted_lines THEN 'unknown_value'
        ELSE 'kept'
    END AS outcome
FROM policies

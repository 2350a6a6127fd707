SELECT claim_id, policy_id, accident_date, report_date, accident_year::INT AS accident_year,
    line_of_business, state, status, closed_date,
    CASE
        WHEN claim_id NOT IN (SELECT claim_id FROM claims) THEN 'inserted'
        WHEN is_update THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (SELECT *, false AS is_update FROM claims UNION ALL SELECT *, true FROM claim_updates)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC, is_update DESC) = 1

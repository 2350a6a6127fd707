SELECT claim_id, c.policy_id, accident_date, valid_from, policy_holder_id, v.state, annual_premium,
    is_lapsed
FROM $latest_claims c
LEFT JOIN $policy_dimension_scd2 v ON v.policy_id = c.policy_id
    AND valid_from <= accident_date AND coalesce(valid_to, DATE 'infinity') > accident_date

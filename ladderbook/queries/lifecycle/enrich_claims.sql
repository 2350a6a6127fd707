SELECT claim_id, policy_id, year(accident_date)::INT AS accident_year, line_of_business, state
FROM claim_facts
LEFT JOIN policy_facts USING (policy_id)

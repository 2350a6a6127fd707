SELECT claim_id, policy_id, accident_date, report_date, accident_year::INT AS accident_year,
    line_of_business, state, status AS claim_status, closed_date,
    make_timestamp(epoch_us(created_at)) AS created_at
FROM claims

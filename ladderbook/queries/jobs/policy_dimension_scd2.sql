WITH images AS (
    SELECT policy_id, change_date, policy_holder_id, line_of_business, state,
        annual_premium::DECIMAL(18, 2) AS annual_premium, is_lapsed
    FROM policy_changes
    QUALIFY row_number() OVER (
        PARTITION BY policy_id, change_date ORDER BY created_at DESC, change_id DESC
    ) = 1
),
starts AS (
    FROM images
    WINDOW history AS (PARTITION BY policy_id ORDER BY change_date)
    QUALIFY row_number() OVER history = 1
        OR policy_holder_id IS DISTINCT FROM lag(policy_holder_id) OVER history
        OR line_of_business IS DISTINCT FROM lag(line_of_business) OVER history
        OR state IS DISTINCT FROM lag(state) OVER history
        OR annual_premium IS DISTINCT FROM lag(annual_premium) OVER history
        OR is_lapsed IS DISTINCT FROM lag(is_lapsed) OVER history
)
SELECT policy_id, (row_number() OVER history)::INT AS version_no, change_date AS valid_from,
    lead(change_date) OVER history AS valid_to, valid_to IS NULL AS is_current, policy_holder_id,
    line_of_business, state, annual_premium, is_lapsed
FROM starts
WINDOW history AS (PARTITION BY policy_id ORDER BY change_date)

WITH tables (table_name, id, required, category, parent_keys) AS (
    VALUES
        ('policies', 'policy_id', ['line_of_business', 'effective_date', 'exposure_end_date'],
            ['line_of_business'], []),
        ('premiums', 'premium_id', ['policy_id', 'earned_premium'], [], ['policy_id']),
        ('claims', 'claim_id', ['policy_id', 'accident_year'], ['status'],
            ['claim_id', 'policy_id']),
        ('claim_transactions', 'transaction_id', ['claim_id', 'paid_amount', 'case_reserve_change'],
            ['transaction_type'], ['claim_id']),
        ('claims_truth', 'claim_id', ['ultimate_loss'], [], [])
),
checks AS (
    SELECT table_name, id AS column_name, 'unique' AS check_name FROM tables
    UNION ALL SELECT table_name, unnest([id] || required), 'not_null' FROM tables
    UNION ALL SELECT table_name, unnest(category), 'accepted_values' FROM tables
    UNION ALL SELECT table_name, unnest(parent_keys), 'relationships' FROM tables
),
found AS (
    SELECT table_name, id AS column_name, 'unique' AS check_name
    FROM $check_unique JOIN tables USING (table_name)
    UNION ALL SELECT table_name, column_name, 'not_null' FROM $check_not_null
    UNION ALL SELECT table_name, column_name, 'accepted_values' FROM $check_accepted_values
    UNION ALL SELECT table_name, column_name, 'relationships' FROM $check_relationships
)
SELECT table_name, column_name, check_name, count(found.check_name) AS failures,
    failures = 0 AS passed
FROM checks
LEFT JOIN found USING (table_name, column_name, check_name)
GROUP BY table_name, column_name, check_name

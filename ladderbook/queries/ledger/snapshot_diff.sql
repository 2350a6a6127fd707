WITH later AS (
    FROM $stage_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
),
earlier AS (
    FROM (WITH claim_transactions AS (FROM prior_transactions) FROM $stage_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
),
compared AS (
    SELECT transaction_id,
        concat_ws(',',
            if(a.claim_id IS DISTINCT FROM b.claim_id, 'claim_id', NULL),
            if(a.transaction_date IS DISTINCT FROM b.transaction_date, 'transaction_date', NULL),
            if(a.transaction_year IS DISTINCT FROM b.transaction_year, 'transaction_year', NULL),
            if(a.transaction_type IS DISTINCT FROM b.transaction_type, 'transaction_type', NULL),
            if(a.paid_amount IS DISTINCT FROM b.paid_amount, 'paid_amount', NULL),
            if(a.case_reserve_change IS DISTINCT FROM b.case_reserve_change,
                'case_reserve_change', NULL),
            if(a.accident_year IS DISTINCT FROM b.accident_year, 'accident_year', NULL),
            if(a.line_of_business IS DISTINCT FROM b.line_of_business, 'line_of_business', NULL)
        ) AS differing,
        CASE
            WHEN a.created_at IS NULL THEN 'new'
            WHEN b.created_at IS NULL THEN 'missing'
            WHEN differing = '' THEN 'unchanged'
            ELSE 'changed'
        END AS change_type
    FROM earlier a
    FULL JOIN later b USING (transaction_id)
)
SELECT transaction_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns,
    change_type IN ('changed', 'missing') AS is_violation
FROM compared

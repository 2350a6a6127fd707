SELECT *, count(*) AS row_count
FROM (
    SELECT 'policies' AS table_name, 'line_of_business' AS column_name,
        line_of_business AS bad_value
    FROM policies
    WHERE line_of_business NOT IN ('Auto', 'Homeowners', 'Commercial Property', 'General Liability')
    UNION ALL
    SELECT 'claims', 'status', status FROM claims WHERE status NOT IN ('Open', 'Closed', 'Reopened')
    UNION ALL
    SELECT 'claim_transactions', 'transaction_type', transaction_type
    FROM claim_transactions
    WHERE transaction_type NOT IN ('OPEN', 'PAYMENT', 'CLOSE', 'REOPEN')
)
GROUP BY ALL

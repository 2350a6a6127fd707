WITH opening AS (
    FROM claim_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
),
closing AS (FROM opening UNION ALL BY NAME FROM $stream_feed_to_ledger),
earlier AS (WITH claim_transactions AS (FROM opening) FROM $loss_triangle),
later AS (WITH claim_transactions AS (FROM closing) FROM $loss_triangle)
SELECT b.line_of_business, b.measure, b.accident_year, b.development_age, b.incremental_amount,
    b.cumulative_amount, b.valuation_year, a.cumulative_amount AS previous_cumulative,
    (a.cumulative_amount <> b.cumulative_amount) IS TRUE AS is_restated
FROM later b
LEFT JOIN earlier a ON a.line_of_business IS NOT DISTINCT FROM b.line_of_business
    AND a.measure = b.measure AND a.accident_year = b.accident_year
    AND a.development_age = b.development_age

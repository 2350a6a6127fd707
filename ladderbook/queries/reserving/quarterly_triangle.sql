WITH counted AS (
    SELECT c.line_of_business, date_trunc('quarter', c.accident_date)::DATE AS accident_quarter,
        4 * (year(transaction_date) - year(c.accident_date))
            + quarter(transaction_date) - quarter(c.accident_date) + 1 AS age,
        paid_amount, incurred_change
    FROM $stage_transactions t
    JOIN $latest_claims c USING (claim_id)
    WHERE transaction_date BETWEEN date_trunc('quarter', c.accident_date) AND DATE '2025-12-31'
),
grid AS (
    SELECT *,
        unnest(generate_series(1, 4 * (2025 - year(accident_quarter))
            + 5 - quarter(accident_quarter)))
            ::INT AS development_quarter
    FROM (SELECT DISTINCT line_of_business, accident_quarter FROM counted)
),
cells AS (
    SELECT g.*, coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS incremental_paid,
        coalesce(sum(incurred_change), 0)::DECIMAL(18, 2) AS incremental_incurred
    FROM grid g
    LEFT JOIN counted c ON g.line_of_business IS NOT DISTINCT FROM c.line_of_business
        AND g.accident_quarter = c.accident_quarter AND g.development_quarter = c.age
    GROUP BY ALL
)
SELECT *, (sum(incremental_paid) OVER ages)::DECIMAL(18, 2) AS cumulative_paid,
    (sum(incremental_incurred) OVER ages)::DECIMAL(18, 2) AS cumulative_incurred
FROM cells
WINDOW ages AS (PARTITION BY line_of_business, accident_quarter ORDER BY development_quarter)

WITH truth AS (
    SELECT line_of_business, accident_year,
        coalesce(sum(ultimate_loss), 0)::DECIMAL(18, 2) AS true_ultimate_loss
    FROM $stage_truth
    GROUP BY ALL
),
amounts AS (
    SELECT t.line_of_business, t.accident_year,
        coalesce(sum(paid_amount), 0)::DECIMAL(18, 2) AS paid_to_date,
        coalesce(sum(incurred_change), 0)::DECIMAL(18, 2) AS incurred_to_date, true_ultimate_loss
    FROM truth t
    LEFT JOIN $stage_transactions l ON l.line_of_business IS NOT DISTINCT FROM t.line_of_business
        AND l.accident_year = t.accident_year
    GROUP BY ALL
)
SELECT *, paid_to_date::DOUBLE / nullif(true_ultimate_loss, 0) AS paid_share,
    incurred_to_date::DOUBLE / nullif(true_ultimate_loss, 0) AS incurred_share
FROM amounts

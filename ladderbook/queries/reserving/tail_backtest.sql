WITH factors AS $development_factors,
graded AS (
    SELECT b.*, if(method = 'paid', paid_to_date, incurred_to_date) AS to_date,
        t.ata_factor AS tail_factor, t.from_age AS tail_age
    FROM $reserve_backtest b
    JOIN factors t ON t.is_tail AND t.line_of_business = b.line_of_business AND t.measure = b.method
),
totals AS (
    SELECT line_of_business, method, tail_factor,
        max(true_ultimate_loss::DOUBLE / nullif(to_date, 0)) FILTER (age_at_valuation = tail_age)
            AS true_tail_factor,
        sum(estimated_ultimate_loss) AS estimate, sum(true_ultimate_loss) AS truth,
        sum(paid_to_date) AS paid,
        sum(estimated_ultimate_loss / nullif(coalesce(tail_factor, 1), 0)) AS untailed
    FROM graded
    GROUP BY ALL
)
SELECT line_of_business, method, tail_factor, true_tail_factor,
    estimate::DOUBLE / nullif(truth, 0) - 1 AS ultimate_error_pct,
    untailed / nullif(truth, 0) - 1 AS ultimate_error_pct_without_tail,
    (estimate - paid)::DOUBLE / nullif(truth - paid, 0) - 1 AS reserve_error_pct,
    (untailed - paid) / nullif(truth - paid, 0) - 1 AS reserve_error_pct_without_tail
FROM totals

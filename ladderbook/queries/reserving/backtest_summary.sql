SELECT *, estimated_ultimate_loss::DOUBLE / nullif(true_ultimate_loss, 0) - 1 AS error_pct,
    error_pct BETWEEN -0.05 AND 0.05 AS within_tolerance
FROM (
    SELECT line_of_business, method, count(*) AS accident_years,
        sum(estimated_ultimate_loss)::DECIMAL(18, 2) AS estimated_ultimate_loss,
        sum(true_ultimate_loss)::DECIMAL(18, 2) AS true_ultimate_loss
    FROM $reserve_backtest
    GROUP BY ALL
)

SELECT line_of_business, method, accident_year, age_at_valuation, paid_to_date, incurred_to_date,
    ultimate_loss AS estimated_ultimate_loss, true_ultimate_loss,
    (ultimate_loss - true_ultimate_loss)::DECIMAL(18, 2) AS ultimate_error,
    ultimate_error::DOUBLE / nullif(true_ultimate_loss, 0) AS ultimate_error_pct,
    total_unpaid AS estimated_unpaid,
    (true_ultimate_loss - paid_to_date)::DECIMAL(18, 2) AS true_unpaid,
    estimated_unpaid::DOUBLE / nullif(true_unpaid, 0) - 1 AS reserve_error_pct,
    true_unreported_claims
FROM $chain_ladder_reserve
JOIN $truth_rollup USING (line_of_business, accident_year)

WITH triangle AS $loss_triangle,
factors AS $development_factors,
reserve AS $chain_ladder_reserve,
counts (check_name, failures) AS (
    SELECT 'not_null_line_of_business', count(*) - count(line_of_business) FROM triangle
    UNION ALL SELECT 'not_null_accident_year', count(*) - count(accident_year) FROM triangle
    UNION ALL SELECT 'not_null_development_age', count(*) - count(development_age) FROM triangle
    UNION ALL SELECT 'not_null_incremental_amount', count(*) - count(incremental_amount)
        FROM triangle
    UNION ALL SELECT 'not_null_cumulative_amount', count(*) - count(cumulative_amount) FROM triangle
    UNION ALL SELECT 'not_null_ata_factor', count(*) - count(ata_factor) FROM factors
    UNION ALL SELECT 'not_null_cdf_to_ultimate', count(*) - count(cdf_to_ultimate) FROM factors
    UNION ALL SELECT 'not_null_ultimate_loss', count(*) - count(ultimate_loss) FROM reserve
    UNION ALL SELECT 'not_null_true_ultimate_loss', count(*) - count(true_ultimate_loss)
        FROM $reserve_backtest
    UNION ALL SELECT 'accepted_development_measure', count(DISTINCT measure)
        FROM $claim_development WHERE measure NOT IN ('paid', 'incurred')
    UNION ALL SELECT 'accepted_triangle_measure', count(DISTINCT measure)
        FROM triangle WHERE measure NOT IN ('paid', 'incurred')
    UNION ALL SELECT 'accepted_reserve_method', count(DISTINCT method)
        FROM reserve WHERE method NOT IN ('paid', 'incurred')
    UNION ALL SELECT 'factors_positive', count(*) FROM $check_factors_positive
    UNION ALL SELECT 'paid_monotone', count(*) FROM $check_paid_monotone
    UNION ALL SELECT 'backtest_tolerance', count(*) FROM $check_backtest_tolerance
    UNION ALL SELECT 'triangle_complete', count(*) FROM $check_triangle_complete
    UNION ALL SELECT 'closed_no_reserve', count(*) FROM $check_closed_no_reserve
    UNION ALL SELECT 'lines_sum_to_total', count(*) FROM $check_lines_sum_to_total
    UNION ALL SELECT 'event_order', count(*) FROM $check_event_order
    UNION ALL SELECT 'triangle_reconciles', count(*) FROM $check_triangle_reconciles
)
SELECT *, failures = 0 AS passed FROM counts

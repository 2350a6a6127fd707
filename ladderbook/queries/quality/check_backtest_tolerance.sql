SELECT method, estimated_ultimate_loss, true_ultimate_loss, error_pct
FROM $backtest_summary
WHERE line_of_business = 'All lines' AND NOT within_tolerance

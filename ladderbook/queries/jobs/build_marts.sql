FROM $backtest_summary

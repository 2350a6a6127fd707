"""Statistical models on staged tables, fitted to aggregates computed in Spark."""

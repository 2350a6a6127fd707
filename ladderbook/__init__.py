"""Property and casualty loss reserving on Apache Spark."""

__version__ = "0.1.0"

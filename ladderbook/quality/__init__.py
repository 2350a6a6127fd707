"""Data-quality checks on staged tables and marts.

Each ``check_`` function returns the failing rows, so an empty result means the check passed.
"""

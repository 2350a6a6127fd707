"""Batch jobs that read from and write to the given paths and are safe to rerun."""

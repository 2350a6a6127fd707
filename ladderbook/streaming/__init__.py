"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

None of them uses a watermark. Reserving measures events that can arrive years late, so late data
must never be dropped.
"""

"""Queries that replay a full table through each streaming job in arrival order, with restarts."""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ladderbook.session import new_scratch_path
from ladderbook.sources.scans import scan_table
from ladderbook.sources.store import Store
from ladderbook.streaming import alerts, balances, intake
from ladderbook.streaming.replay import replay
from ladderbook.streaming.sink import read_inbox

LARGE_LOSS_THRESHOLD = Decimal("25000.00")

_ARRIVAL_EXPRS = {
    "claim_transactions": "unix_seconds(created_at)",
    "ledger_feed": "unix_date(batch_date)",
}


def stream_feed_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the events it adds to the ledger, each exactly once."""
    ledger = scan_table(spark, data_dir, "claim_transactions")
    store = _run_streaming_job(
        spark, data_dir, "ledger_feed", intake.stream_feed_to_ledger, ledger=ledger
    )
    return store.read("events").drop("created_at", "batch_date")


def stream_development_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and incurred development cells, updated incrementally from the ledger stream."""
    store = _run_streaming_job(
        spark, data_dir, "claim_transactions", balances.stream_development_cells
    )
    return store.read("cells")


def stream_claim_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's balances and status, updated incrementally from the ledger stream."""
    store = _run_streaming_job(
        spark, data_dir, "claim_transactions", balances.stream_claim_positions
    )
    return balances.positions(store)


def stream_large_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per claim, emitted when its incurred loss first reaches $25,000."""
    job = alerts.stream_large_loss_alerts
    return _run_streaming_job(
        spark, data_dir, "claim_transactions", job, threshold=LARGE_LOSS_THRESHOLD
    ).read("alerts")


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., StreamingQuery],
    **options,
) -> Store:
    scratch_dir = new_scratch_path(spark, "stream")
    inbox_dir = f"{scratch_dir}/inbox"
    store_dir = f"{scratch_dir}/store"
    replay(
        scan_table(spark, data_dir, table_name),
        _ARRIVAL_EXPRS[table_name],
        inbox_dir,
        start=lambda: job(
            read_inbox(spark, inbox_dir, table_name), root=store_dir, **options
        ),
    )
    return Store(spark, store_dir)

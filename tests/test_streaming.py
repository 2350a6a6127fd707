"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

import os
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ladderbook.sources.store import Store
from ladderbook.streaming import alerts, balances, intake, sink
from tests.support import (
    SimulatedCrash,
    arrow_table,
    event,
    make_feed_row,
    raw,
    collect_sorted,
    stopped_at_commit,
)


class StreamingJobHarness:
    """Test harness that writes to a streaming job's inbox and restarts the job for each input."""

    def __init__(self, spark, base_dir, table, start, **options):
        self.spark = spark
        self.table = table
        self.start = start
        self.options = options
        self.inbox = str(base_dir / "inbox")
        self.root = str(base_dir / "store")

    def deliver(self, *rows) -> Store:
        if rows:
            raw(self.spark, self.table, rows).write.mode("append").parquet(self.inbox)
        stream_df = sink.read_inbox(self.spark, self.inbox, self.table)
        self.start(stream_df, root=self.root, **self.options).awaitTermination()
        return Store(self.spark, self.root)

    def deliver_files(self, *files, bytes_per_batch) -> Store:
        """Write the files so that Spark discovers them in the given order, then run the job."""
        os.makedirs(self.inbox)
        for file_index, rows in enumerate(files):
            path = f"{self.inbox}/{file_index}.parquet"
            pq.write_table(arrow_table(self.table, rows), path)
            os.utime(path, (1e9 + file_index, 1e9 + file_index))
        stream_df = sink.read_inbox(self.spark, self.inbox, self.table, bytes_per_batch)
        self.start(stream_df, root=self.root, **self.options).awaitTermination()
        return Store(self.spark, self.root)

    def deliver_with_stops(self, *rows) -> Store:
        """Simulate a crash before the batch commit and one right after, then run to completion."""
        with stopped_at_commit("/store"):
            self.deliver(*rows)
        original_commit = Store.commit

        def commit_and_crash(store, tables, **notes):
            original_commit(store, tables, **notes)
            raise SimulatedCrash("after the commit")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="after the"
        ):
            patch.setattr(Store, "commit", commit_and_crash)
            self.deliver()
        return self.deliver()


def test_late_arriving_row_updates_development_cell_exactly_once(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, "claim_transactions", balances.stream_development_cells
    )
    job.deliver(
        event(1, 1, "2018-03-01", paid=10.0), event(2, 2, "2025-03-01", paid=1.0)
    )
    job.deliver_with_stops(event(3, 1, "2018-04-01", paid=5.0, created_at="2026-01-01"))
    cells_df = job.deliver(event(4, 2, "2025-04-01", paid=2.0)).read("cells")
    assert collect_sorted(cells_df, "accident_year", "incremental_paid") == [
        (2018, 15),
        (2025, 3),
    ]


def test_running_stream_processes_backlog_in_batches_and_discovers_new_files(
    spark, tmp_path
):
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "store")

    def write_event(transaction_id):
        row = event(transaction_id, 1, "2025-03-01", paid=1.0)
        raw(spark, "claim_transactions", [row]).coalesce(1).write.mode(
            "append"
        ).parquet(inbox)

    write_event(1)
    write_event(2)
    stream_df = sink.read_inbox(spark, inbox, "claim_transactions", bytes_per_batch=1)
    query = balances.stream_development_cells(stream_df, root, every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_event(3)
        # A poll that began before the file arrived can end the first wait, but not the second.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, root)
    assert store.notes["batch_id"] == 2
    assert collect_sorted(store.read("cells"), "incremental_paid") == [(3,)]


def test_positions_handle_restarts_compaction_and_late_open_event(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_UPSERT_FOLDERS", 2)
    job = StreamingJobHarness(
        spark, tmp_path, "claim_transactions", balances.stream_claim_positions
    )
    columns = ("claim_id", "paid_to_date", "case_reserve", "status")
    close_event = event(2, 1, "2018-06-01", "CLOSE", 90.0, -80.0)
    job.deliver(close_event, event(9, 2, "2018-06-01", paid=1.0))
    store = job.deliver_with_stops(event(1, 1, "2018-01-01", "OPEN", 0.0, 80.0))
    assert collect_sorted(balances.positions(store), *columns) == [
        (1, 90, 0, "Closed"),
        (2, 1, 0, None),
    ]
    store = job.deliver(event(3, 1, "2025-01-01", "REOPEN", 0.0, 7.0))
    assert collect_sorted(balances.positions(store), *columns) == [
        (1, 90, 7, "Reopened"),
        (2, 1, 0, None),
    ]
    assert len(store.tables["positions"].folders) == 2


def test_large_loss_alert_is_emitted_once_per_claim(spark, tmp_path):
    start_query = alerts.stream_large_loss_alerts
    job = StreamingJobHarness(
        spark, tmp_path, "claim_transactions", start_query, threshold=Decimal("100")
    )
    job.deliver(
        event(1, 1, "2020-01-01", reserved=99.99),
        event(2, 2, "2020-01-01", reserved=60.0),
    )
    correction = event(2, 2, "2020-01-01", reserved=500.0, created_at="2021-01-01")
    job.deliver_with_stops(
        correction,
        event(3, 1, "2021-01-01", paid=0.01),
        event(4, 1, "2021-01-02", reserved=-90.0),
    )
    store = job.deliver(
        event(5, 1, "2024-01-01", paid=900.0), event(6, 2, "2024-01-01", paid=45.0)
    )
    alert_rows = collect_sorted(
        store.read("alerts"), "claim_id", "transaction_id", "incurred_at_alert"
    )
    assert alert_rows == [(1, 3, 100), (2, 6, 105)]


def test_feed_appends_first_valid_record_per_event_exactly_once(spark, tmp_path):
    ledger_df = raw(spark, "claim_transactions", [event(1, 1, "2025-01-01")])
    job = StreamingJobHarness(
        spark, tmp_path, "ledger_feed", intake.stream_feed_to_ledger, ledger=ledger_df
    )
    job.deliver_with_stops(
        make_feed_row(1, 1),
        make_feed_row(2, 2, accident_year="25"),
        make_feed_row(3, 3),
    )
    redelivery = make_feed_row(5, 3, "2026-09-30", paid_amount="99")
    store = job.deliver(make_feed_row(4, 2, "2026-09-30"), redelivery)
    assert collect_sorted(store.read("events"), "transaction_id", "feed_id") == [
        (2, 4),
        (3, 3),
    ]
    assert collect_sorted(store.read("quarantine"), "feed_id", "reject_reason") == [
        (2, "accident_year")
    ]
    assert store.tables["events"].without("transaction_year", [2026]).folders == []


@pytest.mark.parametrize("bytes_per_batch", [None, 1])
def test_feed_events_are_independent_of_batch_size(spark, tmp_path, bytes_per_batch):
    ledger_df = raw(spark, "claim_transactions", [])
    job = StreamingJobHarness(
        spark, tmp_path, "ledger_feed", intake.stream_feed_to_ledger, ledger=ledger_df
    )
    files = [make_feed_row(2, 7, paid_amount="99"), make_feed_row(3, 8)], [
        make_feed_row(1, 7),
        make_feed_row(4, 8),
    ]
    events_df = job.deliver_files(*files, bytes_per_batch=bytes_per_batch).read(
        "events"
    )
    assert collect_sorted(events_df, "transaction_id", "feed_id", "paid_amount") == [
        (7, 1, 10),
        (8, 3, 10),
    ]


@pytest.mark.parametrize("bytes_per_batch", [None, 1])
def test_alerts_are_independent_of_batch_size(spark, tmp_path, bytes_per_batch):
    start_query = alerts.stream_large_loss_alerts
    job = StreamingJobHarness(
        spark, tmp_path, "claim_transactions", start_query, threshold=Decimal("100")
    )
    initial_events = [
        event(10 * claim_id + 2, claim_id, "2021-01-01", paid=150.0)
        for claim_id in (1, 2, 3, 4)
    ]
    late_events = [
        event(11, 1, "2020-01-01", paid=120.0),
        event(21, 2, "2020-01-01", paid=-60.0),
        event(32, 5, "2020-01-01", paid=1.0),
    ]
    final_events = [event(33, 3, "2022-01-01", paid=100.0)]
    store = job.deliver_files(
        initial_events, late_events, final_events, bytes_per_batch=bytes_per_batch
    )
    alert_rows = collect_sorted(
        store.read("alerts"), "claim_id", "transaction_id", "incurred_at_alert"
    )
    assert alert_rows == [(1, 11, 120), (3, 33, 100), (4, 42, 150)]


def test_existing_store_rejects_new_checkpoint(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, "claim_transactions", balances.stream_development_cells
    )
    job.deliver(event(1, 1, "2025-03-01", paid=10.0))
    job.root = str(tmp_path / "restored")
    shutil.copytree(
        tmp_path / "store", job.root, ignore=shutil.ignore_patterns("_stream")
    )
    with pytest.raises(Exception, match="another checkpoint"):
        job.deliver(event(2, 1, "2025-04-01", paid=5.0))


def test_appended_loads_use_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "LOADS_PER_FOLD", 2)
    store = Store(spark, str(tmp_path))
    table = None
    load_counts = []
    for row_id in range(5):
        batch_df = spark.sql(f"SELECT {row_id} AS id, 2025 AS year")
        table = sink.append_and_compact(
            store, "log", table, store.write("log", batch_df, ["year"])
        )
        load_counts.append(len(table.loads()))
    assert load_counts == [1, 1, 2, 1, 2]
    assert collect_sorted(store.scan(table), "id") == [(n,) for n in range(5)]

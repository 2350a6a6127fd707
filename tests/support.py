"""Helpers for building small test tables and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators.staging import stage_table
from ladderbook.session import generate_unique_name
from ladderbook.sources.schemas import TABLES
from ladderbook.sources.store import Store

# These columns are rounded from a product of doubles, so they may differ by a cent.
ESTIMATE_COLUMNS = {
    "ultimate_loss",
    "ibnr_reserve",
    "total_unpaid",
    "estimated_ultimate_loss",
    "estimated_unpaid",
    "ultimate_error",
    "ultimate_change",
    "expected_amount",
    "deviation",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<fraction:double,weight:int>>": pa.list_(
        pa.struct([("fraction", pa.float64()), ("weight", pa.int32())])
    ),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``.

    Dates and timestamps may be ISO strings. Missing columns are null; extra columns are ignored.
    """
    columns = TABLES[table_name].columns
    parsers = {"date": date.fromisoformat, "timestamp": utc}

    def parse_value(column: str, value):
        dtype = columns[column]
        return (
            parsers[dtype](value)
            if isinstance(value, str) and dtype in parsers
            else value
        )

    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [{c: parse_value(c, row.get(c)) for c in columns} for row in rows], schema
    )


def raw(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name].ddl)


def make_staged_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return stage_table(raw(spark, table_name, rows))


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def event(
    transaction_id, claim_id, day, kind="PAYMENT", paid=0.0, reserved=0.0, **others
) -> dict:
    """Build an Auto ledger row created at noon on ``day``, for an accident in the same year."""
    return {
        "transaction_id": transaction_id,
        "claim_id": claim_id,
        "transaction_date": day,
        "transaction_year": int(day[:4]),
        "transaction_type": kind,
        "paid_amount": paid,
        "case_reserve_change": reserved,
        "accident_year": int(day[:4]),
        "line_of_business": "Auto",
        "created_at": f"{day} 12:00:00",
    } | others


def policy(policy_id, **others) -> dict:
    """Build a policy row covering all of 2025 at a premium of one dollar per day."""
    return {
        "policy_id": policy_id,
        "effective_date": "2025-01-01",
        "exposure_end_date": "2025-12-31",
        "line_of_business": "Auto",
        "state": "OH",
        "annual_premium": 365.0,
        "active_years": 1,
        "is_lapsed": False,
        "created_at": "2025-12-31",
    } | others


def claim(claim_id, **others) -> dict:
    """Build a header or ground-truth row for an open claim on policy 1, reported on 2025-02-01."""
    return {
        "claim_id": claim_id,
        "policy_id": 1,
        "accident_date": "2025-01-10",
        "report_date": "2025-02-01",
        "accident_year": 2025,
        "line_of_business": "Auto",
        "state": "OH",
        "status": "Open",
        "created_at": "2025-12-31",
    } | others


def make_feed_row(feed_id, transaction_id, batch_date="2026-01-31", **others) -> dict:
    """Build a feed row that passes validation unless ``others`` supplies invalid values."""
    return {
        "feed_id": feed_id,
        "batch_date": batch_date,
        "transaction_id": transaction_id,
        "claim_id": 1,
        "transaction_date": "2026-01-15",
        "transaction_type": "PAYMENT",
        "paid_amount": "10.00",
        "case_reserve_change": "-4",
        "accident_year": "2025",
        "line_of_business": "Auto",
        "created_at": f"{batch_date} 12:00:00",
    } | others


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if any are given."""
    selected_df = df.selectExpr(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def measured(spark: SparkSession):
    """Yield a dict that is populated with Spark stage metrics when the block exits.

    The keys are ``read_rows``, ``shuffled_rows``, ``shuffled_bytes`` and ``writer_bytes``.
    """
    sc = spark.sparkContext
    job_group = generate_unique_name()
    metrics = {}
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    metrics["read_rows"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled_rows"] = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics["writer_bytes"] = sum(
        s.peakExecutionMemory() for s in stages if s.outputRecords()
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at_commit(where: str, after: int = 0):
    """Simulate a crash on commit to the store whose path ends with ``where``.

    The first ``after`` commits to that store succeed.
    """
    original_commit = Store.commit
    allowed_commits = iter(range(after))

    def failing_commit(store, tables, **metadata):
        if store.root.endswith(where) and next(allowed_commits, None) is None:
            raise SimulatedCrash("killed by the test")
        original_commit(store, tables, **metadata)

    with mock.patch.object(Store, "commit", failing_commit):
        with pytest.raises(Exception, match="killed by the test"):
            yield


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql`` in DuckDB.

    Floating-point error is tolerated only in doubles and estimate columns.
    """
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, dtypes))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted(df)
    expected_rows = _sort_rows(expected)
    columns = df.columns
    estimate_columns = (
        ESTIMATE_COLUMNS if {"method", "measure"} & set(columns) else set()
    )
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            for column, value, expected_value in zip(columns, row, expected_row):
                assert _is_close(
                    value, expected_value, column in estimate_columns
                ), f"{column}: {row} is not {expected_row}"


def _is_close(actual, expected, is_estimate: bool) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return (
        abs(actual - expected) <= Decimal("0.01") if is_estimate else actual == expected
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

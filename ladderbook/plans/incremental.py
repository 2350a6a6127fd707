"""Incremental loads: append deliveries to the stored ledger and refresh the stored triangle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderbook.domain import LINE
from ladderbook.functions import dollars, exprs, literal_rows, one_of, total
from ladderbook.operators.feed import (
    EVENT_COLUMNS,
    accepted_events,
    convert_feed,
    new_events,
    rejected_rows,
)
from ladderbook.operators.rows import repartition_for_write
from ladderbook.operators.staging import stage_table
from ladderbook.operators.triangles import development_cells, triangle_from_cells
from ladderbook.operators.versions import get_latest_records
from ladderbook.plans.compaction import COMPACTED
from ladderbook.sources.store import Store

OPENING_DELIVERY = "opening"

# Each delivery has its own year partitions, so loading one never rewrites another. The delivery is
# also stored as a data column, so it remains available after the partitions are compacted.
_LEDGER_PARTITION_COLUMNS = ("part", "transaction_year")
_DELIVERY_EXPR = "string(batch_date) AS delivery"


def ingest_feed(feed: DataFrame, root: str) -> Store:
    """Publish a raw feed as typed ``events`` and a ``quarantine``, replacing both in one commit.

    Every feed row goes to exactly one of the two tables, including redelivered rows.
    """
    store = Store(feed.sparkSession, root)
    events = (accepted_events(feed), ["transaction_year"])
    store.commit(store.write_all(events=events, quarantine=(rejected_rows(feed), [])))
    return store


def read_ingested_rows(store: Store) -> DataFrame:
    """Read all :func:`ingest_feed` rows in typed form, with reject reasons for quarantined rows."""
    rejected = convert_feed(store.read("quarantine").drop("reject_reason")).drop(
        "original"
    )
    combined = rejected.unionByName(store.read("events"), allowMissingColumns=True)
    return combined.selectExpr(*rejected.columns)


def initialize_ledger(ledger: DataFrame, root: str) -> Store:
    """Create the stored ``ledger`` from the latest record of each event, if it does not exist."""
    store = Store(ledger.sparkSession, root)
    if "ledger" not in store.tables:
        events = get_latest_records(ledger, "transaction_id").selectExpr(
            *(
                c if c != "feed_id" else "CAST(NULL AS BIGINT) AS feed_id"
                for c in EVENT_COLUMNS
            ),
            f"'{OPENING_DELIVERY}' AS delivery",
        )
        files = store.write(
            "ledger", *_partition_by_delivery(events, _LEDGER_PARTITION_COLUMNS)
        ).hiding("part")
        store.commit(
            {"ledger": files},
            deliveries=[OPENING_DELIVERY],
            ledger_rows=store.scan(files).count(),
        )
    return store


def load_deliveries(feed: DataFrame, root: str) -> Store:
    """Idempotently append each delivery's new events from a raw ``feed`` to the ledger at ``root``.

    Events are deduplicated by keeping the first accepted row. Rejected rows go to ``quarantine``
    and per-delivery counts to ``batches``. Previously loaded deliveries are skipped.

    All pending deliveries are checked against the stored ledger in one pass, then committed one by
    one in date order, so an interrupted load resumes at the first uncommitted delivery.
    """
    store = Store(feed.sparkSession, root)
    pending = feed.filter(
        f"NOT {one_of('string(batch_date)', store.notes['deliveries'])}"
    )
    events = new_events(pending, store.read("ledger"))
    table_files = store.write_all(
        ledger=_partition_by_delivery(
            events.selectExpr(*EVENT_COLUMNS, _DELIVERY_EXPR), _LEDGER_PARTITION_COLUMNS
        ),
        quarantine=_partition_by_delivery(
            rejected_rows(pending).selectExpr("*", _DELIVERY_EXPR)
        ),
    )
    rejected = store.scan(table_files["quarantine"])
    inserted = store.scan(table_files["ledger"])
    batches = []
    ledger_row_count = store.notes["ledger_rows"]
    for counts in sorted(_counts_by_delivery(pending, rejected, inserted).collect()):
        ledger_row_count += counts.inserted
        batches.append((*counts, ledger_row_count))
    table_files["batches"] = store.write(
        "batches", *_partition_by_delivery(_build_batch_log(store.spark, batches))
    )
    table_files = {name: files.hiding("part") for name, files in table_files.items()}

    for delivery, *_, ledger_row_count in batches:
        delivery_files = {
            name: files.only("part", [delivery]) for name, files in table_files.items()
        }
        loaded = [*store.notes["deliveries"], delivery]
        store.commit(
            store.extended(delivery_files),
            deliveries=loaded,
            ledger_rows=ledger_row_count,
        )
    if "batches" not in store.tables:
        store.commit({name: table_files[name] for name in ("quarantine", "batches")})
    return store


def refresh_triangle(ledger: Store, root: str) -> Store:
    """Incrementally refresh the ``triangle`` at ``root`` from a stored ledger's deliveries.

    The triangle is stored together with its sparse ``cells``. A refresh adds the cells of pending
    deliveries and reads no other ledger rows. ``previous_cumulative`` and ``is_restated`` show how
    the last refresh changed existing cells.
    """
    store = Store(ledger.spark, root)
    applied = store.notes.get("deliveries", [])
    pending = [name for name in ledger.notes["deliveries"] if name not in applied]
    if not pending:
        return store

    pruned_ledger = ledger.scan(
        ledger.tables["ledger"].only("part", [*pending, COMPACTED])
    )
    cells = development_cells(
        stage_table(pruned_ledger.filter(one_of("delivery", pending)))
    )
    if applied:
        cells = development_cells(cells.unionByName(store.read("cells")))
    cell_files = store.write("cells", cells)
    triangle = triangle_from_cells(store.scan(cell_files))
    previous = store.read("triangle") if applied else triangle.limit(0)
    triangle_files = store.write("triangle", _with_restatements(triangle, previous))
    store.commit(
        {"cells": cell_files, "triangle": triangle_files}, deliveries=applied + pending
    )
    return store


def _partition_by_delivery(
    df: DataFrame, partition_cols: Sequence[str] = ("part",)
) -> tuple:
    return repartition_for_write(df.selectExpr("*", "delivery AS part"), partition_cols)


def _counts_by_delivery(
    received: DataFrame, rejected: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Return row counts by outcome and the inserted paid cents for each delivery date."""
    outcomes = (
        received.selectExpr(_DELIVERY_EXPR, "'received' AS outcome")
        .unionByName(rejected.selectExpr("delivery", "'rejected' AS outcome"))
        .unionByName(
            stage_table(inserted).selectExpr(
                "delivery", "'inserted' AS outcome", "paid_cents"
            ),
            allowMissingColumns=True,
        )
    )
    count_exprs = [
        f"count_if(outcome = '{c}') AS {c}"
        for c in ("received", "rejected", "inserted")
    ]
    return outcomes.groupBy("delivery").agg(
        *exprs(*count_exprs, f"{total('paid_cents')} AS paid_cents")
    )


def _build_batch_log(spark: SparkSession, batches: list[tuple]) -> DataFrame:
    schema = """delivery STRING, received BIGINT, rejected BIGINT, inserted BIGINT,
                 paid_cents BIGINT, ledger_rows BIGINT"""
    return spark.sql(f"SELECT {literal_rows(batches, schema)}").selectExpr(
        "date(delivery) AS batch_date",
        "received",
        "rejected",
        "received - rejected - inserted AS skipped",
        "inserted",
        f"{dollars('paid_cents')} AS paid_inserted",
        "ledger_rows",
        "delivery",
    )


def _with_restatements(triangle: DataFrame, previous: DataFrame) -> DataFrame:
    """Flag restated cells. The join key is a struct, which makes the match on line null-safe."""
    join_key_expr = f"struct({LINE}, measure, accident_year, development_age) AS cell"
    previous_amounts = previous.selectExpr(
        join_key_expr, "cumulative_amount AS previous_cumulative"
    )
    return (
        triangle.selectExpr("*", join_key_expr)
        .join(previous_amounts, "cell", "left")
        .selectExpr(
            *triangle.columns,
            "previous_cumulative",
            "coalesce(previous_cumulative != cumulative_amount, false) AS is_restated",
        )
    )

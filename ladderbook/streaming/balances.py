"""Incrementally update development cells and claim positions from a raw ledger stream.

Both use only sums and maxima, so they are independent of arrival order, and Spark's map-side
partial aggregation reduces a hot key's rows before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderbook.domain import LINE
from ladderbook.functions import cents, dollars, exprs, total
from ladderbook.operators.staging import stage_table
from ladderbook.sources.store import Files, Store
from ladderbook.streaming.sink import (
    get_current_records,
    upsert_changes,
    write_changes,
    write_to_store,
)

_EVENT_STATUS_EXPR = """CASE transaction_type WHEN 'OPEN' THEN 'Open'
                                                WHEN 'CLOSE' THEN 'Closed'
                                                WHEN 'REOPEN' THEN 'Reopened' END"""


def stream_development_cells(
    ledger: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``cells`` table at ``root``.

    The table has a few hundred rows, too few to justify a state store on every shuffle partition,
    so each micro-batch adds its sums to the stored totals and overwrites the table.
    """
    cell_keys = [LINE, "accident_year", "development_age"]

    def apply_batch(batch_df: DataFrame, store: Store) -> dict[str, Files]:
        amounts = (
            stage_table(batch_df)
            .filter("accident_year <= transaction_year")
            .selectExpr("*", "transaction_year - accident_year + 1 AS development_age")
            .selectExpr(
                *cell_keys, "1L AS transaction_count", "paid_cents", "incurred_cents"
            )
        )
        if store.tables:
            measures = (
                "transaction_count",
                cents("incremental_paid"),
                cents("incremental_incurred"),
            )
            amounts = amounts.union(
                store.read("cells").selectExpr(*cell_keys, *measures)
            )
        cells = amounts.groupBy(*cell_keys).agg(
            *exprs(
                "sum(transaction_count) AS transaction_count",
                f"{dollars(total('paid_cents'))} AS incremental_paid",
                f"{dollars(total('incurred_cents'))} AS incremental_incurred",
            )
        )
        return {"cells": store.write("cells", cells)}

    return write_to_store(ledger, root, apply_batch, every=every)


def stream_claim_positions(
    ledger: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the balances and status of claims changed by each micro-batch; see :func:`positions`.

    The status comes from the OPEN, CLOSE or REOPEN event with the highest transaction ID, not the
    latest arrival, so a late OPEN never overrides a CLOSE.
    """
    status_order = "IF(status IS NULL, NULL, struct(transaction_id, created_at))"
    position_updates = (
        stage_table(ledger)
        .filter("claim_id IS NOT NULL")
        .selectExpr("*", f"{_EVENT_STATUS_EXPR} AS status")
        .groupBy("claim_id")
        .agg(
            *exprs(
                f"{dollars(total('paid_cents'))} AS paid_to_date",
                f"{dollars(total('reserve_cents'))} AS case_reserve",
                "max(transaction_date) AS last_activity_date",
                f"max_by(status, {status_order}) AS status",
            )
        )
    )

    def apply_batch(batch_df: DataFrame, store: Store) -> dict[str, Files]:
        files = write_changes(store, "positions", batch_df)
        return {"positions": upsert_changes(store, "positions", files, "claim_id")}

    return write_to_store(position_updates, root, apply_batch, "update", every)


def positions(store: Store) -> DataFrame:
    """Return the current position of each claim, as written by :func:`stream_claim_positions`."""
    return get_current_records(store.read("positions"), "claim_id")

"""Validate and deduplicate incoming feed records, and append new events to the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderbook.operators.feed import new_events, rejected_rows
from ladderbook.operators.membership import likely_matches
from ladderbook.operators.rows import repartition_for_write
from ladderbook.sources.store import Files, Store
from ladderbook.streaming.sink import (
    advance_high_water_mark,
    append_and_compact,
    delete_by_keys,
    write_to_store,
)

_DEDUP_KEY = "transaction_id"
_ARRIVAL_ORDER = "struct(batch_date, feed_id)"


def stream_feed_to_ledger(
    feed: DataFrame, ledger: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append raw ``feed`` stream events not in the static ``ledger`` to ``events`` at ``root``.

    Deduplication keeps the earliest valid record by ``batch_date`` and ``feed_id``. If that record
    arrives out of order, it replaces the stored duplicate, so the result does not depend on
    micro-batch boundaries. Duplicates are checked against the stored events, so there is no
    streaming state that could expire. Rejected rows go to ``quarantine`` in the same commit.
    """

    def apply_batch(batch_df: DataFrame, store: Store) -> dict[str, Files]:
        is_late = advance_high_water_mark(
            store, batch_df, "unix_date(batch_date)", "feed_id"
        )
        events = new_events(batch_df, ledger)
        existing = dict(store.tables)
        if existing:
            stored = store.read("events").selectExpr(
                _DEDUP_KEY, f"{_ARRIVAL_ORDER} AS stored_order"
            )
            events = (
                events.join(
                    likely_matches(stored, batch_df, _DEDUP_KEY), _DEDUP_KEY, "left"
                )
                .filter(f"stored_order IS NULL OR {_ARRIVAL_ORDER} < stored_order")
                .drop("stored_order")
            )
        written = store.write_all(
            events=repartition_for_write(events, ["transaction_year"]),
            quarantine=(rejected_rows(batch_df), []),
        )
        if is_late:
            upsert_keys = store.scan(written["events"]).select(_DEDUP_KEY)
            existing["events"] = delete_by_keys(store, "events", upsert_keys)
        return {
            name: append_and_compact(store, name, existing.get(name), written[name])
            for name in written
        }

    return write_to_store(feed, root, apply_batch, every=every)

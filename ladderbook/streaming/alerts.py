"""Raise one alert per claim when its incurred loss first reaches a threshold."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ladderbook.functions import dollars, exprs
from ladderbook.operators.membership import likely_matches
from ladderbook.operators.skew import find_hot_keys, with_running_total, skew_join
from ladderbook.operators.staging import stage_table
from ladderbook.operators.versions import get_earliest_records
from ladderbook.session import materialize
from ladderbook.sources.store import Files, Store
from ladderbook.streaming.sink import (
    advance_high_water_mark,
    append_and_compact,
    get_current_records,
    upsert_changes,
    delete_by_keys,
    write_changes,
    write_to_store,
)

_ARRIVAL_ORDER = ("created_at", "transaction_id")


def stream_large_loss_alerts(
    ledger: DataFrame, root: str, threshold: Decimal, every: str | None = None
) -> StreamingQuery:
    """Append to ``alerts`` at ``root`` when a claim's loss first reaches ``threshold`` dollars.

    Events in the raw ``ledger`` stream are deduplicated, keeping the earliest arrival. An alert is
    never repeated, and is not retracted if the loss later falls. If a file arrives out of order,
    the affected claims are recomputed from their first event and their alerts are corrected, so
    the result does not depend on micro-batch boundaries.

    State is kept in tables committed with the alerts: ``arrivals`` holds the processed events and
    ``claims`` holds per-claim totals. A per-claim stateful function would have to sort and process
    a hot key's entire batch in one task, whereas this running total is split across tasks.
    """

    def apply_batch(batch_df: DataFrame, store: Store) -> dict[str, Files]:
        events = stage_table(batch_df).selectExpr(
            "claim_id", *_ARRIVAL_ORDER, "transaction_date", "incurred_cents"
        )
        is_late = advance_high_water_mark(
            store, batch_df, "unix_micros(created_at)", "transaction_id"
        )
        new_arrivals = get_earliest_records(events, "transaction_id")
        existing = dict(store.tables)
        if existing:
            seen = store.read("arrivals").selectExpr(
                "transaction_id", "created_at AS seen_at"
            )
            new_arrivals = (
                new_arrivals.join(
                    likely_matches(seen, batch_df, "transaction_id"),
                    "transaction_id",
                    "left",
                )
                .filter("seen_at IS NULL OR created_at < seen_at")
                .drop("seen_at")
            )
        written = {"arrivals": store.write("arrivals", new_arrivals)}
        pending_events = store.scan(written["arrivals"])
        prior_state = store.read("claims") if existing else None
        if is_late:
            affected_claims = _get_affected_claims(
                pending_events, store.read("arrivals")
            )
            existing["arrivals"] = delete_by_keys(
                store, "arrivals", pending_events.select("transaction_id")
            )
            existing["alerts"] = delete_by_keys(store, "alerts", affected_claims)
            pending_events = store.scan(existing["arrivals"] + written["arrivals"])
            pending_events = likely_matches(pending_events, affected_claims, "claim_id")
            pending_events = skew_join(
                pending_events,
                affected_claims,
                find_hot_keys(pending_events, "claim_id"),
                "inner",
            )
            prior_state = affected_claims.selectExpr(
                "claim_id", "0L AS incurred_cents", "false AS is_alerted"
            )
        elif prior_state is not None:
            candidate_state = likely_matches(prior_state, pending_events, "claim_id")
            prior_state = get_current_records(candidate_state, "claim_id").drop(
                "new_alert"
            )

        updated_state = _update_claim_state(
            pending_events, prior_state, math.ceil(threshold * 100)
        )
        state_files = write_changes(store, "claims", updated_state)
        new_alerts = (
            store.scan(state_files)
            .dropna(subset="new_alert")
            .select("claim_id", "new_alert.*")
        )
        written["alerts"] = store.write("alerts", new_alerts)
        updated_tables = {
            name: append_and_compact(store, name, existing.get(name), written[name])
            for name in written
        }
        return updated_tables | {
            "claims": upsert_changes(store, "claims", state_files, "claim_id")
        }

    return write_to_store(ledger, root, apply_batch, every=every)


def _get_affected_claims(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the claim IDs of the ``incoming`` events and of the stored versions they supersede."""
    key = "transaction_id"
    superseded = likely_matches(stored, incoming, key).join(incoming.select(key), key)
    return materialize(
        incoming.unionByName(superseded).select("claim_id").dropna().distinct()
    )


def _update_claim_state(
    events: DataFrame, prior_state: DataFrame | None, threshold_cents: int
) -> DataFrame:
    """Return the updated state of claims with new ``events``, including any newly raised alert.

    Each claim's stored total is unioned with its events as a row with a null arrival time, which
    sorts first. This avoids joining the events to the state.
    """
    events = events.filter("claim_id IS NOT NULL AND incurred_cents IS NOT NULL")
    increments = events.selectExpr("*", "false AS is_alerted")
    if prior_state is not None:
        increments = increments.unionByName(prior_state, allowMissingColumns=True)

    hot_keys = find_hot_keys(events, "claim_id")
    threshold_reached = f"so_far >= {threshold_cents}"
    alert_expr = f"""min_by(
        struct(transaction_id, transaction_date, {dollars('so_far')} AS incurred_at_alert),
        IF({threshold_reached}, struct(created_at, transaction_id), NULL))"""
    return (
        with_running_total(
            increments, hot_keys, _ARRIVAL_ORDER, "incurred_cents", "so_far"
        )
        .groupBy("claim_id")
        .agg(
            *exprs(
                "sum(incurred_cents) AS incurred_cents",
                f"bool_or(is_alerted OR {threshold_reached}) AS is_alerted",
                f"IF(bool_or(is_alerted), NULL, {alert_expr}) AS new_alert",
            )
        )
    )

"""Derive claim headers, payments, case reserves and ledger events from claim lifecycle facts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import dollars, listed, literal
from ladderbook.operators.skew import assign_surrogate_keys, find_hot_keys, skew_join

_IS_VALID_ENTRY = (
    "entry -> entry.weight > 0 AND entry.fraction >= 0 AND entry.fraction < 1"
)

IS_PAYABLE = f"""coalesce(
    settle_date >= report_date AND base_loss_cents >= 0 AND adequacy > 0
    AND exists(payment_plan, {_IS_VALID_ENTRY}), false)"""
"""SQL predicate for claim facts that have valid inputs for a payment schedule."""

_REOPENS = "(reopen_date IS NOT NULL AND reopen_loss_cents IS NOT NULL)"
_RECLOSES = f"({_REOPENS} AND reclose_date IS NOT NULL)"
_HEADER_COLUMNS = (
    "claim_id",
    "policy_id",
    "accident_date",
    "report_date",
    "accident_year",
    LINE,
)


def enrich_claims(claim_facts: DataFrame, policy_facts: DataFrame) -> DataFrame:
    """Add the accident year and the policy's line and state (null if no policy matches)."""
    segments = policy_facts.select("policy_id", LINE, "state")
    return skew_join(
        claim_facts, segments, find_hot_keys(claim_facts, "policy_id")
    ).selectExpr(
        *claim_facts.columns, "year(accident_date) AS accident_year", LINE, "state"
    )


def claim_outcomes(claims: DataFrame, valuation: date) -> DataFrame:
    """Return the true ultimate loss of each enriched claim, reported or not, for backtesting."""
    return claims.selectExpr(
        *_HEADER_COLUMNS,
        f"report_date <= {literal(valuation)} AS is_reported",
        f"{dollars('base_loss_cents + coalesce(reopen_loss_cents, 0)')} AS ultimate_loss",
    )


def claim_status_as_of(claims: DataFrame, valuation: date) -> DataFrame:
    """Return headers for enriched claims reported by ``valuation``, with status as of that date."""

    def has_occurred(date_column: str) -> str:
        return f"coalesce({date_column} <= {literal(valuation)}, false)"

    status = f"""CASE WHEN NOT {has_occurred('settle_date')} THEN 'Open'
                      WHEN {has_occurred('reopen_date')} AND NOT {has_occurred('reclose_date')}
                          THEN 'Reopened'
                      ELSE 'Closed' END"""
    last_close_date = f"IF({has_occurred('reclose_date')}, reclose_date, settle_date)"
    return claims.filter(f"report_date <= {literal(valuation)}").selectExpr(
        *_HEADER_COLUMNS,
        "state",
        f"{status} AS status",
        f"IF({status} = 'Closed', {last_close_date}, NULL) AS closed_date",
    )


def payment_schedule(claim_facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Schedule each payable claim's valid plan entries and allocate its loss to them by weight.

    Shares are rounded down and the remainder goes to the last payment, made on the settlement
    date, so they sum exactly to the loss. The calculation is per row and needs no shuffle.
    ``keep`` lists additional claim columns to include in the output.
    """
    return _payments(claim_facts, keep).drop("remaining_cents")


def _payments(claim_facts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Build the :func:`payment_schedule`, including ``remaining_cents`` after each payment."""
    sorted_entries = f"""sort_array(transform(
        filter(payment_plan, {_IS_VALID_ENTRY}),
        (entry, position) -> struct(entry.fraction, position, entry.weight)))"""
    share = """coalesce(try_multiply(base_loss_cents, entry.weight) DIV all_weights,
                        CAST(base_loss_cents AS DECIMAL(20,0)) * entry.weight DIV all_weights)"""
    shares = f"""aggregate(entries, 0L, (so_far, entry) -> so_far + entry.weight,
        all_weights -> transform(entries, entry -> struct(entry.fraction, {share} AS cents)))"""
    # Hillis-Steele prefix sum: each pass adds the partial sum at twice the previous offset.
    cumulative_paid = """aggregate(sequence(0, int(log2(size(shares)))), shares.cents, (sums, pass) ->
        transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, pass)), 0)))"""
    shares_with_paid = f"""zip_with(shares, {cumulative_paid},
        (share, paid) -> struct(share.fraction, share.cents, paid))"""
    day_offset = (
        "CAST(floor(share.fraction * datediff(settle_date, report_date)) AS INT)"
    )
    return (
        claim_facts.filter(IS_PAYABLE)
        .selectExpr("*", f"{sorted_entries} AS entries")
        .selectExpr("*", f"{shares} AS shares")
        .selectExpr("*", "size(shares) - 1 AS last_position")
        # The arrays are never empty, but for a plain explode Spark would infer a non-empty filter
        # that evaluates each array twice more.
        .selectExpr("*", f"posexplode_outer({shares_with_paid}) AS (position, share)")
        .selectExpr("*", "position = last_position AS is_last")
        .selectExpr(
            "claim_id",
            *keep,
            "position + 1 AS payment_no",
            f"IF(is_last, settle_date, date_add(report_date, {day_offset})) AS payment_date",
            "share.cents + IF(is_last, base_loss_cents - share.paid, 0) AS amount_cents",
            "is_last",
            "IF(is_last, 0, base_loss_cents - share.paid) AS remaining_cents",
        )
    )


def case_reserve_path(claim_facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the :func:`payment_schedule` with the outstanding case reserve after each payment.

    The initial reserve is the base loss multiplied by ``adequacy``. This bias decays with the
    unpaid share, so the reserve ends at exactly zero.
    """

    def reserve_expr(remaining: str) -> str:
        unpaid_share = f"({remaining}) / greatest(base_loss_cents, 1)"
        return f"CAST(rint(({remaining}) * power(adequacy, {unpaid_share})) AS BIGINT)"

    return (
        _payments(claim_facts, [*keep, "base_loss_cents", "adequacy"])
        .selectExpr(
            "* EXCEPT (remaining_cents)",
            "CAST(rint(base_loss_cents * adequacy) AS BIGINT) AS opening_reserve_cents",
            "remaining_cents",
        )
        .selectExpr("*", f"{reserve_expr('remaining_cents')} AS reserve_cents")
        .selectExpr(
            "*",
            f"reserve_cents - {reserve_expr('remaining_cents + amount_cents')} AS reserve_change_cents",
        )
    )


def claim_ledger(claims: DataFrame, valuation: date, id_offset: int = 0) -> DataFrame:
    """Build the ledger for the enriched claims as of ``valuation``.

    A claim opens, has payments until it closes, and may reopen and close once more. Transaction
    ids are assigned before future events are filtered out, so a later valuation only adds rows.
    """
    payment_count = f"size(filter(payment_plan, {_IS_VALID_ENTRY}))"
    with_ids = assign_surrogate_keys(
        claims.filter(IS_PAYABLE).selectExpr(
            "*",
            f"1 + {payment_count} + int({_REOPENS}) + int({_RECLOSES}) AS event_count",
        ),
        order=["claim_id"],
        name="first_id",
        id_offset=id_offset,
        width="event_count",
    )
    date_columns = ("report_date", "reopen_date", "reclose_date")
    reserve_path = case_reserve_path(
        with_ids,
        keep=["first_id", "accident_year", LINE, "reopen_loss_cents", *date_columns],
    )
    return (
        reserve_path.selectExpr(
            "*", f"explode(array({listed(_events_at_payment())})) AS event"
        )
        .filter(f"event.happens AND event.day <= {literal(valuation)}")
        .selectExpr(
            "first_id + event.position AS transaction_id",
            "claim_id",
            "event.day AS transaction_date",
            "year(event.day) AS transaction_year",
            "event.kind AS transaction_type",
            f"{dollars('event.paid')} AS paid_amount",
            f"{dollars('event.reserved')} AS case_reserve_change",
            "accident_year",
            LINE,
        )
    )


def _events_at_payment() -> list[str]:
    """Return SQL structs for the ledger events that a payment row can emit.

    Every payment emits its own event. The first also emits the opening event, and the last emits
    any reopen and reclose events.
    """

    def event_struct(
        condition: str,
        position: str,
        event_date: str,
        event_type: str,
        paid: str,
        reserve_change: str,
    ) -> str:
        return f"""struct({condition} AS happens, {position} AS position, {event_date} AS day,
                          {event_type} AS kind, {paid} AS paid, {reserve_change} AS reserved)"""

    reopen_reserve = "CAST(rint(reopen_loss_cents * adequacy) AS BIGINT)"
    return [
        event_struct(
            condition="payment_no = 1",
            position="0",
            event_date="report_date",
            event_type="'OPEN'",
            paid="0L",
            reserve_change="opening_reserve_cents",
        ),
        event_struct(
            condition="true",
            position="payment_no",
            event_date="payment_date",
            event_type="IF(is_last, 'CLOSE', 'PAYMENT')",
            paid="amount_cents",
            reserve_change="reserve_change_cents",
        ),
        event_struct(
            condition=f"is_last AND {_REOPENS}",
            position="payment_no + 1",
            event_date="reopen_date",
            event_type="'REOPEN'",
            paid="0L",
            reserve_change=reopen_reserve,
        ),
        event_struct(
            condition=f"is_last AND {_RECLOSES}",
            position="payment_no + 2",
            event_date="reclose_date",
            event_type="'CLOSE'",
            paid="reopen_loss_cents",
            reserve_change=f"-{reopen_reserve}",
        ),
    ]

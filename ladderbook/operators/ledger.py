"""Compute ledger balances per claim, per event and per month end."""

from datetime import date

from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import (
    dollars,
    exprs,
    listed,
    literal,
    month_index,
    month_start,
    ratio,
    total,
)
from ladderbook.operators.rows import fill_periods
from ladderbook.operators.skew import find_hot_keys, with_running_total
from ladderbook.operators.versions import get_latest_records

EVENT_ORDER = ("transaction_date", "transaction_id", "created_at")

_CUMULATIVE_LINE_WINDOW = f"OVER (PARTITION BY {LINE} ORDER BY month)"


def valuation_cut(
    claims: DataFrame, ledger: DataFrame, valuation: date
) -> tuple[DataFrame, DataFrame]:
    """Return the claims and ledger rows as of ``valuation``, with ids and values unchanged.

    Filters on dates rather than year partitions, since a row may be stored under another year.
    """
    return (
        claims.filter(f"report_date <= {literal(valuation)}"),
        ledger.filter(f"transaction_date <= {literal(valuation)}"),
    )


def claim_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate the event count and the paid, reserve and incurred cents per claim.

    Join claim headers to this instead of the ledger to avoid skew from claims with many events.
    """
    amounts = ("paid_cents", "reserve_cents", "incurred_cents")
    return (
        ledger.filter("claim_id IS NOT NULL")
        .groupBy("claim_id")
        .agg(
            *exprs(
                "count(*) AS transaction_count",
                *(f"{total(a)} AS {a}" for a in amounts),
            )
        )
    )


def claim_balances(ledger: DataFrame) -> DataFrame:
    """Return the paid, case reserve and incurred amounts to date for each claim in the ledger."""
    return claim_totals(ledger).selectExpr(
        "claim_id",
        "transaction_count",
        f"{dollars('paid_cents')} AS paid_to_date",
        f"{dollars('reserve_cents')} AS case_reserve",
        f"{dollars('incurred_cents')} AS incurred_to_date",
    )


def latest_transaction(ledger: DataFrame) -> DataFrame:
    """Return the latest version of the event with the highest transaction id for each claim."""
    event_columns = (
        "claim_id",
        "transaction_id",
        "transaction_date",
        "transaction_type",
    )
    df = ledger.filter("claim_id IS NOT NULL").selectExpr(
        *event_columns, "paid_cents", "reserve_cents", "created_at"
    )
    return get_latest_records(
        df, "claim_id", by="struct(transaction_id, created_at)"
    ).selectExpr(
        *event_columns,
        f"{dollars('paid_cents')} AS paid_amount",
        f"{dollars('reserve_cents')} AS case_reserve_change",
    )


def running_case_reserve(ledger: DataFrame) -> DataFrame:
    """Return each claim event with the outstanding case reserve after it."""
    events = ledger.filter("claim_id IS NOT NULL").selectExpr(
        "claim_id", *EVENT_ORDER, "paid_cents", "reserve_cents"
    )
    balances = with_running_total(
        events,
        find_hot_keys(events, "claim_id"),
        EVENT_ORDER,
        "coalesce(reserve_cents, 0)",
        "balance",
    )
    return balances.selectExpr(
        "claim_id",
        "transaction_id",
        "transaction_date",
        f"{dollars('paid_cents')} AS paid_amount",
        f"{dollars('reserve_cents')} AS case_reserve_change",
        f"{dollars('balance')} AS case_reserve",
    )


def large_losses(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` claims by incurred loss per line and accident year, with loss shares."""
    keys = [LINE, "accident_year"]
    losses = (
        ledger.filter(
            f"claim_id IS NOT NULL AND {LINE} IS NOT NULL AND accident_year IS NOT NULL"
        )
        .groupBy(*keys, "claim_id")
        .agg(*exprs(f"{total('incurred_cents')} AS loss"))
    )
    # Spark applies this rank limit in each task before the shuffle, so no task receives an entire
    # group. Computing the group total over the same window would disable that optimization.
    rank = (
        f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY loss DESC, claim_id)"
    )
    top_losses = losses.selectExpr("*", f"{rank} AS loss_rank").filter(
        f"loss_rank <= {top_n}"
    )
    group_losses = losses.groupBy(*keys).agg(*exprs("sum(loss) AS group_loss"))
    return top_losses.join(group_losses, keys).selectExpr(
        *keys,
        "loss_rank",
        "claim_id",
        f"{dollars('loss')} AS incurred_loss",
        f"{ratio('loss', 'group_loss')} AS loss_share",
    )


def case_reserve_roll_forward(ledger: DataFrame, valuation: date) -> DataFrame:
    """Compute each line's monthly opening and closing case reserve, with movements by cause."""
    is_new = "transaction_type <=> 'OPEN'"
    is_reopened = "transaction_type <=> 'REOPEN'"
    movements = {
        "opened": total("reserve_cents", is_new),
        "reopened": total("reserve_cents", is_reopened),
        "change": total("reserve_cents"),
        "paid": total("paid_cents"),
    }
    monthly = (
        ledger.filter(f"transaction_date <= {literal(valuation)}")
        .groupBy(*exprs(LINE, f"{month_index('transaction_date')} AS month"))
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in movements.items())))
    )
    return (
        fill_periods(
            monthly, [LINE], "month", month_index(literal(valuation)), list(movements)
        )
        .selectExpr("*", f"sum(change) {_CUMULATIVE_LINE_WINDOW} AS closing")
        .selectExpr(
            LINE,
            f"{month_start('month')} AS month_start",
            f"{dollars('closing - change')} AS opening_reserve",
            f"{dollars('opened')} AS new_reserves",
            f"{dollars('reopened')} AS reopened_reserves",
            f"{dollars('change - opened - reopened')} AS other_changes",
            f"{dollars('closing')} AS closing_reserve",
            f"{dollars('paid')} AS paid_amount",
        )
    )


def open_claim_inventory(
    ledger: DataFrame, valuation: date, aged_days: int = 365
) -> DataFrame:
    """Compute each line's open claim count, aged claim count and case reserve at every month end.

    Aged claims are open claims older than ``aged_days``. To avoid exploding a claim into a row per
    open month, each open period emits a positive delta at its start and a negative delta at its
    end. The inventory is the running sum of those deltas.
    """
    last_month = f"({month_index(f'date_add({literal(valuation)}, 1)')} - 1)"
    aged_month = (
        f"greatest(month, {month_index(f'date_add(start_date, {aged_days + 1})')})"
    )
    metrics = ["claims", "aged", "reserve"]
    movements = (
        _open_periods(ledger.filter(f"transaction_date <= {literal(valuation)}"))
        .selectExpr(
            LINE,
            f"""stack(3, month, 1, 0, reserve,
                         least({aged_month}, next_month), 0, 1, 0L,
                         next_month, -1, -1, -reserve) AS (month, {listed(metrics)})""",
        )
        .filter(f"month <= {last_month}")
        .groupBy(LINE, "month")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in metrics)))
    )
    return (
        fill_periods(movements, [LINE], "month", last_month, metrics)
        .selectExpr(
            LINE,
            f"last_day({month_start('month')}) AS month_end",
            f"sum(claims) {_CUMULATIVE_LINE_WINDOW} AS open_claims",
            f"sum(aged) {_CUMULATIVE_LINE_WINDOW} AS aged_claims",
            f"{dollars(f'sum(reserve) {_CUMULATIVE_LINE_WINDOW}')} AS case_reserve",
        )
        .filter("open_claims > 0")
    )


def _open_periods(ledger: DataFrame) -> DataFrame:
    """Return the months whose events left a claim open, with its reserve and next event month.

    Events are pre-aggregated, so the window processes at most one row per claim and month.
    """
    sort_keys = listed(EVENT_ORDER)
    claim_window = "OVER (PARTITION BY claim_id ORDER BY month)"
    return (
        ledger.filter("claim_id IS NOT NULL")
        .groupBy(*exprs("claim_id", f"{month_index('transaction_date')} AS month"))
        .agg(
            *exprs(
                f"min_by({LINE}, struct({sort_keys})) AS first_line",
                "min(transaction_date) AS first_date",
                f"max_by(transaction_type <=> 'CLOSE', struct({sort_keys})) AS ends_closed",
                f"{total('reserve_cents')} AS change",
            )
        )
        .selectExpr(
            f"first_value(first_line) {claim_window} AS {LINE}",
            f"first_value(first_date) {claim_window} AS start_date",
            "month",
            f"lead(month) {claim_window} AS next_month",
            f"sum(change) {claim_window} AS reserve",
            "ends_closed",
        )
        .filter("NOT ends_closed")
    )

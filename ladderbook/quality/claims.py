"""Consistency checks across claim headers, the ledger and the ground-truth losses."""

from datetime import date

from pyspark.sql import DataFrame

from ladderbook.functions import dollars, exprs, literal
from ladderbook.operators.ledger import (
    claim_totals,
    latest_transaction,
    running_case_reserve,
)
from ladderbook.operators.membership import likely_matches
from ladderbook.operators.rows import repeat_rows
from ladderbook.operators.skew import find_hot_keys, skew_join
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize_and_count


def check_valuation_cut(
    claims: DataFrame, truth: DataFrame, ledger: DataFrame, valuation: date
) -> DataFrame:
    """Return records dated after ``valuation`` and claims reported in only headers or truth."""
    post_valuation_events = (
        ledger.filter(f"transaction_date > {literal(valuation)}")
        .selectExpr(
            "'transaction_after_valuation' AS violation", "transaction_id AS record_id"
        )
        .distinct()
    )
    violations_expr = f"""array(
        IF(last_report > {literal(valuation)}, 'report_after_valuation', NULL),
        IF(in_truth, NULL, 'claim_not_reported_in_truth'),
        IF(in_headers, NULL, 'reported_truth_without_claim'))"""
    return (
        claims.selectExpr("claim_id", "report_date", "true AS is_header")
        .unionByName(
            truth.filter("is_reported").selectExpr("claim_id", "false AS is_header"),
            allowMissingColumns=True,
        )
        .groupBy("claim_id")
        .agg(
            *exprs(
                "max(report_date) AS last_report",
                "bool_or(is_header) AS in_headers",
                "bool_or(NOT is_header) AS in_truth",
            )
        )
        .selectExpr(
            f"explode(array_compact({violations_expr})) AS violation",
            "claim_id AS record_id",
        )
        .unionByName(post_valuation_events)
    )


def check_closed_no_reserve(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return claims marked closed in any header whose reserve changes do not sum to exactly zero."""
    closed_ids = claims.filter("claim_status = 'Closed'").select("claim_id").distinct()
    return (
        claim_totals(ledger)
        .filter("reserve_cents != 0")
        .join(closed_ids, "claim_id")
        .selectExpr(
            "claim_id", f"{dollars('reserve_cents')} AS case_reserve_at_valuation"
        )
    )


def aggregate_by_claim(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per claim, with summed amounts and the earliest event date.

    Events with a null ``claim_id`` form their own group, so the ledger totals are preserved.
    """
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("paid_cents", "reserve_cents", "incurred_cents")
    )
    min_date_expr = "min(transaction_date) AS transaction_date"
    return ledger.groupBy("claim_id").agg(*exprs(min_date_expr, *sum_exprs))


def find_out_of_order_events(
    claims: DataFrame, ledger: DataFrame, ledger_by_claim: DataFrame | None = None
) -> DataFrame:
    """Return the distinct :func:`check_event_order` violations, with their counts in ``pairs``.

    Events are first filtered against a worst-case summary of each claim's headers. Only failing
    events are joined to the headers, so multiple header versions do not fan out valid events.

    A claim has a failing event only if its earliest event fails. Passing ``ledger_by_claim``, the
    output of :func:`aggregate_by_claim`, therefore lets the scan drop the events of valid claims.
    """
    header_dates = claims.groupBy("claim_id", "accident_date", "report_date").agg(
        *exprs("count(*) AS headers")
    )
    header_summary = claims.groupBy("claim_id").agg(
        *exprs(
            "max(report_date) AS last_report",
            "bool_or(report_date < accident_date) AS is_early",
        )
    )
    events = ledger.selectExpr("claim_id", "transaction_id", "transaction_date")
    is_out_of_order = "transaction_date < last_report OR is_early"
    event_count = None
    if ledger_by_claim is not None:
        failing_claims = (
            ledger_by_claim.join(header_summary, "claim_id")
            .filter(is_out_of_order)
            .select(*header_summary.columns)
        )
        header_summary, claim_count = materialize_and_count(failing_claims)
        candidates = (
            likely_matches(events, header_summary, "claim_id", claim_count)
            if claim_count
            else events.limit(0)
        )
        events, event_count = materialize_and_count(candidates)
    hot_keys = find_hot_keys(events, "claim_id", row_count=event_count)
    failing_events = (
        skew_join(events, header_summary, hot_keys, "inner")
        .filter(is_out_of_order)
        .groupBy(*events.columns)
        .agg(*exprs("count(*) AS copies"))
    )
    return (
        skew_join(failing_events, header_dates, hot_keys, "inner", unique=False)
        .filter("transaction_date < report_date OR report_date < accident_date")
        .groupBy("transaction_id", "accident_date", "report_date", "transaction_date")
        .agg(*exprs("sum(copies * headers) AS pairs"))
    )


def check_event_order(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return events that precede the report date or whose claim was reported before its accident.

    An event is returned once for each header row it conflicts with.
    """
    return repeat_rows(find_out_of_order_events(claims, ledger), "pairs")


def check_single_open(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return claims without a single OPEN event on the report date, or missing from either table."""
    is_open = "transaction_type = 'OPEN'"
    open_event_stats = (
        ledger.filter("claim_id IS NOT NULL")
        .groupBy("claim_id")
        .agg(
            *exprs(
                f"count_if({is_open}) AS opens",
                f"min(IF({is_open}, transaction_date, NULL)) AS opened_on",
            )
        )
    )
    return (
        get_latest_records(claims, "claim_id")
        .selectExpr("claim_id", "report_date", "true AS has_header")
        .join(open_event_stats, "claim_id", "full")
        .selectExpr(
            "claim_id",
            """CASE WHEN has_header IS NULL THEN 'no_header'
                    WHEN opens IS NULL THEN 'no_transactions'
                    WHEN opens = 0 THEN 'no_open'
                    WHEN opens > 1 THEN 'multiple_opens'
                    WHEN NOT opened_on <=> report_date THEN 'open_not_on_report_date'
               END AS violation""",
            "coalesce(opens, 0) AS open_count",
        )
        .filter("violation IS NOT NULL")
    )


def check_settled_reconciles(
    claims: DataFrame, truth: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return claims that fail the run-off test: not closed, nonzero reserve or paid != true loss."""
    paid_expr = "coalesce(paid_cents, 0)"
    reserve_expr = "coalesce(reserve_cents, 0)"
    # Union headers and truth, since a second full outer join would reshuffle the first's output.
    claims_with_truth = (
        claims.selectExpr("claim_id", "claim_status", "created_at AS header_at")
        .unionByName(
            truth.selectExpr("claim_id", "ultimate_cents", "created_at AS truth_at"),
            allowMissingColumns=True,
        )
        .groupBy("claim_id")
        .agg(
            *exprs(
                "max_by(claim_status, header_at) AS status",
                "max_by(ultimate_cents, truth_at) AS ultimate_cents",
            )
        )
    )
    return (
        claims_with_truth.join(claim_totals(ledger), "claim_id", "full")
        .selectExpr(
            "claim_id",
            "status",
            f"{dollars('ultimate_cents')} AS ultimate_loss",
            f"{dollars(paid_expr)} AS paid_to_date",
            f"{dollars(reserve_expr)} AS case_reserve",
            f"NOT ultimate_cents <=> {paid_expr} AS paid_differs",
            f"{reserve_expr} != 0 AS reserve_left",
            "NOT status <=> 'Closed' AS not_closed",
        )
        .filter("paid_differs OR reserve_left OR not_closed")
    )


def check_reserve_nonnegative(ledger: DataFrame) -> DataFrame:
    """Return events with a negative payment or a negative running case reserve."""
    event_cols = ("claim_id", "transaction_id", "transaction_date", "paid_amount")
    null_claim_violations = ledger.filter(
        "claim_id IS NULL AND paid_cents < 0"
    ).selectExpr(*event_cols)
    return (
        running_case_reserve(ledger)
        .filter("paid_amount < 0 OR case_reserve < 0")
        .selectExpr(*event_cols, "case_reserve")
        .unionByName(null_claim_violations, allowMissingColumns=True)
    )


def check_status_matches_ledger(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return claims whose status, closed date and latest event disagree on whether they are closed."""
    latest_events = latest_transaction(ledger).selectExpr(
        "claim_id", "transaction_type AS last_transaction_type"
    )
    closed_flag_count = """int(status <=> 'Closed') + int(closed_date IS NOT NULL)
                    + int(last_transaction_type <=> 'CLOSE')"""
    return (
        get_latest_records(claims, "claim_id")
        .selectExpr("claim_id", "claim_status AS status", "closed_date")
        .join(latest_events, "claim_id", "left")
        .filter(f"({closed_flag_count}) NOT IN (0, 3)")
    )

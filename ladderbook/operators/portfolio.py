"""Portfolio metrics: loss ratio, frequency, severity, lapses and settlement lag.

Metrics that compare two tables use a union and aggregation instead of a join. This needs only one
shuffle and matches null grouping keys across both tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderbook.domain import DAYS_PER_YEAR, LINE
from ladderbook.functions import dollars, exprs, pro_rata, ratio, total
from ladderbook.operators.exposure import policy_years
from ladderbook.operators.ledger import claim_totals
from ladderbook.operators.versions import get_latest_records

RENEWAL_DECISION_COUNT = "(active_years - 1 + int(is_lapsed))"
"""Renewal decisions per policy: one per year started after the first, plus one if it lapsed."""

_CELL_KEY = (LINE, "state", "experience_year")


def loss_ratio(
    losses: DataFrame,
    premiums: DataFrame,
    by: Sequence[str] = (LINE, "experience_year"),
    amount: str = "incurred_cents",
) -> DataFrame:
    """Compute the ratio of losses to earned premium.

    ``experience_year`` is the accident year for losses and the earned year for premiums.
    ``losses`` is usually the ledger; pass the ground-truth losses with ``ultimate_cents`` as the
    amount to get the ultimate loss ratio.
    """
    incurred = losses.withColumnRenamed("accident_year", "experience_year")
    earned = premiums.withColumnRenamed("earned_year", "experience_year")
    return (
        incurred.selectExpr(*by, amount)
        .unionByName(earned.selectExpr(*by, "earned_cents"), allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *exprs(
                f"{dollars(total(amount))} AS incurred_loss",
                f"{dollars(total('earned_cents'))} AS earned_premium",
                f"{ratio(total(amount), total('earned_cents'))} AS loss_ratio",
            )
        )
    )


def claim_frequency(
    claims: DataFrame, policies: DataFrame, by: Sequence[str] = (LINE, "state")
) -> DataFrame:
    """Compute reported claims per exposure year. Invalid policy date ranges add no exposure."""
    exposure = get_latest_records(policies, "policy_id").selectExpr(
        *by,
        "0 AS claims",
        "greatest(datediff(exposure_end_date, effective_date) + 1, 0) AS days",
    )
    exposure_years = f"sum(days) / {DAYS_PER_YEAR}"
    return (
        get_latest_records(claims, "claim_id")
        .selectExpr(*by, "1 AS claims", "0 AS days")
        .unionByName(exposure)
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(claims) AS claim_count",
                f"{exposure_years} AS exposure_years",
                f"{ratio('sum(claims)', exposure_years)} AS frequency",
            )
        )
    )


def claim_severity(
    claims: DataFrame, ledger: DataFrame, by: Sequence[str] = (LINE, "accident_year")
) -> DataFrame:
    """Compute average incurred loss for claims in the ledger, and average paid for closed ones."""
    is_closed = "claim_status = 'Closed'"
    closed_count = f"count_if({is_closed})"
    return (
        get_latest_records(claims, "claim_id")
        .join(claim_totals(ledger), "claim_id")
        .groupBy(*by)
        .agg(
            *exprs(
                "count(*) AS claim_count",
                f"{dollars('sum(incurred_cents)')} AS incurred_loss",
                f"{ratio('sum(incurred_cents) / 100', 'count(*)')} AS average_incurred",
                f"{closed_count} AS closed_count",
                f"{ratio(total('paid_cents', is_closed), closed_count)} / 100 AS average_closed_paid",
            )
        )
    )


def lapse_rate(policies: DataFrame, by: Sequence[str] = (LINE, "state")) -> DataFrame:
    """Compute the fraction of observed anniversaries at which a policy was not renewed."""
    rate = ratio("count_if(is_lapsed)", f"sum({RENEWAL_DECISION_COUNT})")
    return (
        get_latest_records(policies, "policy_id")
        .filter("active_years >= 1 AND is_lapsed IS NOT NULL")
        .groupBy(*by)
        .agg(
            *exprs(
                "count(*) AS policy_count",
                "count_if(is_lapsed) AS lapses",
                f"sum({RENEWAL_DECISION_COUNT}) AS anniversaries",
                f"{rate} AS lapse_rate",
                f"1 - {rate} AS persistency",
            )
        )
    )


def renewal_decisions(policies: DataFrame) -> DataFrame:
    """Explode each policy's latest record into one row per ``anniversary``, flagging lapses."""
    return (
        get_latest_records(policies, "policy_id")
        .filter(
            f"effective_date IS NOT NULL AND active_years >= 1 AND {RENEWAL_DECISION_COUNT} >= 1"
        )
        .selectExpr(
            "*", f"explode(sequence(1, {RENEWAL_DECISION_COUNT})) AS anniversary"
        )
        .selectExpr("*", "anniversary = active_years AS lapsed")
    )


def policy_persistency(policies: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier renewal curves: the fraction still in force by line and cohort year."""
    cohort_window = Window.partitionBy(LINE, "cohort_year").orderBy("anniversary")
    return (
        renewal_decisions(policies)
        .groupBy(*exprs(LINE, "year(effective_date) AS cohort_year", "anniversary"))
        .agg(
            *exprs(
                "count(*) AS at_risk",
                "count_if(NOT lapsed) AS renewed",
                "count_if(NOT lapsed) / count(*) AS renewal_rate",
            )
        )
        .withColumn("persistency", F.product("renewal_rate").over(cohort_window))
    )


def settlement_lag(
    claims: DataFrame, ledger: DataFrame, by: Sequence[str] = (LINE,)
) -> DataFrame:
    """Compute the exact median number of days from report to first close.

    Uses a histogram of lags, whose size is bounded by the date range rather than the claim count.
    """
    first_close = (
        ledger.filter("transaction_type = 'CLOSE'")
        .groupBy("claim_id")
        .agg(*exprs("min(transaction_date) AS first_close"))
    )
    return (
        get_latest_records(claims, "claim_id")
        .filter("report_date IS NOT NULL")
        .join(first_close, "claim_id")
        .groupBy(*exprs(*by, "datediff(first_close, report_date) AS lag_days"))
        .count()
        .groupBy(*by)
        .agg(
            *exprs(
                "sum(count) AS claim_count",
                "percentile(lag_days, 0.5, count) AS median_lag_days",
            )
        )
    )


def case_reserve_adequacy(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute case reserve adequacy and reopen rate for closed claims, by line and report year.

    ``adequacy`` is opening reserves divided by the final paid amount. The incurred chain ladder
    assumes that both it and ``reopen_rate`` are stable from year to year.
    """
    claim_stats = ledger.groupBy("claim_id").agg(
        *exprs(
            "sum(IF(transaction_type = 'OPEN', reserve_cents, 0)) AS opening",
            "sum(paid_cents) AS paid",
            "bool_or(transaction_type = 'REOPEN') AS was_reopened",
        )
    )
    return (
        get_latest_records(claims, "claim_id")
        .filter("claim_status = 'Closed'")
        .join(claim_stats, "claim_id")
        .groupBy(*exprs(LINE, "year(report_date) AS report_year"))
        .agg(
            *exprs(
                "count(*) AS closed_claims",
                f"{dollars(total('opening'))} AS opening_reserves",
                f"{dollars(total('paid'))} AS final_paid",
                f"{ratio(total('opening'), total('paid'))} AS adequacy",
                "count_if(was_reopened) / count(*) AS reopen_rate",
            )
        )
    )


def policy_year_experience(
    policies: DataFrame, claims: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build the base table for pricing and renewals: premium, claims and losses per policy year.

    Claims are pre-aggregated by policy and accident date, so even a fleet policy contributes at
    most one row per day to the join.
    """
    daily_losses = (
        _claims_with_losses(claims, ledger)
        .groupBy(*exprs("policy_id AS claimed_policy", "accident_date"))
        .agg(*exprs("count(*) AS claims", "sum(incurred_cents) AS incurred_cents"))
    )
    join_condition = (
        "policy_id = claimed_policy AND accident_date BETWEEN start_date AND end_date"
    )
    group_cols = ("policy_id", "year_index", "start_date", "exposure_days")
    return (
        policy_years(policies, keep=["premium_cents"])
        .join(daily_losses, F.expr(join_condition), "left")
        .groupBy(
            *exprs(
                *group_cols,
                f"{pro_rata('premium_cents', 'exposure_days')} AS earned_cents",
            )
        )
        .agg(
            *exprs(
                f"{total('claims')} AS claim_count",
                f"{total('incurred_cents')} AS loss",
            )
        )
        .selectExpr(
            *group_cols,
            f"{dollars('earned_cents')} AS earned_premium",
            "claim_count",
            f"{dollars('loss')} AS incurred_loss",
            f"{ratio('loss', 'earned_cents')} AS loss_ratio",
        )
    )


def experience_cells(
    premiums: DataFrame, claims: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Aggregate earned cents, earned days, claims and incurred cents by line, state and year."""
    measure_cols = ("earned_cents", "earned_days", "claims", "incurred_cents")
    losses = _claims_with_losses(claims, ledger).selectExpr(
        LINE,
        "state",
        "accident_year AS experience_year",
        "1 AS claims",
        "incurred_cents",
    )
    return (
        premiums.selectExpr(
            LINE,
            "state",
            "earned_year AS experience_year",
            "earned_cents",
            "earned_days",
        )
        .unionByName(losses, allowMissingColumns=True)
        .groupBy(*_CELL_KEY)
        .agg(*exprs(*(f"{total(name)} AS {name}" for name in measure_cols)))
    )


def portfolio_summary(cells: DataFrame) -> DataFrame:
    """Compute loss ratio, frequency and severity over a cube of :func:`experience_cells`.

    The ``all_`` flags distinguish subtotal rows from actual null dimension values.
    """
    exposure_years = f"sum(earned_days) / {DAYS_PER_YEAR}"
    return cells.cube(*_CELL_KEY).agg(
        *exprs(
            f"grouping({LINE}) = 1 AS all_lines",
            "grouping(state) = 1 AS all_states",
            "grouping(experience_year) = 1 AS all_years",
            f"{dollars('sum(earned_cents)')} AS earned_premium",
            f"{exposure_years} AS exposure_years",
            "sum(claims) AS claim_count",
            f"{dollars('sum(incurred_cents)')} AS incurred_loss",
            f"{ratio('sum(incurred_cents)', 'sum(earned_cents)')} AS loss_ratio",
            f"{ratio('sum(claims)', exposure_years)} AS frequency",
            f"{ratio('sum(incurred_cents) / 100', 'sum(claims)')} AS severity",
        )
    )


def _claims_with_losses(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    return get_latest_records(claims, "claim_id").join(
        claim_totals(ledger), "claim_id", "left"
    )

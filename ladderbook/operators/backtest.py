"""Backtest reserve estimates against true ultimate losses or the following year's development."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderbook.domain import ALL_LINES, LINE
from ladderbook.functions import dollars, exprs, literal, ratio, round_money, total
from ladderbook.operators.factors import development_pairs, link_ratios, tail_factors
from ladderbook.operators.triangles import (
    development_cells,
    triangle_from_cells,
    with_bounds,
)
from ladderbook.session import materialize

TOLERANCE = 0.05
"""Maximum relative error allowed in the estimated ultimate loss across all lines."""


def truth_rollup(truth: DataFrame) -> DataFrame:
    """Aggregate true ultimate loss and unreported claims by accident year, per line and overall."""
    return (
        truth.groupBy(LINE, "accident_year")
        .agg(
            *exprs(
                "sum(ultimate_cents) AS loss", "count_if(NOT is_reported) AS unreported"
            )
        )
        .selectExpr(
            f"explode(array({LINE}, {literal(ALL_LINES)})) AS {LINE}",
            "accident_year",
            "loss",
            "unreported",
        )
        .groupBy(LINE, "accident_year")
        .agg(
            *exprs(
                f"{dollars('sum(loss)')} AS true_ultimate_loss",
                "sum(unreported) AS true_unreported_claims",
            )
        )
    )


def reserve_backtest(reserve: DataFrame, truth: DataFrame) -> DataFrame:
    """Join estimates to the ground truth and compute errors in the ultimate and unpaid amounts.

    The ``_pct`` columns are fractions. Years with no claims in ``truth`` are excluded.
    """
    true_unpaid = "true_ultimate_loss - paid_to_date"
    return reserve.join(truth_rollup(truth), [LINE, "accident_year"]).selectExpr(
        LINE,
        "method",
        "accident_year",
        "age_at_valuation",
        "paid_to_date",
        "incurred_to_date",
        "ultimate_loss AS estimated_ultimate_loss",
        "true_ultimate_loss",
        "CAST(ultimate_loss - true_ultimate_loss AS DECIMAL(18,2)) AS ultimate_error",
        f"{ratio('ultimate_loss', 'true_ultimate_loss')} - 1 AS ultimate_error_pct",
        "total_unpaid AS estimated_unpaid",
        f"CAST({true_unpaid} AS DECIMAL(18,2)) AS true_unpaid",
        f"{ratio('total_unpaid', true_unpaid)} - 1 AS reserve_error_pct",
        "true_unreported_claims",
    )


def backtest_summary(backtest: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Summarize the backtest error by line and method across all accident years."""
    relative_error = (
        f"{ratio('sum(estimated_ultimate_loss)', 'sum(true_ultimate_loss)')} - 1"
    )
    return backtest.groupBy(LINE, "method").agg(
        *exprs(
            "count(*) AS accident_years",
            "CAST(sum(estimated_ultimate_loss) AS DECIMAL(18,2)) AS estimated_ultimate_loss",
            "CAST(sum(true_ultimate_loss) AS DECIMAL(18,2)) AS true_ultimate_loss",
            f"{relative_error} AS error_pct",
            f"abs({relative_error}) <= {literal(float(tolerance))} AS within_tolerance",
        )
    )


def development_maturity(
    ledger: DataFrame, truth: DataFrame, by: Sequence[str] = (LINE, "accident_year")
) -> DataFrame:
    """Compute paid and incurred losses to date as shares of each group's true ultimate loss."""
    ultimates = truth.selectExpr(*by, "ultimate_cents", "true AS has_truth")
    return (
        ledger.selectExpr(*by, "paid_cents", "incurred_cents")
        .unionByName(ultimates, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            *exprs(
                f"{dollars(total('paid_cents'))} AS paid_to_date",
                f"{dollars(total('incurred_cents'))} AS incurred_to_date",
                f"{dollars(total('ultimate_cents'))} AS true_ultimate_loss",
                f"{ratio(total('paid_cents'), total('ultimate_cents'))} AS paid_share",
                f"{ratio(total('incurred_cents'), total('ultimate_cents'))} AS incurred_share",
                "bool_or(has_truth) AS has_truth",
            )
        )
        .filter("has_truth")
        .drop("has_truth")
    )


def actual_vs_expected(ledger: DataFrame) -> DataFrame:
    """Hold out the latest year and compare its actual development with the prediction.

    No ground truth is required. The oldest accident year is excluded because the prior triangle
    has no factor for it.
    """
    cells = materialize(development_cells(ledger))
    prior_triangle = triangle_from_cells(
        with_bounds(cells)
        .filter("transaction_year < valuation_year")
        .selectExpr(*cells.columns)
    )
    opening = prior_triangle.filter("is_latest_diagonal").selectExpr(
        LINE,
        "measure",
        "accident_year",
        "development_age AS from_age",
        "cumulative_amount AS opening_amount",
    )
    actual = triangle_from_cells(cells).selectExpr(
        LINE,
        "measure",
        "accident_year",
        "development_age - 1 AS from_age",
        "incremental_amount AS actual_amount",
    )
    expected = round_money("opening_amount * (ata_factor - 1)")
    return (
        opening.join(
            link_ratios(development_pairs(prior_triangle)),
            [LINE, "measure", "from_age"],
        )
        .join(actual, [LINE, "measure", "accident_year", "from_age"])
        .selectExpr(
            *opening.columns,
            f"{expected} AS expected_amount",
            "actual_amount",
            f"CAST(actual_amount - {expected} AS DECIMAL(18,2)) AS deviation",
        )
    )


def tail_backtest(
    reserve: DataFrame, factors: DataFrame, truth: DataFrame
) -> DataFrame:
    """Measure whether the tail factors improve the estimates, by line and method.

    Compares each tail factor with the true remaining development of the oldest accident year, and
    reports the error in the total ultimate and unpaid amounts with and without the tail.
    """
    tails = tail_factors(factors).selectExpr(
        LINE, "measure AS method", "from_age AS tail_age", "ata_factor AS tail_factor"
    )
    to_date = "IF(method = 'paid', paid_to_date, incurred_to_date)"
    true_tail = (
        f"IF(age_at_valuation = tail_age, {ratio('true_ultimate_loss', to_date)}, NULL)"
    )
    totals = (
        reserve_backtest(reserve, truth)
        .join(tails, [LINE, "method"])
        .groupBy(LINE, "method", "tail_factor")
        .agg(
            *exprs(
                f"max({true_tail}) AS true_tail_factor",
                "sum(estimated_ultimate_loss) AS estimate",
                "sum(true_ultimate_loss) AS truth",
                "sum(paid_to_date) AS paid",
            )
        )
    )
    without_tail = ratio("estimate", "coalesce(tail_factor, 1D)")
    return totals.selectExpr(
        LINE,
        "method",
        "tail_factor",
        "true_tail_factor",
        f"{ratio('estimate', 'truth')} - 1 AS ultimate_error_pct",
        f"{ratio(without_tail, 'truth')} - 1 AS ultimate_error_pct_without_tail",
        f"{ratio('estimate - paid', 'truth - paid')} - 1 AS reserve_error_pct",
        f"{ratio(f'{without_tail} - paid', 'truth - paid')} - 1 AS reserve_error_pct_without_tail",
    )

"""Reserve estimates: ultimate and unpaid losses by accident year.

This module never reads ground-truth losses; only :mod:`ladderbook.operators.backtest` should.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderbook.domain import ALL_LINES, BY_LINE, LINE
from ladderbook.functions import dollars, exprs, literal, round_money
from ladderbook.operators.factors import development_factors, project_without_tail
from ladderbook.operators.triangles import (
    build_year_end_snapshots,
    build_claim_development,
    development_cells,
    loss_triangle,
    stack_measures,
    with_all_lines_total,
)
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize

_TO_DATE = "IF(method = 'paid', paid_to_date, incurred_to_date)"


def latest_position(
    triangle: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Pivot the latest diagonal into paid and incurred to date for each accident year."""
    group_exprs = (
        "accident_year",
        "development_age AS age_at_valuation",
        "valuation_year",
    )
    return (
        triangle.filter("is_latest_diagonal")
        .groupBy(*exprs(*segments, *group_exprs))
        .agg(
            *exprs(
                "max(IF(measure = 'paid', cumulative_amount, NULL)) AS paid_to_date",
                "max(IF(measure = 'incurred', cumulative_amount, NULL)) AS incurred_to_date",
            )
        )
    )


def chain_ladder_reserve(
    triangle: DataFrame, factors: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Project each accident year to ultimate using both the paid and incurred chain ladder.

    Unpaid losses are split into the case reserve on known claims and IBNR, which may be negative.
    """
    cdfs = factors.selectExpr(
        *segments,
        "measure AS method",
        "from_age AS age_at_valuation",
        "cdf_to_ultimate",
    )
    return (
        latest_position(triangle, segments)
        .join(cdfs, [*segments, "age_at_valuation"])
        .selectExpr(
            *segments,
            "method",
            "accident_year",
            "age_at_valuation",
            "valuation_year",
            "paid_to_date",
            "incurred_to_date",
            "CAST(incurred_to_date - paid_to_date AS DECIMAL(18,2)) AS case_reserve",
            "cdf_to_ultimate",
            *_estimates(f"{_TO_DATE} * cdf_to_ultimate"),
        )
    )


def segment_reserves(
    cells: DataFrame, segments: Sequence[str], incurred_tail: float = 1.0
) -> DataFrame:
    """Compute chain-ladder reserves by ``segments``. ``cells`` must include the triangle bounds."""
    triangle = loss_triangle(build_claim_development(cells, segments), segments)
    factors = development_factors(triangle, incurred_tail, segments)
    return chain_ladder_reserve(triangle, factors, segments)


def bornhuetter_ferguson_reserve(
    reserve: DataFrame, premiums: DataFrame, expected_loss_ratio: float
) -> DataFrame:
    """Stabilize a chain-ladder ``reserve`` by using expected losses for the undeveloped portion.

    An immature year's large development factor amplifies the noise in its few payments, whereas
    its premium is stable. See Bornhuetter and Ferguson, "The Actuary and IBNR" (1972).
    """
    earned = (
        premiums.groupBy(LINE, "earned_year")
        .agg(*exprs("sum(earned_cents) AS earned_cents"))
        .selectExpr(
            f"explode(array({LINE}, {literal(ALL_LINES)})) AS {LINE}",
            "earned_year AS accident_year",
            "earned_cents",
        )
        .groupBy(LINE, "accident_year")
        .agg(*exprs("sum(earned_cents) AS earned_cents"))
    )
    expected_loss = f"earned_premium * {literal(float(expected_loss_ratio))}"
    return (
        reserve.join(earned, [LINE, "accident_year"], "left")
        .selectExpr(
            LINE,
            "method",
            "accident_year",
            f"{dollars('coalesce(earned_cents, 0)')} AS earned_premium",
            "paid_to_date",
            "incurred_to_date",
            "cdf_to_ultimate",
        )
        .selectExpr(
            "*",
            *_estimates(
                f"{_TO_DATE} + {expected_loss} * (1 - try_divide(1D, cdf_to_ultimate))"
            ),
        )
    )


def chain_ladder_no_tail(ledger: DataFrame, valuation_year: int) -> DataFrame:
    """Run the chain ladder on the whole book as of a given year end, without a tail factor."""
    cells = stack_measures(development_cells(ledger, segments=[]), ["accident_year"])
    projected = project_without_tail(
        cells.withColumnRenamed("amount_cents", "amount"), ["measure"], valuation_year
    )
    return projected.selectExpr(
        "measure",
        "accident_year",
        "age_at_valuation",
        f"{dollars('latest')} AS latest_amount",
        "cdf_to_ultimate",
        "latest / 100 * cdf_to_ultimate AS ultimate_loss",
    )


def unreported_claim_counts(claims: DataFrame, valuation_year: int) -> DataFrame:
    """Estimate incurred but not reported (IBNR) claim counts from reported count development."""
    reported_counts = (
        get_latest_records(claims, "claim_id")
        .filter(f"{LINE} IS NOT NULL")
        .groupBy(
            *exprs(
                LINE,
                "accident_year",
                "year(report_date) - accident_year + 1 AS development_age",
            )
        )
        .agg(*exprs("count(*) AS amount"))
    )
    return project_without_tail(reported_counts, [LINE], valuation_year).selectExpr(
        LINE,
        "accident_year",
        "latest AS reported_claims",
        "cdf_to_ultimate",
        "latest * cdf_to_ultimate AS ultimate_claims",
        "latest * cdf_to_ultimate - latest AS unreported_claims",
    )


def reserve_history(ledger: DataFrame, incurred_tail: float = 1.0) -> DataFrame:
    """Compute reserves as of each past year end, with the year-over-year change in ultimate loss.

    The ledger is scanned once. Each cell is then included in the snapshot for its own year end and
    every later one, and the year end is treated as an additional segment column.
    """
    snapshots = build_year_end_snapshots(materialize(development_cells(ledger)))
    window = f"OVER (PARTITION BY {LINE}, method, accident_year ORDER BY year_end)"
    change_expr = f"CAST(ultimate_loss - lag(ultimate_loss) {window} AS DECIMAL(18,2))"
    return segment_reserves(
        with_all_lines_total(snapshots), ["year_end", LINE], incurred_tail
    ).selectExpr(
        "valuation_year",
        LINE,
        "method",
        "accident_year",
        "paid_to_date",
        "ultimate_loss",
        "total_unpaid",
        f"IF(lag(year_end) {window} = year_end - 1, {change_expr}, NULL) AS ultimate_change",
    )


def _estimates(ultimate_expr: str) -> list[str]:
    """Derive ultimate, IBNR and unpaid expressions from an unrounded ultimate, rounding each."""
    return [
        f"{round_money(ultimate_expr)} AS ultimate_loss",
        f"{round_money(f'{ultimate_expr} - incurred_to_date')} AS ibnr_reserve",
        f"{round_money(f'{ultimate_expr} - paid_to_date')} AS total_unpaid",
    ]

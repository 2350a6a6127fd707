"""Reserve analysis: cash flow projection, IBNR breakdown and change attribution."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ladderbook.domain import BY_LINE, LINE
from ladderbook.functions import MONEY, exprs, literal, round_money, total
from ladderbook.operators.factors import development_factors
from ladderbook.operators.reserves import chain_ladder_reserve
from ladderbook.operators.rows import with_labels, union_all
from ladderbook.operators.triangles import (
    development_cells,
    triangle_from_cells,
    valuation_bounds,
    with_all_lines_total,
)
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import run_concurrently, materialize


@dataclass(frozen=True)
class Valuation:
    """Chain-ladder results for a portfolio at one year end."""

    triangle: DataFrame
    factors: DataFrame
    reserve: DataFrame


@dataclass(frozen=True)
class ReserveChange:
    """The ``prior`` and ``current`` valuations, and the prior ``restated`` on the current ledger."""

    prior: Valuation
    restated: Valuation
    current: Valuation
    explanation: DataFrame


def build_valuation(
    cells: DataFrame,
    segments: Sequence[str] = BY_LINE,
    valuation_year: int | None = None,
) -> Valuation:
    """Build the triangle, factors and reserve from materialized development cells."""
    triangle = triangle_from_cells(cells, segments, valuation_year)
    factors = development_factors(triangle, segments=segments)
    return Valuation(
        triangle, factors, chain_ladder_reserve(triangle, factors, segments)
    )


def reserve_cash_flows(reserve: DataFrame, factors: DataFrame) -> DataFrame:
    """Project undiscounted payments for each future year using the paid method.

    Each remaining factor of an accident year, including the entire tail, maps to one calendar year.
    Null factors are treated as 1. Payments are differences of rounded cumulative totals, so they
    sum to the unpaid amount.
    """
    paid_factors = factors.filter("measure = 'paid'").select(
        LINE, "from_age", "is_tail", "ata_factor"
    )
    window = f"OVER (PARTITION BY {LINE}, accident_year ORDER BY from_age)"
    cum_factor = f"aggregate(collect_list(ata_factor) {window}, 1D, (so_far, step) -> so_far * step)"
    previous_paid = f"coalesce(lag(cumulative_paid) {window}, paid_to_date)"
    return (
        reserve.filter("method = 'paid' AND cdf_to_ultimate IS NOT NULL")
        .join(paid_factors, LINE)
        .filter("from_age >= age_at_valuation")
        .selectExpr("*", f"paid_to_date * {cum_factor} AS projected")
        .selectExpr("*", f"{round_money('projected')} AS cumulative_paid")
        .selectExpr(
            LINE,
            "accident_year",
            "accident_year + from_age AS payment_year",
            "is_tail",
            f"CAST(cumulative_paid - {previous_paid} AS {MONEY}) AS expected_payment",
            "cumulative_paid",
        )
    )


def ibnr_split(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Split incurred-method IBNR into development on reported claims (IBNER) and pure IBNR.

    A report-year cohort never gains claims later, so a report-year triangle captures only the
    development of reported claims. The rest of the accident-year estimate is the cost of unreported
    claims. The ledger is scanned once and aggregated per claim before joining the claim headers.
    """
    report_years = get_latest_records(claims, "claim_id").selectExpr(
        "claim_id", "year(report_date) AS report_year"
    )
    claim_cells = development_cells(ledger, ["claim_id", LINE]).join(
        report_years, "claim_id", "left"
    )
    cells = materialize(development_cells(claim_cells, [LINE, "report_year"]))
    valuation_year = valuation_bounds(cells).first().valuation_year

    reported = cells.filter(
        "accident_year <= transaction_year AND report_year <= transaction_year"
    )
    by_report_year = reported.drop("accident_year").withColumnRenamed(
        "report_year", "accident_year"
    )
    development_rates = (
        build_valuation(by_report_year, valuation_year=valuation_year)
        .reserve.filter("method = 'incurred'")
        .selectExpr(
            LINE, "accident_year AS report_year", "cdf_to_ultimate - 1 AS growth"
        )
    )
    development = (
        with_all_lines_total(reported)
        .join(development_rates, [LINE, "report_year"])
        .groupBy(LINE, "accident_year")
        .agg(*exprs("sum(incurred_cents * growth) / 100 AS development"))
    )
    return (
        build_valuation(cells.drop("report_year"))
        .reserve.filter("method = 'incurred'")
        .join(development, [LINE, "accident_year"], "left")
        .selectExpr(
            LINE,
            "accident_year",
            "ibnr_reserve",
            f"{round_money('coalesce(development, 0D)')} AS known_development",
            f"CAST(ibnr_reserve - known_development AS {MONEY}) AS unreported_reserve",
        )
    )


def reserve_change(
    prior_ledger: DataFrame,
    ledger: DataFrame,
    prior_year: int,
    current_year: int,
    segments: Sequence[str] = BY_LINE,
) -> ReserveChange:
    """Decompose each ultimate's change between valuations into four parts that reconcile exactly.

    * ``data_change``: rows up to ``prior_year`` added, restated or purged since the prior valuation
    * ``factor_change``: the effect of applying current rather than prior factors to the same amounts
    * ``experience_change``: actual development since then, versus that expected by current factors
    * ``new_year_change``: accident years after ``prior_year``

    Each ledger is scanned once. Missing or null ultimates are treated as 0.
    """
    ledgers = {"prior": prior_ledger, "current": ledger}
    cells = run_concurrently(
        ledger.sparkSession,
        lambda name: materialize(development_cells(ledgers[name], segments)),
        ledgers,
    )
    prior = build_valuation(cells["prior"], segments, prior_year)
    restated = build_valuation(cells["current"], segments, prior_year)
    current = build_valuation(cells["current"], segments, current_year)
    reprojected_reserve = chain_ladder_reserve(
        restated.triangle, current.factors, segments
    )

    key_cols = [*segments, "method", "accident_year"]
    reserves = {
        "prior_ultimate": prior.reserve,
        "restated_ultimate": restated.reserve,
        "current_ultimate": current.reserve,
        "refactored": reprojected_reserve,
    }
    combined_reserves = union_all(
        with_labels(reserve.select(*key_cols, "ultimate_loss"), basis=name)
        for name, reserve in reserves.items()
    )
    ultimate_exprs = (
        f"{total('ultimate_loss', f'basis = {literal(name)}')} AS {name}"
        for name in reserves
    )
    is_new_year = f"accident_year > {prior_year}"
    amounts = {name: name for name in reserves if name != "refactored"} | {
        "data_change": "restated_ultimate - prior_ultimate",
        "factor_change": "refactored - restated_ultimate",
        "experience_change": f"IF({is_new_year}, 0, current_ultimate - refactored)",
        "new_year_change": f"IF({is_new_year}, current_ultimate - refactored, 0)",
    }
    explanation = (
        combined_reserves.groupBy(*key_cols)
        .agg(*exprs(*ultimate_exprs))
        .selectExpr(
            *key_cols,
            *(f"CAST({expr} AS {MONEY}) AS {name}" for name, expr in amounts.items()),
        )
    )
    return ReserveChange(prior, restated, current, explanation)

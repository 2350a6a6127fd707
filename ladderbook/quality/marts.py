"""Declared constraints and actuarial assertions on the reserving marts."""

from pyspark.sql import DataFrame

from ladderbook.domain import ALL_LINES, LINE, MEASURES
from ladderbook.functions import dollars, exprs, listed, literal, one_of, total
from ladderbook.operators.backtest import TOLERANCE, backtest_summary
from ladderbook.operators.rows import union_all
from ladderbook.quality.claims import (
    check_closed_no_reserve,
    aggregate_by_claim,
    find_out_of_order_events,
)
from ladderbook.session import materialize

_IS_TOTAL = f"{LINE} = {literal(ALL_LINES)}"
_FACTOR_NOT_POSITIVE = "ata_factor <= 0"
_PAID_DECREASES = "measure = 'paid' AND incremental_amount < 0"


def check_factors_positive(factors: DataFrame) -> DataFrame:
    """Return non-positive development factors, which invalidate any projection that uses them."""
    return factors.filter(_FACTOR_NOT_POSITIVE).selectExpr(
        LINE, "measure", "from_age", "ata_factor"
    )


def check_paid_monotone(triangle: DataFrame) -> DataFrame:
    """Return cells where cumulative paid decreases. Incurred may decrease on reserve releases."""
    return triangle.filter(_PAID_DECREASES).selectExpr(
        LINE, "measure", "accident_year", "development_age", "incremental_amount"
    )


def check_development_signs(triangle: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the union of :func:`check_factors_positive` and :func:`check_paid_monotone`."""
    invalid_factors = check_factors_positive(factors).selectExpr(
        "'factor_not_positive' AS violation",
        LINE,
        "measure",
        "CAST(NULL AS INT) AS accident_year",
        "from_age AS development_age",
        "ata_factor",
    )
    paid_decreases = check_paid_monotone(triangle).selectExpr(
        "'paid_decreases' AS violation", "*"
    )
    return invalid_factors.unionByName(paid_decreases, allowMissingColumns=True)


def check_backtest_tolerance(
    backtest: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return methods whose estimation error for the whole book exceeds ``tolerance``."""
    return (
        backtest_summary(backtest.filter(_IS_TOTAL), tolerance)
        .filter("NOT within_tolerance")
        .selectExpr(
            "method", "estimated_ultimate_loss", "true_ultimate_loss", "error_pct"
        )
    )


def check_triangle_complete(triangle: DataFrame) -> DataFrame:
    """Return accident years without exactly one cell per development age from 1 to the valuation."""
    max_age_expr = "valuation_year - accident_year + 1"
    valid_age_expr = (
        f"IF(development_age BETWEEN 1 AND {max_age_expr}, development_age, NULL)"
    )
    return (
        triangle.groupBy(LINE, "measure", "accident_year")
        .agg(
            *exprs(
                f"max({max_age_expr}) AS expected_cells",
                "count(*) AS cells",
                f"count(DISTINCT {valid_age_expr}) AS ages_present",
            )
        )
        .filter("NOT (cells <=> expected_cells AND ages_present <=> expected_cells)")
    )


def check_lines_sum_to_total(triangle: DataFrame) -> DataFrame:
    """Return cells where the lines do not sum to the total, e.g. when ledger rows have no line."""

    def sum_where(condition: str) -> str:
        return f"CAST(sum(IF({condition}, cumulative_amount, NULL)) AS DECIMAL(18,2))"

    return (
        triangle.groupBy("measure", "accident_year", "development_age")
        .agg(
            *exprs(
                f"{sum_where(_IS_TOTAL)} AS cumulative_amount",
                f"{sum_where(f'NOT {_IS_TOTAL}')} AS sum_of_lines",
            )
        )
        .filter("NOT cumulative_amount <=> sum_of_lines")
    )


def check_triangle_reconciles(triangle: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return measures whose latest diagonal does not reconcile with the ledger total.

    This can happen when ledger rows do not map to any triangle cell.
    """
    latest_diagonal = triangle.filter(f"{_IS_TOTAL} AND is_latest_diagonal").selectExpr(
        "measure", "cumulative_amount"
    )
    ledger_totals = ledger.selectExpr(
        "stack(2, 'paid', sum(paid_cents), 'incurred', sum(incurred_cents)) AS (measure, booked)"
    )
    return (
        latest_diagonal.unionByName(ledger_totals, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            *exprs(
                "CAST(sum(cumulative_amount) AS DECIMAL(18,2)) AS triangle_total",
                f"{dollars('sum(booked)')} AS transaction_total",
            )
        )
        .filter("NOT triangle_total <=> transaction_total")
    )


def mart_quality_report(
    marts: dict[str, DataFrame], claims: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return failure counts for the 12 declared constraints and 8 assertions on the marts."""

    def not_null(*columns: str) -> dict[str, str]:
        return {f"not_null_{name}": f"count_if({name} IS NULL)" for name in columns}

    def count_invalid_measures(column: str) -> str:
        return f"count(DISTINCT IF({one_of(column, MEASURES)}, NULL, {column}))"

    triangle = marts["loss_triangle"]
    backtest = marts["reserve_backtest"]
    ledger_by_claim = materialize(aggregate_by_claim(ledger))
    counts = [
        _count_failures(
            triangle,
            **not_null(LINE, "accident_year", "development_age"),
            **not_null("incremental_amount", "cumulative_amount"),
            # Incremental and cumulative cells share one table, so both checks read the same column.
            accepted_development_measure=count_invalid_measures("measure"),
            accepted_triangle_measure=count_invalid_measures("measure"),
            paid_monotone=f"count_if({_PAID_DECREASES})",
        ),
        _count_failures(
            marts["development_factors"],
            **not_null("ata_factor", "cdf_to_ultimate"),
            factors_positive=f"count_if({_FACTOR_NOT_POSITIVE})",
        ),
        _count_failures(
            marts["chain_ladder_reserve"],
            **not_null("ultimate_loss"),
            accepted_reserve_method=count_invalid_measures("method"),
        ),
        _count_failures(backtest, **not_null("true_ultimate_loss")),
        _count_failures(
            check_backtest_tolerance(backtest), backtest_tolerance="count(*)"
        ),
        _count_failures(
            check_triangle_complete(triangle), triangle_complete="count(*)"
        ),
        _count_failures(
            check_lines_sum_to_total(triangle), lines_sum_to_total="count(*)"
        ),
        _count_failures(
            check_triangle_reconciles(triangle, ledger_by_claim),
            triangle_reconciles="count(*)",
        ),
        _count_failures(
            check_closed_no_reserve(claims, ledger_by_claim),
            closed_no_reserve="count(*)",
        ),
        _count_failures(
            find_out_of_order_events(claims, ledger, ledger_by_claim),
            event_order=total("pairs"),
        ),
    ]
    return union_all(counts).selectExpr("*", "failures = 0 AS passed")


def _count_failures(rows: DataFrame, **counts: str) -> DataFrame:
    """Return one report row per named aggregate, computed in a single pass over ``rows``."""
    stack_args = listed(
        f"{literal(name)}, {count_expr}" for name, count_expr in counts.items()
    )
    return rows.selectExpr(
        f"stack({len(counts)}, {stack_args}) AS (check_name, failures)"
    )

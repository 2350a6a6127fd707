"""Queries for triangles, development factors, reserves, backtests and their intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.domain import LINE
from ladderbook.functions import dollars
from ladderbook.operators import analysis, backtest, factors, reserves, triangles
from ladderbook.operators.staging import read_staged
from ladderbook.queries import VALUATION_DATE
from ladderbook.session import materialize

EXPECTED_LOSS_RATIO = 0.65
PRIOR_VALUATION_YEAR = 2022
AGES_SHOWN = range(1, 11)


def valuation_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the first accident year and the valuation year from the ledger."""
    return triangles.valuation_bounds(_read_ledger(spark, data_dir))


def stack_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each transaction into a paid row and an incurred row, with its development age."""
    id_columns = ["transaction_id", LINE, "accident_year"]
    return triangles.stack_measures(
        _read_ledger(spark, data_dir), id_columns
    ).selectExpr(
        *id_columns,
        "development_age",
        "measure",
        f"{dollars('amount_cents')} AS amount",
    )


def development_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by line, accident year and transaction year, without zero-filling."""
    return triangles.development_cells(_read_ledger(spark, data_dir)).selectExpr(
        LINE,
        "accident_year",
        "transaction_year",
        f"{dollars('paid_cents')} AS paid_amount",
        f"{dollars('incurred_cents')} AS incurred_amount",
    )


def development_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the spine of all required triangle cells, including those with no transactions."""
    return triangles.build_development_spine(_bounded_cells(spark, data_dir))


def claim_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled incremental paid and incurred amounts by line, accident year and age."""
    return triangles.build_claim_development(_bounded_cells(spark, data_dir))


def loss_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative paid and incurred triangles in long format, per line and for all lines."""
    return triangles.triangle_from_ledger(_read_ledger(spark, data_dir))


def triangle_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the cumulative triangles to accident year rows, with the first ten ages as columns."""
    return triangles.pivot_triangle(loss_triangle(spark, data_dir), AGES_SHOWN)


def quarterly_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build paid and incurred triangles by accident quarter and development quarter."""
    claims = read_staged(spark, data_dir, "claims")
    return triangles.quarterly_triangle(
        _read_ledger(spark, data_dir), claims, VALUATION_DATE
    )


def development_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each cumulative cell with the next development age of the same accident year."""
    return factors.development_pairs(loss_triangle(spark, data_dir))


def link_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume-weighted and simple averages of the observed age-to-age factors."""
    return factors.link_ratios(development_pairs(spark, data_dir))


def tail_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assumed development beyond the last observed age, per line and measure."""
    return factors.tail_factors(development_factors(spark, data_dir))


def development_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return age-to-age factors, tail factors and cumulative factors to ultimate."""
    return factors.development_factors(loss_triangle(spark, data_dir))


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and incurred amounts to date by line and accident year."""
    return reserves.latest_position(loss_triangle(spark, data_dir))


def chain_ladder_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ultimate, case reserve, IBNR and total unpaid by line, method and accident year."""
    triangle = loss_triangle(spark, data_dir)
    return reserves.chain_ladder_reserve(
        triangle, factors.development_factors(triangle)
    )


def reserve_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate chain-ladder reserves for each line and state from that segment's own triangle."""
    claims = read_staged(spark, data_dir, "claims")
    cells = triangles.with_bounds(
        materialize(
            triangles.aggregate_cells_by_state(_read_ledger(spark, data_dir), claims)
        )
    )
    reserve = reserves.segment_reserves(cells, [LINE, "state"])
    return reserve.drop("age_at_valuation", "valuation_year", "case_reserve")


def bornhuetter_ferguson_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reserves from losses to date and a 65% expected loss ratio on earned premium."""
    return reserves.bornhuetter_ferguson_reserve(
        chain_ladder_reserve(spark, data_dir),
        read_staged(spark, data_dir, "premiums"),
        EXPECTED_LOSS_RATIO,
    )


def chain_ladder_no_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chain ladder on the whole book without a tail factor, to cross-check the marts."""
    return reserves.chain_ladder_no_tail(
        _read_ledger(spark, data_dir), VALUATION_DATE.year
    )


def unreported_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of incurred but not reported claims by line and accident year."""
    return reserves.unreported_claim_counts(
        read_staged(spark, data_dir, "claims"), VALUATION_DATE.year
    )


def reserve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate reserves as of each past year end, with the change in each ultimate."""
    return reserves.reserve_history(_read_ledger(spark, data_dir))


def reserve_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the payment of unpaid losses by future calendar year."""
    valuation = analysis.build_valuation(
        materialize(triangles.development_cells(_read_ledger(spark, data_dir)))
    )
    return analysis.reserve_cash_flows(valuation.reserve, valuation.factors)


def ibnr_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split IBNR into development on known claims and the cost of unreported claims."""
    return analysis.ibnr_split(
        _read_ledger(spark, data_dir), read_staged(spark, data_dir, "claims")
    )


def reserve_change_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each ultimate's change since 2022 to data, factors, experience and new years."""
    prior_ledger = read_staged(spark, data_dir, "prior_transactions")
    valuation_years = (PRIOR_VALUATION_YEAR, VALUATION_DATE.year)
    return analysis.reserve_change(
        prior_ledger, _read_ledger(spark, data_dir), *valuation_years
    ).explanation


def truth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate true ultimate losses and unreported claims by line and accident year."""
    return backtest.truth_rollup(_read_claims_truth(spark, data_dir))


def reserve_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chain-ladder estimate with the true ultimate loss."""
    return backtest.reserve_backtest(
        chain_ladder_reserve(spark, data_dir), _read_claims_truth(spark, data_dir)
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the estimation error by line and method across all accident years."""
    return backtest.backtest_summary(reserve_backtest(spark, data_dir))


def tail_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tail factor with the true tail, and report the error with and without it."""
    triangle = loss_triangle(spark, data_dir)
    selected_factors = materialize(factors.development_factors(triangle))
    reserve = reserves.chain_ladder_reserve(triangle, selected_factors)
    return backtest.tail_backtest(
        reserve, selected_factors, _read_claims_truth(spark, data_dir)
    )


def actual_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's development with the prediction from the prior triangle."""
    return backtest.actual_vs_expected(_read_ledger(spark, data_dir))


def development_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and incurred to date as shares of the true ultimate by line and accident year."""
    return backtest.development_maturity(
        _read_ledger(spark, data_dir), _read_claims_truth(spark, data_dir)
    )


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir, "claim_transactions")


def _read_claims_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir, "claims_truth")


def _bounded_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = materialize(triangles.development_cells(_read_ledger(spark, data_dir)))
    return triangles.with_all_lines_total(triangles.with_bounds(cells))

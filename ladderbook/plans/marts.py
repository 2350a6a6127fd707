"""Build and store the reserving marts and the portfolio mart."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators.backtest import reserve_backtest
from ladderbook.operators.factors import development_factors
from ladderbook.operators.portfolio import experience_cells, portfolio_summary
from ladderbook.operators.reserves import chain_ladder_reserve
from ladderbook.operators.staging import read_staged
from ladderbook.operators.triangles import triangle_from_ledger
from ladderbook.quality.marts import check_backtest_tolerance, check_factors_positive
from ladderbook.session import run_concurrently
from ladderbook.sources.store import Files, Store

MARTS = (
    "loss_triangle",
    "development_factors",
    "chain_ladder_reserve",
    "reserve_backtest",
)


def build_marts(
    spark: SparkSession, source: str, target: str, incurred_tail: float = 1.0
) -> Store:
    """Run :func:`publish_marts` on the book at ``source``."""
    ledger = read_staged(spark, source, "claim_transactions")
    return publish_marts(
        ledger, read_staged(spark, source, "claims_truth"), target, incurred_tail
    )


def publish_marts(
    ledger: DataFrame, ground_truth: DataFrame, target: str, incurred_tail: float = 1.0
) -> Store:
    """Replace the four marts in the store at ``target`` in a single commit.

    Each mart is built from stored upstream marts, so the ledger is scanned once. Only the backtest
    uses ``ground_truth``. A build that exceeds the backtest tolerance or has a non-positive factor
    is still stored for inspection, with the ``fit_for_release`` note set to false and the failures
    listed in ``failed_gates``.
    """
    store = Store(ledger.sparkSession, target)
    table_files: dict[str, Files] = {}

    def write_and_read(name: str, mart: DataFrame) -> DataFrame:
        table_files[name] = store.write(name, mart)
        return store.scan(table_files[name])

    triangle = write_and_read("loss_triangle", triangle_from_ledger(ledger))
    factors = write_and_read(
        "development_factors", development_factors(triangle, incurred_tail)
    )
    reserve = write_and_read(
        "chain_ladder_reserve", chain_ladder_reserve(triangle, factors)
    )
    backtest = write_and_read(
        "reserve_backtest", reserve_backtest(reserve, ground_truth)
    )

    violations = {
        "factors_positive": check_factors_positive(factors),
        "backtest_tolerance": check_backtest_tolerance(backtest),
    }
    passed = run_concurrently(
        store.spark, lambda name: violations[name].isEmpty(), violations
    )
    failed = [name for name in violations if not passed[name]]
    store.commit(
        table_files,
        incurred_tail=incurred_tail,
        fit_for_release=not failed,
        failed_gates=failed,
    )
    return store


def read_marts(store: Store) -> dict[str, DataFrame]:
    """Read the four marts of a build, keyed by name."""
    return {name: store.read(name) for name in MARTS}


def build_portfolio_mart(spark: SparkSession, source: str, target: str) -> Store:
    """Build ``portfolio_summary`` from the book at ``source`` and publish it to ``target``."""
    tables = ("premiums", "claims", "claim_transactions")
    summary = portfolio_summary(
        experience_cells(*(read_staged(spark, source, t) for t in tables))
    )
    store = Store(spark, target)
    store.publish("portfolio_summary", summary)
    return store

"""Data quality reports and the underlying checks that return failing rows."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators.factors import development_factors
from ladderbook.operators.staging import read_staged_tables, read_staged
from ladderbook.plans import audit
from ladderbook.plans.marts import build_marts
from ladderbook.quality import claims, declared, exposure, marts
from ladderbook.queries import VALUATION_DATE
from ladderbook.queries.reserving import loss_triangle, reserve_backtest
from ladderbook.session import run_concurrently, new_scratch_path
from ladderbook.sources.scans import scan_book

_LEDGER_TABLE = "claim_transactions"


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 28 declared rules on the source tables and write the failure count per rule."""
    return audit.audit_sources(
        scan_book(spark, data_dir), new_scratch_path(spark, "audit")
    ).report


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, run their 20 rules and assertions, and write the failure count per rule."""
    root = new_scratch_path(spark, "audit")
    built_marts = build_marts(spark, data_dir, f"{root}/marts")
    return audit.audit_marts(
        spark, built_marts.root, data_dir, f"{root}/quality"
    ).report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined results of all 48 rules that gate a release, labeled by layer."""
    staging_report, mart_report = run_concurrently(
        spark,
        lambda report_fn: report_fn(spark, data_dir),
        [staging_quality_report, mart_quality_report],
    ).values()
    return staging_report.selectExpr(
        "'staging' AS layer",
        "concat_ws('_', check_name, table_name, column_name) AS check_name",
        "failures",
        "passed",
    ).unionByName(mart_report.selectExpr("'marts' AS layer", "*"))


def mart_statistical_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and check for outliers, calendar effects and agreement between methods."""
    root = new_scratch_path(spark, "audit")
    built_marts = build_marts(spark, data_dir, f"{root}/marts")
    return audit.audit_plausibility(built_marts, f"{root}/quality").report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with a null in a required column."""
    return declared.find_missing_values(scan_book(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs, whether from identical rows or multiple versions of a record."""
    return declared.find_duplicate_ids(scan_book(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values outside the accepted lists, with their row counts."""
    return declared.find_invalid_values(scan_book(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a nonexistent policy or claim."""
    return declared.find_orphan_records(scan_book(spark, data_dir))


def check_exposure_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies with an invalid exposure window or premium."""
    return exposure.check_exposure_valid(
        read_staged(spark, data_dir, "policies"), VALUATION_DATE
    )


def check_claims_in_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims outside their policy's exposure window or with an invalid year, date or loss."""
    tables = read_staged_tables(spark, data_dir, "claims_truth", "policies")
    return exposure.check_claims_in_exposure(*tables)


def check_premiums_in_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premium rows outside their policy's exposure window or with no earned days or amount."""
    return exposure.check_premiums_in_exposure(
        *read_staged_tables(spark, data_dir, "premiums", "policies")
    )


def check_premium_pro_rata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose total earned premium differs from the annual premium prorated by day."""
    return exposure.check_premium_pro_rata(
        *read_staged_tables(spark, data_dir, "premiums", "policies")
    )


def check_valuation_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records after the valuation date and claim headers that differ from the ground truth."""
    tables = read_staged_tables(
        spark, data_dir, "claims", "claims_truth", _LEDGER_TABLE
    )
    return claims.check_valuation_cut(*tables, VALUATION_DATE)


def check_closed_no_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed claims with an outstanding case reserve."""
    return claims.check_closed_no_reserve(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def check_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions before the report date or on claims reported before the accident date."""
    return claims.check_event_order(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def check_single_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims without exactly one open event on their report date, or in only one table."""
    return claims.check_single_open(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def check_settled_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that are not closed, hold a reserve, or have not paid exactly their true loss."""
    tables = read_staged_tables(
        spark, data_dir, "claims", "claims_truth", _LEDGER_TABLE
    )
    return claims.check_settled_reconciles(*tables)


def check_reserve_nonnegative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that have a negative payment or result in a negative case reserve."""
    return claims.check_reserve_nonnegative(read_staged(spark, data_dir, _LEDGER_TABLE))


def check_status_matches_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose status, closed date and latest transaction are inconsistent."""
    return claims.check_status_matches_ledger(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def check_lines_sum_to_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangle cells where the individual lines do not sum to the all-lines total."""
    return marts.check_lines_sum_to_total(loss_triangle(spark, data_dir))


def check_triangle_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures whose latest diagonal differs from the ledger total by a cent or more."""
    ledger = read_staged(spark, data_dir, _LEDGER_TABLE)
    return marts.check_triangle_reconciles(loss_triangle(spark, data_dir), ledger)


def check_triangle_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident years with missing or duplicate development ages."""
    return marts.check_triangle_complete(loss_triangle(spark, data_dir))


def check_factors_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find development factors that are zero or negative."""
    return marts.check_factors_positive(
        development_factors(loss_triangle(spark, data_dir))
    )


def check_paid_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangle cells where the cumulative paid amount decreases."""
    return marts.check_paid_monotone(loss_triangle(spark, data_dir))


def check_development_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find both non-positive development factors and decreases in cumulative paid amounts."""
    triangle = loss_triangle(spark, data_dir)
    return marts.check_development_signs(triangle, development_factors(triangle))


def check_backtest_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find methods whose estimate differs from the whole book's true ultimate by more than 5%."""
    return marts.check_backtest_tolerance(reserve_backtest(spark, data_dir))

"""Queries that derive coverage, premium, claim headers and transactions from the fact tables."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.domain import LINE
from ladderbook.operators import exposure, lifecycle
from ladderbook.operators.staging import read_staged, drop_cents_columns
from ladderbook.queries import VALUATION_DATE
from ladderbook.sources.scans import scan_table


def exposure_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy's last covered day, active years and lapse flag."""
    return drop_cents_columns(_read_exposure_windows(spark, data_dir))


def earned_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium earned pro rata by day, per policy and month, with consecutive row IDs."""
    return exposure.earned_premium(_read_exposure_windows(spark, data_dir))


def policy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each policy at its anniversaries, with the in-force fraction of each policy year."""
    return exposure.policy_years(read_staged(spark, data_dir, "policies"))


def enrich_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with its accident year and its policy's line and state."""
    return _read_enriched_claims(spark, data_dir).select(
        "claim_id", "policy_id", "accident_year", LINE, "state"
    )


def claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's ultimate loss and whether it was reported by the valuation date."""
    return lifecycle.claim_outcomes(
        _read_enriched_claims(spark, data_dir), VALUATION_DATE
    )


def claim_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim headers with status and closed date as of the valuation date."""
    return lifecycle.claim_status_as_of(
        _read_enriched_claims(spark, data_dir), VALUATION_DATE
    )


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's scheduled payment dates and amounts, which sum exactly to its loss."""
    return lifecycle.payment_schedule(scan_table(spark, data_dir, "claim_facts"))


def case_reserve_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's case reserve after every scheduled payment as it runs off to zero."""
    return lifecycle.case_reserve_path(
        scan_table(spark, data_dir, "claim_facts")
    ).selectExpr(
        "claim_id",
        "payment_no",
        "amount_cents",
        "opening_reserve_cents",
        "remaining_cents",
        "reserve_cents",
        "reserve_change_cents",
    )


def claim_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from the claim facts, assigning IDs before the valuation date filter."""
    return lifecycle.claim_ledger(
        _read_enriched_claims(spark, data_dir), VALUATION_DATE
    )


def _read_exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.exposure_window(
        read_staged(spark, data_dir, "policy_facts"), VALUATION_DATE
    )


def _read_enriched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.enrich_claims(
        scan_table(spark, data_dir, "claim_facts"),
        scan_table(spark, data_dir, "policy_facts"),
    )

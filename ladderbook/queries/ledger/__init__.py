"""Queries for claim ledger balances, snapshots and month-end reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators import ledger, monitoring, skew, versions
from ladderbook.operators.staging import read_staged
from ladderbook.queries import VALUATION_DATE
from ladderbook.sources.scans import scan_table
from ladderbook.sources.schemas import TABLES

EARLIER_VALUATION_DATE = date(2023, 12, 31)


def valuation_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and dates of the claims and transactions known as of the end of 2023.

    Registers the full rows as the temp views ``cut_claims`` and ``cut_claim_transactions``.
    """
    claims, transactions = ledger.valuation_cut(
        scan_table(spark, data_dir, "claims"),
        scan_table(spark, data_dir, "claim_transactions"),
        EARLIER_VALUATION_DATE,
    )
    claims.createOrReplaceTempView("cut_claims")
    transactions.createOrReplaceTempView("cut_claim_transactions")
    return claims.selectExpr(
        "'claims' AS table_name",
        "claim_id",
        "CAST(NULL AS BIGINT) AS transaction_id",
        "report_date AS event_date",
    ).union(
        transactions.selectExpr(
            "'claim_transactions'", "claim_id", "transaction_id", "transaction_date"
        )
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ledger with its prior snapshot to verify that it is append-only."""
    table = TABLES["claim_transactions"]
    compare_columns = [
        name for name in table.columns if name not in (table.key, "created_at")
    ]
    prior_ledger = read_staged(spark, data_dir, "prior_transactions")
    return versions.snapshot_diff(
        prior_ledger, _read_ledger(spark, data_dir), table.key, compare_columns
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to transactions by claim and date, e.g. for a migration."""
    sort_columns = ["claim_id", "transaction_date", "transaction_id"]
    transactions = versions.get_latest_records(
        _read_ledger(spark, data_dir), "transaction_id"
    )
    return skew.assign_surrogate_keys(
        transactions.selectExpr(*sort_columns), sort_columns, "event_key"
    )


def claim_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid, case reserve and incurred amounts to date for each claim."""
    return ledger.claim_balances(_read_ledger(spark, data_dir))


def latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction for each claim."""
    return ledger.latest_transaction(_read_ledger(spark, data_dir))


def running_case_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's outstanding case reserve after every transaction."""
    return ledger.running_case_reserve(_read_ledger(spark, data_dir)).drop(
        "paid_amount"
    )


def large_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest claims per line and accident year, with their share of its losses."""
    return ledger.large_losses(_read_ledger(spark, data_dir))


def case_reserve_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's monthly case reserve roll-forward from opening to closing balance."""
    return ledger.case_reserve_roll_forward(
        _read_ledger(spark, data_dir), VALUATION_DATE
    )


def open_claim_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open claims, those over a year old, and their reserves at each month end."""
    return ledger.open_claim_inventory(_read_ledger(spark, data_dir), VALUATION_DATE)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of payment amounts by line and year."""
    return monitoring.approx_payment_quantiles(_read_ledger(spark, data_dir))


def approx_active_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of active claims per line for each month and trailing year."""
    return monitoring.approx_active_claims(_read_ledger(spark, data_dir))


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir, "claim_transactions")

"""Queries that read and stage the raw tables and monitor their ingestion."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ladderbook.functions import exprs
from ladderbook.operators import monitoring, staging
from ladderbook.operators.rows import with_labels, union_all
from ladderbook.operators.staging import read_staged, drop_cents_columns
from ladderbook.session import run_concurrently
from ladderbook.sources import scans
from ladderbook.sources.schemas import BOOK_TABLES, TABLES


def stage_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all five tables as ``staged_`` views, and return their control totals."""
    book = staging.stage_book(scans.scan_book(spark, data_dir))
    staging.create_views(book)
    return staging.control_totals(book)


def stage_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged policies with exact monetary amounts and UTC timestamps."""
    return drop_cents_columns(read_staged(spark, data_dir, "policies"))


def stage_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged earned premiums with exact monetary amounts and UTC timestamps."""
    return drop_cents_columns(read_staged(spark, data_dir, "premiums"))


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged claim headers with ``claim_status`` and UTC timestamps."""
    return read_staged(spark, data_dir, "claims")


def stage_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged true ultimate losses with exact monetary amounts and UTC timestamps."""
    return drop_cents_columns(read_staged(spark, data_dir, "claims_truth"))


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger for reserving, with exact amounts, incurred change and UTC timestamps."""
    return read_staged(spark, data_dir, "claim_transactions").selectExpr(
        "transaction_id",
        "claim_id",
        "line_of_business",
        "accident_year",
        "transaction_date",
        "transaction_year",
        "transaction_type",
        "paid_amount",
        "case_reserve_change",
        "created_at",
        "incurred_change",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source table's columns and its row, file and byte counts by year."""

    def build_table_manifest(name: str) -> DataFrame:
        df = scans.scan_landed(spark, data_dir, name)
        yearly_stats = scans.dataset_manifest(df, TABLES[name].year_column)
        return with_labels(
            yearly_stats, table_name=name, column_names=",".join(df.columns)
        )

    return union_all(
        run_concurrently(spark, build_table_manifest, BOOK_TABLES).values()
    )


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's row count and ID range, for tracing bad rows to their source."""
    now = datetime.now(timezone.utc)

    def summarize_source_files(name: str, df: DataFrame) -> DataFrame:
        key = TABLES[name].key
        return (
            scans.with_lineage(df, now)
            .groupBy("_source_file")
            .agg(
                *exprs(
                    "count(*) AS row_count",
                    f"min({key}) AS min_id",
                    f"max({key}) AS max_id",
                )
            )
            .selectExpr(
                f"'{name}' AS table_name",
                f"regexp_extract(_source_file, '.*/({name}([.]parquet)?(/.*)?)$') AS source_file",
                "* EXCEPT (_source_file)",
            )
        )

    return union_all(
        summarize_source_files(name, df)
        for name, df in scans.scan_book(spark, data_dir).items()
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival times and ingestion lag by source and month."""
    return monitoring.source_freshness(
        {name: read_staged(spark, data_dir, name) for name in monitoring.BUSINESS_DATES}
    )

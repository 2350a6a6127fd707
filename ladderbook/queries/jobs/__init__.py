"""Queries that run a batch job in a new directory and report on the output it wrote."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.domain import LINE
from ladderbook.functions import dollars, exprs, to_utc, total
from ladderbook.operators.backtest import backtest_summary
from ladderbook.operators.staging import read_staged, stage_table
from ladderbook.plans import (
    book,
    compaction,
    daily,
    incremental,
    marts,
    merges,
    refresh,
    silver,
)
from ladderbook.queries import VALUATION_DATE
from ladderbook.session import new_scratch_path
from ladderbook.sources import folders
from ladderbook.sources.scans import scan_book, scan_table
from ladderbook.sources.schemas import TABLES

DIMENSION_LAST_MERGED = "TIMESTAMP_NTZ'2025-01-01 00:00:00'"


def daily_reserving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily clean, load, build and validate steps; return reserves and release status."""
    run = daily.daily_reserving_run(spark, data_dir, new_scratch_path(spark, "daily"))
    return run.marts.read("chain_ladder_reserve").selectExpr(
        LINE,
        "method",
        "accident_year",
        "paid_to_date",
        "incurred_to_date",
        "ultimate_loss",
        "ibnr_reserve",
        "total_unpaid",
        f"{run.failed_checks} AS failed_checks",
        f"{run.released} AS released",
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw book into silver tables; return row counts by table and outcome."""
    silver_store = silver.bronze_to_silver(
        spark, data_dir, new_scratch_path(spark, "silver")
    )
    return silver.count_outcomes(silver_store)


def write_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables partitioned by year; return a manifest of the data as read back."""
    root = new_scratch_path(spark, "book")
    folders.write_book(scan_book(spark, data_dir), root)
    return book.book_manifest(scan_book(spark, root)).drop("money_total")


def raw_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the five tables and load them into live tables; return row counts and lineage."""
    root = new_scratch_path(spark, "refresh")
    folders.write_book(scan_book(spark, data_dir), f"{root}/landing")
    return refresh.build_load_report(
        refresh.full_refresh(spark, f"{root}/landing", f"{root}/live")
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reserving marts; return the estimation error by line and method."""
    mart_store = marts.build_marts(spark, data_dir, new_scratch_path(spark, "marts"))
    return backtest_summary(mart_store.read("reserve_backtest"))


def build_book_from_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book from the fact tables; return row counts and amounts per year partition."""
    root = new_scratch_path(spark, "book")
    facts = (
        scan_table(spark, data_dir, name) for name in ("policy_facts", "claim_facts")
    )
    book.build_book_from_facts(
        *facts, root, horizon=VALUATION_DATE, valuation=VALUATION_DATE
    )
    return book.book_manifest(scan_book(spark, root)).drop("min_id", "max_id")


def append_named_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ledger in one batch per arrival year and retry the latest; return the totals."""
    dataset_path = new_scratch_path(spark, "batches")
    batches = scan_table(spark, data_dir, "claim_transactions").selectExpr(
        "*", f"concat('batch-', year({to_utc('created_at')})) AS batch_name"
    )
    folders.append_batches(batches, dataset_path, "transaction_year")
    (latest_batch_name,) = batches.selectExpr("max_by(batch_name, created_at)").first()
    if latest_batch_name:
        retry_batch = batches.filter(batches.batch_name == latest_batch_name)
        folders.append_batch(
            retry_batch, dataset_path, latest_batch_name, "transaction_year"
        )

    schema = f"{TABLES['claim_transactions'].ddl}, batch_name string"
    return (
        stage_table(spark.read.schema(schema).parquet(dataset_path))
        .groupBy("batch_name", "transaction_year")
        .agg(
            *exprs(
                "count(*) AS row_count", f"{dollars(total('paid_cents'))} AS paid_total"
            )
        )
    )


def compact_premium_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land premiums in monthly files and compact them; return row and file counts per year."""
    store = compaction.land_monthly_deliveries(
        scan_table(spark, data_dir, "premiums"),
        new_scratch_path(spark, "premiums"),
        "premiums",
    )
    file_counts = compaction.compact(store, "premiums")
    return (
        stage_table(store.read("premiums"))
        .groupBy("earned_year")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count(DISTINCT policy_id) AS policy_count",
                f"{dollars(total('earned_cents'))} AS earned_premium",
            )
        )
        .join(
            file_counts.withColumnRenamed("folder_year", "earned_year"), "earned_year"
        )
    )


def ledger_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into typed events and quarantined rows; return all rows after parsing."""
    store = incremental.ingest_feed(
        _read_feed(spark, data_dir), new_scratch_path(spark, "feed")
    )
    return incremental.read_ingested_rows(store)


def incremental_ledger_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the ledger and append new feed events exactly once; return counts per delivery."""
    root = new_scratch_path(spark, "ledger")
    incremental.initialize_ledger(
        read_staged(spark, data_dir, "claim_transactions"), root
    )
    store = incremental.load_deliveries(_read_feed(spark, data_dir), root)
    return store.read("batches").drop("delivery")


def incremental_triangle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the triangle incrementally from the feed; return it with restated cells flagged."""
    root = new_scratch_path(spark, "triangle")
    ledger_root = f"{root}/ledger"
    triangle_root = f"{root}/triangle"
    ledger = read_staged(spark, data_dir, "claim_transactions")
    initial_store = incremental.initialize_ledger(ledger, ledger_root)
    incremental.refresh_triangle(initial_store, triangle_root)
    updated_store = incremental.load_deliveries(
        _read_feed(spark, data_dir), ledger_root
    )
    triangle = incremental.refresh_triangle(updated_store, triangle_root).read(
        "triangle"
    )
    return triangle.drop("development_months", "calendar_year", "is_latest_diagonal")


def claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the claims and upsert the updates; return each claim with its last merge action."""
    root = new_scratch_path(spark, "claims")
    merges.store_claims(scan_table(spark, data_dir, "claims"), root)
    store = merges.upsert_claims(
        scan_table(spark, data_dir, "claim_updates", verify=True), root
    )
    claims = merges.read_claims_with_last_action(store).drop("created_at")
    return claims.withColumn("accident_year", claims.accident_year.cast("int"))


def policy_dimension_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 policy dimension."""
    changes = read_staged(spark, data_dir, "policy_changes")
    store = merges.store_policy_dimension(changes, new_scratch_path(spark, "policies"))
    return store.read("dimension")


def policy_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CDC records from 2025 onward into the policy dimension; return the resulting changes."""
    root = new_scratch_path(spark, "policies")
    changes = read_staged(spark, data_dir, "policy_changes")
    merges.store_policy_dimension(
        changes.filter(f"created_at < {DIMENSION_LAST_MERGED}"), root
    )
    new_changes = changes.filter(f"created_at >= {DIMENSION_LAST_MERGED}")
    return merges.merge_policy_images(new_changes, root).read("changes")


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "ledger_feed", verify=True)

"""Validate approximate monitoring metrics against exact values, and check source manifests."""

import bisect
import os

import pytest

from ladderbook.operators.monitoring import (
    approx_active_claims,
    approx_payment_quantiles,
)
from ladderbook.operators.staging import read_staged
from ladderbook.queries import load_reference_sql, ledger, staging
from ladderbook.sources.folders import write_book
from ladderbook.sources.scans import scan_book
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted,
)


@pytest.fixture(params=["sf0.1", "messy"])
def data_dir(request, data_root, messy_dir) -> str:
    return messy_dir if request.param == "messy" else str(data_root / request.param)


def test_payment_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(load_reference_sql("sorted_payments"))
    payments = {(line, year): amounts for line, year, amounts in groups.fetchall()}
    quantiles = ledger.approx_payment_quantiles(spark, data_dir).collect()
    assert len(quantiles) == len(payments)
    for row in quantiles:
        amounts = payments[row.line_of_business, row.transaction_year]
        assert (row.payment_count, row.max_paid) == (len(amounts), amounts[-1])
        tolerance = 0.001 * len(amounts) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect.bisect_left(amounts, value) + 1
            max_rank = bisect.bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_active_claim_counts_are_exact_below_sketch_capacity(spark, data_dir):
    estimates = ledger.approx_active_claims(spark, data_dir)
    assert_matches_sql(estimates, load_reference_sql("exact_active_claims"), data_dir)


def test_saturated_sketches_are_accurate_and_invariant_to_duplicates_and_order(spark):
    events = spark.range(300_000).selectExpr(
        "id % 200000 AS claim_id",
        "'Auto' AS line_of_business",
        "IF(id < 150000, DATE'2025-01-10', DATE'2025-12-10') AS transaction_date",
    )
    columns = ("month_start", "active_claims", "active_claims_12m")
    baseline = collect_sorted(approx_active_claims(events.coalesce(1)), *columns)
    assert [count for row in baseline for count in row[1:]] == pytest.approx(
        [150_000, 150_000, 150_000, 200_000], rel=0.05
    )
    assert (
        collect_sorted(
            approx_active_claims(events.union(events).repartition(5)), *columns
        )
        == baseline
    )


def test_manifest_and_lineage_reconcile_to_source(spark, messy_dir):
    source_stats = connect_duckdb(messy_dir).sql(load_reference_sql("write_book"))
    manifest = staging.dataset_manifest(spark, messy_dir)
    row_counts = source_stats.aggregate("table_name, sum(row_count)").fetchall()
    assert_same_rows(
        manifest.select("table_name", "folder_year", "row_count", "files", "bytes"),
        [
            (name, None, n, 1, os.path.getsize(f"{messy_dir}/{name}.parquet"))
            for name, n in row_counts
        ],
    )
    agg_exprs = (
        "table_name, table_name || '.parquet', sum(row_count), min(min_id), max(max_id)"
    )
    expected = source_stats.aggregate(agg_exprs).fetchall()
    assert_same_rows(staging.source_lineage(spark, messy_dir), expected)


def test_manifest_of_partitioned_tables_matches_files_on_disk(
    spark, messy_dir, tmp_path
):
    write_book(scan_book(spark, messy_dir), str(tmp_path))
    manifest = staging.dataset_manifest(spark, str(tmp_path))
    partition_stats = connect_duckdb(messy_dir).sql(load_reference_sql("write_book"))
    columns = ("table_name", "folder_year", "row_count")
    assert_same_rows(
        manifest.select(*columns),
        partition_stats.project(", ".join(columns)).fetchall(),
    )
    sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
    assert collect_sorted(manifest, "sum(files)", "sum(bytes)") == [
        (len(sizes), sum(sizes))
    ]


def test_merged_quantile_sketches_stay_within_rank_error_bound(spark):
    payments = spark.range(1, 2_000_001, numPartitions=40).selectExpr(
        "'Auto' AS line_of_business",
        "2025 AS transaction_year",
        "id * 100 AS paid_cents",
    )
    (quantiles,) = collect_sorted(
        approx_payment_quantiles(payments), "p50", "p90", "p99"
    )
    assert quantiles == pytest.approx((1_000_000, 1_800_000, 1_980_000), abs=2_001)


def test_staged_tables_are_registered_as_views(spark, messy_dir):
    staging.stage_book(spark, messy_dir)
    view = spark.table("staged_claims")
    assert "claim_status" in view.columns
    assert view.count() == read_staged(spark, messy_dir, "claims").count()

"""Tests that task memory and shuffle volume do not scale with the number of valid input rows."""

from collections import Counter

import pytest

from ladderbook.operators import rows as reshaping
from ladderbook.operators.cleaning import classify_rows
from ladderbook.plans.compaction import compact, land_monthly_deliveries
from ladderbook.plans.refresh import full_refresh, build_load_report
from ladderbook.quality.declared import check_unique, staging_quality_report
from ladderbook.sources.folders import write_book, write_table
from ladderbook.sources.scans import scan_table
from ladderbook.sources.schemas import BOOK_TABLES
from ladderbook.sources.store import Store
from tests.support import measured, get_query_plan, policy, raw, collect_sorted


def premiums(spark, num_rows: int):
    """Build valid premiums for policy 1 in one partition, with ``created_at`` in two months."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS premium_id",
        "1L AS policy_id",
        "DATE'2024-01-01' AS earned_period",
        "smallint(2024 + sign(id)) AS earned_year",
        "31S AS earned_days",
        "10D AS earned_premium",
        "'Auto' AS line_of_business",
        "'CA' AS state",
        "timestamp_seconds(id % 2 * 3000000) AS created_at",
    )


def make_book_with_premiums(premiums_df):
    """Build a book with the given premiums, their parent policy, and no claims."""
    spark = premiums_df.sparkSession
    empty_book = {name: raw(spark, name, []) for name in BOOK_TABLES}
    return empty_book | {
        "policies": raw(spark, "policies", [policy(1)]),
        "premiums": premiums_df,
    }


def test_check_unique_avoids_shuffling_every_id(spark):
    ids_df = spark.range(200_000).union(spark.range(0, 200_000, 1000))
    df = ids_df.selectExpr("id", "timestamp_seconds(0) AS created_at")
    with measured(spark) as metrics:
        duplicates = collect_sorted(check_unique(df, "id"))
    assert sorted(duplicates) == [(n, 2, 1) for n in range(0, 200_000, 1000)]
    assert metrics["shuffled_rows"] < 20_000


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_duplicate_counts_are_exact_for_sparse_ids_of_any_frequency(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(reshaping, "_GROUPS_PER_TASK", 5)
    id_counts = {
        -(2**63): 2,
        -65: 1,
        -64: 3,
        -1: 2,
        0: 1,
        1: 4,
        2: 2,
        63: 5,
        64: 1,
        2**63 - 1: 3,
    }
    ids = [*Counter(id_counts).elements(), None, None]
    df = spark.createDataFrame(list(enumerate(ids)), "n int, id long").selectExpr(
        f"{kind}(id) AS id", "timestamp_seconds(n % 2) AS created_at"
    )
    duplicates = collect_sorted(
        check_unique(df, "id"), "bigint(record_id)", "row_count", "version_count"
    )
    assert sorted(duplicates) == [
        (key, count, 2) for key, count in id_counts.items() if count > 1
    ]


def test_partition_count_scales_with_group_count(spark, monkeypatch):
    monkeypatch.setattr(reshaping, "_GROUPS_PER_TASK", 1000)
    repartitioned_df = reshaping.dealt_by(
        spark.range(30_000, numPartitions=1), "id", 30_000
    )
    counts_df = (
        repartitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in counts_df.collect()) < 1200


def test_compaction_memory_does_not_grow_with_partition_size(spark, tmp_path):
    peak_bytes = []
    for num_rows in (100, 300_000):
        df = premiums(spark.newSession(), num_rows)
        store = land_monthly_deliveries(df, f"{tmp_path}/{num_rows}", "premiums")
        with measured(spark) as metrics:
            report_df = compact(store, "premiums")
        assert collect_sorted(report_df) == [(2024, 1, 1), (2025, 2, 1)]
        assert store.read("premiums").count() == num_rows
        peak_bytes.append(metrics["writer_bytes"])
    assert peak_bytes[1] <= peak_bytes[0]


def test_write_book_does_not_buffer_rows(spark, tmp_path):
    with measured(spark) as metrics:
        write_book(
            make_book_with_premiums(premiums(spark.newSession(), 100_000)),
            str(tmp_path),
        )
    year_counts_df = (
        scan_table(spark, str(tmp_path), "premiums").groupBy("earned_year").count()
    )
    assert collect_sorted(year_counts_df) == [(2024, 1), (2025, 99_999)]
    assert metrics["writer_bytes"] == 0


def test_cleaning_avoids_shuffling_every_id(spark):
    df = premiums(spark, 200_000).union(premiums(spark, 10)).union(premiums(spark, 3))
    with measured(spark) as metrics:
        valid_df, suspect_df = classify_rows(
            df, "premium_id", spark.range(2).toDF("policy_id")
        )
        outcomes = collect_sorted(valid_df.union(suspect_df).groupBy("outcome").count())
    assert outcomes == [("duplicate", 13), ("kept", 200_000)]
    assert metrics["shuffled_rows"] < 20_000


def test_staging_report_avoids_shuffling_every_id(spark):
    null_ids_df = premiums(spark, 2).selectExpr("bigint(NULL)", "* EXCEPT (premium_id)")
    df = premiums(spark, 200_000).union(premiums(spark, 10)).union(premiums(spark, 3))
    with measured(spark) as metrics:
        report = staging_quality_report(
            make_book_with_premiums(df.union(null_ids_df))
        ).collect()
    failed = {
        (row.column_name, row.check_name): row.failures
        for row in report
        if not row.passed
    }
    assert len(report) == 28
    assert failed == {("premium_id", "unique"): 10, ("premium_id", "not_null"): 2}
    assert metrics["shuffled_rows"] < 20_000


def test_load_report_avoids_shuffling_every_id(spark, tmp_path):
    df = premiums(spark, 200_000).union(premiums(spark, 10))
    store = Store(spark, str(tmp_path))
    store.publish(
        "premiums", df.selectExpr("*", "'a' AS _source_file", "now() AS _loaded_at")
    )
    with measured(spark) as metrics:
        report = collect_sorted(
            build_load_report(store), "folder_year", "row_count", "distinct_ids"
        )
    assert report == [(2024, 2, 1), (2025, 200_008, 199_999)]
    assert metrics["shuffled_rows"] < 20_000


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_load_report_is_exact_for_null_duplicate_and_sparse_ids(spark, tmp_path, kind):
    ids = [-(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1, None]
    rows = [*((key, 2024, "a") for key in ids), (63, 2025, None), (None, None, "a")]
    df = spark.createDataFrame(rows, "id long, accident_year int, _source_file string")
    claims_df = df.selectExpr(
        f"{kind}(id) AS claim_id", "* EXCEPT (id)", "now() AS _loaded_at"
    )
    store = Store(spark, str(tmp_path))
    store.publish("claims", claims_df)
    store.publish("claims_truth", claims_df.limit(0))
    assert collect_sorted(build_load_report(store)) == [
        ("claims", None, 1, 0, 1, 4),
        ("claims", 2024, 12, 8, 12, 4),
        ("claims", 2025, 1, 1, 0, 4),
    ]


@pytest.mark.parametrize("stride, is_dealt", [(1, False), (1000, True)])
def test_load_report_repartitions_sparse_ids(
    spark, tmp_path, monkeypatch, stride, is_dealt
):
    monkeypatch.setattr(reshaping, "_GROUPS_PER_TASK", 100)
    write_table(
        spark.range(0, 2000 * stride, stride).toDF("policy_id"),
        str(tmp_path),
        "policies",
    )
    report_df = build_load_report(
        full_refresh(spark, str(tmp_path), f"{tmp_path}/live", ["policies"])
    )
    assert (", 20), REPARTITION_BY_NUM" in get_query_plan(report_df)) == is_dealt
    assert collect_sorted(report_df) == [("policies", None, 2000, 2000, 2000, 3)]

"""Tests for table scan counts per pipeline step and for correct handling of invalid rows."""

import pytest

from ladderbook.operators import repeats
from ladderbook.operators.cleaning import classify_rows
from ladderbook.operators.rows import dealt_by
from ladderbook.quality.declared import staging_quality_report
from tests.support import measured, collect_sorted
from tests.test_task_memory import make_book_with_premiums, premiums


@pytest.fixture
def group_bounds(monkeypatch) -> list[int]:
    """Record the group count bounds that duplicate detection uses to size its partitioning."""
    bounds = []

    def record_bound(df, key, groups):
        bounds.append(groups)
        return dealt_by(df, key, groups)

    monkeypatch.setattr(repeats, "dealt_by", record_bound)
    return bounds


def test_cleaning_scans_table_four_times_and_parent_table_once(spark):
    orphan_df = premiums(spark, 1).selectExpr(
        "-1L", "-1L", "* EXCEPT (premium_id, policy_id)"
    )
    df = premiums(spark, 10_000).union(premiums(spark, 3)).union(orphan_df)
    with measured(spark) as metrics:
        valid_df, suspect_df = classify_rows(
            df, "premium_id", spark.range(1000).toDF("policy_id")
        )
        outcomes = collect_sorted(valid_df.union(suspect_df).groupBy("outcome").count())
    assert outcomes == [("duplicate", 3), ("kept", 10_000), ("orphan", 1)]
    assert metrics["read_rows"] <= 4 * 10_004 + 1000


@pytest.mark.parametrize(
    "key, groups", [("id", 10), ("id * 1000", 640), ("string(id)", 640)]
)
def test_cleaning_uses_larger_group_bound_for_sparse_ids(
    spark, group_bounds, key, groups
):
    df = spark.range(640).selectExpr(
        f"{key} AS id", "0L AS parent", "timestamp_seconds(0) AS created_at"
    )
    classify_rows(df, "id", spark.range(1).toDF("parent"))
    assert group_bounds == [groups]


@pytest.mark.parametrize(
    "parent, without_parent",
    [("policy_id", "missing_value"), ("policy_holder_id", "orphan")],
)
def test_cleaning_classifies_null_and_duplicate_keys(spark, parent, without_parent):
    expected = [
        (None, 1, 0, "duplicate"),
        (None, 1, 1, "missing_value"),
        (1, 1, 1, "kept"),
        (1, 9, 0, "duplicate"),
        (2, 1, 0, "duplicate"),
        (2, 9, 1, "orphan"),
        (3, None, 0, without_parent),
        (4, 1, 0, "kept"),
    ]
    df = spark.createDataFrame(
        expected, f"id long, {parent} long, at int, outcome string"
    )
    df = df.selectExpr("id", parent, "timestamp_seconds(at) AS created_at")
    valid_df, suspect_df = classify_rows(df, "id", spark.range(2).toDF(parent))
    actual = collect_sorted(
        valid_df.union(suspect_df), "id", parent, "unix_seconds(created_at)", "outcome"
    )
    assert actual == expected


@pytest.mark.parametrize("count", [0, 2])
def test_all_rows_are_orphans_when_parent_table_is_empty(spark, count):
    parent_df = spark.range(2).limit(0).toDF("policy_id")
    valid_df, suspect_df = classify_rows(
        premiums(spark, 2).limit(count), "premium_id", parent_df
    )
    assert (
        collect_sorted(valid_df.union(suspect_df), "outcome") == [("orphan",)] * count
    )


def parquet_round_trip(df, base_dir):
    df.write.partitionBy("earned_year").parquet(f"{base_dir}/premiums")
    return df.sparkSession.read.parquet(f"{base_dir}/premiums")


def test_staging_report_scans_clean_table_twice(spark, tmp_path, group_bounds):
    book = make_book_with_premiums(parquet_round_trip(premiums(spark, 6400), tmp_path))
    with measured(spark) as metrics:
        assert collect_sorted(staging_quality_report(book), "passed") == [(True,)] * 28
    assert metrics["read_rows"] < 2.1 * 6400
    assert max(group_bounds) == 100


def test_staging_report_counts_invalid_rows_alongside_clean_files(spark, tmp_path):
    non_key_cols = "* EXCEPT (premium_id, policy_id)"
    null_keys_df = premiums(spark, 2).selectExpr(
        "bigint(NULL)", "bigint(NULL)", non_key_cols
    )
    duplicate_orphans_df = premiums(spark, 3).selectExpr(
        "premium_id", "9L", non_key_cols
    )
    df = premiums(spark, 100).union(null_keys_df).union(duplicate_orphans_df)
    failed_df = staging_quality_report(
        make_book_with_premiums(parquet_round_trip(df, tmp_path))
    ).filter("NOT passed")
    assert collect_sorted(failed_df, "column_name", "check_name", "failures") == [
        ("policy_id", "not_null", 2),
        ("policy_id", "relationships", 3),
        ("premium_id", "not_null", 2),
        ("premium_id", "unique", 3),
    ]

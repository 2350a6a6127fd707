"""Tests that hot keys are detected and distributed across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from ladderbook.operators import membership, versions
from ladderbook.operators.rows import repeat_rows
from ladderbook.operators.skew import (
    assign_surrogate_keys,
    find_hot_keys,
    with_running_total,
    skew_join,
)
from ladderbook.quality.claims import check_event_order
from tests.support import event, collect_sorted, settings, make_staged_df

ROWS = 400_000


@pytest.fixture(autouse=True)
def shuffles_as_on_large_data(spark):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf_overrides):
        yield


def make_skewed_df(spark, hot_key="-1L", hot_id="id", splits=32):
    """Build a DataFrame in which half of the rows share one key.

    With a constant ``hot_id``, those rows are exact duplicates.
    """
    return spark.range(ROWS, numPartitions=splits).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id DIV 10) AS key",
        f"IF(id % 2 = 0, {hot_id}, id) AS id",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def assert_dataframes_equal(actual_df, expected_df):
    assert actual_df.count() == expected_df.count()
    assert actual_df.exceptAll(expected_df.select(*actual_df.columns)).isEmpty()


def test_find_hot_keys_flags_only_frequent_key(spark):
    df = make_skewed_df(spark)
    assert collect_sorted(
        df.filter(find_hot_keys(df, "key").condition).select("key").distinct()
    ) == [(-1,)]


@pytest.mark.parametrize(
    "hot_key, hot_id", [("-1L", "id"), ("-1L", "0"), ("NULL", "id")]
)
def test_skew_join_distributes_hot_keys_duplicates_and_nulls(spark, hot_key, hot_id):
    df = make_skewed_df(spark, hot_key, hot_id)
    lookup_df = spark.range(-1, 20_000).selectExpr("int(id) AS key", "2 * id AS value")
    result_df = skew_join(df, lookup_df, find_hot_keys(df, "key"))
    baseline_df = df.join(lookup_df, "key", "left")
    assert_dataframes_equal(result_df, baseline_df)
    assert largest_task_share(result_df) < 0.1 and largest_task_share(baseline_df) > 0.5


@pytest.mark.parametrize("how", ["inner", "left_anti", "full"])
def test_skew_join_handles_duplicate_lookup_keys(spark, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(-3, 30_000).selectExpr(
        "floor(id / 2) AS key", "id AS value"
    )
    result_df = skew_join(df, lookup_df, find_hot_keys(df, "key"), how, unique=False)
    assert_dataframes_equal(result_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_id", ["id", "0"])
def test_running_total_distributes_hot_key_and_matches_window_sum(
    spark, tmp_path, hot_id
):
    make_skewed_df(spark, hot_id=hot_id, splits=1).write.parquet(
        str(tmp_path / "one_file")
    )
    df = spark.read.parquet(str(tmp_path / "one_file"))
    result_df = with_running_total(
        df, find_hot_keys(df, "key"), ["id"], "id % 7 - 3", "total"
    )
    window_expr = (
        "sum(id % 7 - 3) OVER (PARTITION BY key ORDER BY id ROWS UNBOUNDED PRECEDING)"
    )
    assert_dataframes_equal(result_df, df.selectExpr("*", f"{window_expr} AS total"))
    assert largest_task_share(result_df.filter("total IS NOT NULL")) < 0.2


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr("id * id * 1000003 AS sparse_id", "id")
    for partitioned_df in (df.coalesce(1), df.repartition(13)):
        keyed_df = assign_surrogate_keys(
            partitioned_df, ["sparse_id"], "key", id_offset=2**40, width="3"
        )
        match_count_expr = f"count_if(key = {2**40} + 3 * id + 1)"
        assert collect_sorted(keyed_df, "count(*)", match_count_expr) == [
            (50_000, 50_000)
        ]
        assert largest_task_share(keyed_df.filter("key > 0")) < 0.2


def test_repeat_rows_distributes_large_repeat_count_across_tasks(spark):
    counts_df = spark.createDataFrame(
        [(1, 200_001), (2, 1), (3, 0)], "id long, copies long"
    )
    repeated_df = repeat_rows(counts_df, "copies")
    assert collect_sorted(repeated_df.groupBy("id").count()) == [(1, 200_001), (2, 1)]
    assert largest_task_share(repeated_df) < 0.35


@pytest.mark.parametrize("stored_ids", [100_000, 400_000])
def test_find_existing_keys_returns_only_batch_ids_regardless_of_table_size(
    spark, stored_ids
):
    batch_df = spark.range(-1_000, 100_000, 100)
    existing_df = versions.find_existing_keys(batch_df, spark.range(stored_ids), "id")
    assert collect_sorted(existing_df, "count(*)", "count_if(id % 100 = 0)") == [
        (1_000, 1_000)
    ]


def test_overloaded_bloom_filter_respects_size_limit_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_WORDS", 1_000)
    keys_df = spark.range(0, 100_000, 20)
    assert membership.build_bloom_filter(keys_df, "id").count() <= 1_000
    candidates_df = membership.likely_matches(spark.range(100_000), keys_df, "id")
    assert collect_sorted(
        candidates_df, "count_if(id % 20 = 0)", "count(*) < 7000"
    ) == [(5_000, True)]


def test_bloom_semi_join_matches_left_semi_join_despite_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(membership, "MAX_WORDS", 40)
    df = spark.range(6_000).selectExpr("nullif(id DIV 2, 10) AS key", "id")
    keys_df = spark.range(1_200).selectExpr("nullif(id DIV 2 * 5, 20) AS key")
    expected = collect_sorted(df.join(keys_df, "key", "left_semi"))
    assert membership.likely_matches(df, keys_df, "key").count() > 1.2 * len(expected)
    assert collect_sorted(membership.bloom_semi_join(df, keys_df, "key")) == expected


def test_event_order_check_returns_all_duplicate_failures_without_skew(spark):
    claim = {"claim_id": 1, "accident_date": "2025-01-01", "report_date": "2025-06-01"}
    early_event_df = make_staged_df(
        spark, "claim_transactions", [event(1, 1, "2025-02-01")]
    )
    duplicates_df = early_event_df.selectExpr(
        "*", "explode(sequence(1, 400000))"
    ).repartition(4)
    failed_df = check_event_order(
        make_staged_df(spark, "claims", [claim]), duplicates_df
    )
    assert failed_df.count() == 400_000 and largest_task_share(failed_df) < 1 / 3

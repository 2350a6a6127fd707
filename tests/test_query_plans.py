"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest

from ladderbook.operators.cleaning import classify_rows
from ladderbook.queries import catalog
from ladderbook.sources.scans import scan_book
from tests.support import get_query_plan, settings

QUERIES = catalog()
READ_ONLY_AREAS = ("staging", "reserving", "lifecycle", "ledger", "portfolio")


@pytest.fixture
def plan(spark, data_root):
    """Yield a function that plans a query with auto-broadcast disabled, to mimic large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_query_plan(
            QUERIES[name](spark, str(data_root / "sf0.001"))
        )


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith(READ_ONLY_AREAS) or name.startswith("check_")
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan, name):
    plan_text = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_text
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan_text
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stage_transactions", 0),
        ("exposure_window", 0),
        ("payment_schedule", 0),
        ("case_reserve_path", 0),
        ("valuation_cut", 0),
        ("development_cells", 1),
        ("claim_balances", 1),
        ("running_case_reserve", 1),
        ("loss_ratio", 1),
        ("policy_years", 1),
        ("snapshot_diff", 2),
        ("check_single_open", 2),
        ("check_settled_reconciles", 2),
        ("check_premium_pro_rata", 2),
        ("claim_severity", 3),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert steps(plan(name), "Exchange") == shuffles


def test_development_cells_reads_five_ledger_columns_and_sums_integers(plan):
    plan_text = plan("development_cells")
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert len(columns.split(",")) == 5
    assert re.search(r"partial_sum\(paid_cents#\d+L\)", plan_text)


@pytest.mark.parametrize(
    "name", ["chain_ladder_reserve", "reserve_history", "actual_vs_expected"]
)
def test_reserve_queries_do_not_rescan_ledger(plan, name):
    assert steps(plan(name), "Scan parquet") == 0


def test_filters_are_pushed_down_through_staging(plan):
    assert "LessThanOrEqual(transaction_date,2025-12-31)" in plan(
        "open_claim_inventory"
    )
    assert "EqualTo(transaction_type,CLOSE)" in plan("settlement_lag")


def test_large_losses_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("large_losses"))


@pytest.mark.parametrize("name", ["approx_payment_quantiles", "approx_active_claims"])
def test_sketch_aggregations_preserve_scan_parallelism(plan, name):
    assert steps(plan(name), "Coalesce") == 0


def test_valid_rows_reach_silver_without_shuffle(spark, plan, sample_dir):
    book = scan_book(spark, sample_dir)
    parent_df = book["policies"].select("policy_id").distinct()
    valid_df, suspect_df = classify_rows(book["premiums"], "premium_id", parent_df)
    assert (
        steps(get_query_plan(valid_df), "Exchange"),
        steps(get_query_plan(valid_df), "Scan parquet"),
    ) == (0, 1)
    assert suspect_df.count() < 0.05 * valid_df.count()


def test_cleaning_skips_join_without_duplicates_or_orphans(spark):
    df = spark.range(9).selectExpr(
        "id", "id % 3 AS parent", "timestamp_seconds(0) AS created_at"
    )
    valid_df, suspect_df = classify_rows(df, "id", spark.range(3).toDF("parent"))
    assert "Join" not in get_query_plan(valid_df)
    assert (valid_df.count(), suspect_df.count()) == (9, 0)

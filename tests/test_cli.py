"""Tests for CLI subcommand dispatch and the exit codes schedulers use to gate downstream jobs."""

import shutil

import pytest

from ladderbook.cli import EXIT_BLOCKED, main
from ladderbook.sources.store import Store
from tests.support import assert_same_rows, collect_sorted, stopped_at_commit
from tests.test_jobs import write_valid_book


def test_query_prints_results_or_writes_parquet(spark, messy_dir, tmp_path, capsys):
    assert main(["query", "valuation_bounds", messy_dir]) == 0
    assert "first_accident_year" in capsys.readouterr().out
    main(["query", "valuation_bounds", messy_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().valuation_year == 2025


@pytest.mark.parametrize(
    "command, status, store, table",
    [
        ("daily", EXIT_BLOCKED, "quality/marts", "report"),
        ("audit", EXIT_BLOCKED, "", "report"),
        ("marts", EXIT_BLOCKED, "", "chain_ladder_reserve"),
        ("silver", 0, "", "claims_quarantine"),
        ("load-feed", 0, "triangle", "triangle"),
        ("merge-claims", 0, "", "changes"),
        ("merge-policies", 0, "", "dimension"),
    ],
)
def test_batch_jobs(spark, messy_dir, tmp_path, command, status, store, table):
    assert main([command, messy_dir, str(tmp_path)]) == status
    assert not Store(spark, str(tmp_path / store)).read(table).isEmpty()


def test_rows_option_limits_output_and_zero_shows_all(spark, messy_dir, capsys):
    main(["query", "stage_premiums", messy_dir, "--rows", "0"])
    assert "only showing" not in capsys.readouterr().out
    main(["query", "stage_premiums", messy_dir, "--rows", "3"])
    assert "only showing top 3" in capsys.readouterr().out


def test_standalone_stages_match_daily_run_after_reruns_and_crashes(
    spark, messy_dir, tmp_path
):
    source = messy_dir
    for command in ("silver", "load", "marts"):
        arguments = [command, source, str(tmp_path / command)]
        main(arguments)
        main(arguments)
        with stopped_at_commit(command):
            main(arguments)
        source = arguments[-1]
    main(["daily", messy_dir, str(tmp_path / "daily")])
    daily_df = Store(spark, str(tmp_path / "daily/marts")).read("chain_ladder_reserve")
    assert_same_rows(
        Store(spark, source).read("chain_ladder_reserve"), collect_sorted(daily_df)
    )
    assert not (tmp_path / "load" / "claim_transactions").exists()


def test_release_requires_validated_and_unmodified_build(spark, tmp_path, capsys):
    book, marts, quality, release = (str(tmp_path / name) for name in "bmqr")
    main(["silver", write_valid_book(tmp_path / "raw"), book, "--no-history"])
    main(["marts", book, marts])
    assert main(["release", marts, quality, release]) == EXIT_BLOCKED
    assert (
        main(["check", book, marts, quality])
        == main(["release", marts, quality, release])
        == 0
    )

    store = Store(spark, marts)
    store.publish(
        "loss_triangle", store.read("loss_triangle").union(store.read("loss_triangle"))
    )
    assert main(["release", marts, quality, release]) == EXIT_BLOCKED
    assert main(["audit-marts", book, marts, str(tmp_path / "audit")]) == EXIT_BLOCKED
    assert "triangle_complete" in capsys.readouterr().out
    assert Store(spark, release).read("loss_triangle").count() == 4

    main(["marts", book, marts])
    capsys.readouterr()
    main(["inventory", marts, "--removable"])
    assert capsys.readouterr().out.split() == store.tables["loss_triangle"].folders


def test_derived_book_can_be_loaded_and_compacted(spark, messy_dir, tmp_path):
    book = str(tmp_path / "book")
    target = str(tmp_path / "live")
    assert main(["derive-book", messy_dir, book, "2024-12-31"]) == 0
    assert main(["load", book, target, "--tables", "premiums"]) == 0
    assert main(["compact", target, "premiums"]) == 0
    assert (
        Store(spark, target).read("premiums").selectExpr("max(earned_year)").first()[0]
        == 2024
    )


@pytest.mark.parametrize(
    "arguments, arriving, table",
    [
        ("stream-cells {inbox} {target}", "claim_transactions", "cells"),
        ("stream-positions {inbox} {target}", "claim_transactions", "positions"),
        ("stream-alerts {inbox} {target} 25000", "claim_transactions", "alerts"),
        ("stream-feed {inbox} {source} {target}", "ledger_feed", "events"),
    ],
)
def test_streaming_jobs(spark, messy_dir, tmp_path, arguments, arriving, table):
    input_dir = tmp_path / "inbox"
    target = tmp_path / "store"
    input_dir.mkdir()
    shutil.copy(f"{messy_dir}/{arriving}.parquet", input_dir)
    assert (
        main(arguments.format(inbox=input_dir, source=messy_dir, target=target).split())
        == 0
    )
    assert not Store(spark, str(target)).read(table).isEmpty()

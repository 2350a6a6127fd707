"""Batch job failure handling: invalid input, interruptions, reruns and duplicate deliveries."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ladderbook.operators.policy_history import policy_dimension
from ladderbook.operators.staging import read_staged, stage_table
from ladderbook.operators.triangles import triangle_from_ledger
from ladderbook.plans import (
    audit,
    book,
    compaction,
    daily,
    incremental,
    marts,
    merges,
    silver,
)
from ladderbook.plans.refresh import full_refresh
from ladderbook.queries import VALUATION_DATE
from ladderbook.sources.folders import write_table
from ladderbook.sources.scans import scan_book, scan_table
from ladderbook.sources.schemas import BOOK_TABLES, TABLES, SchemaError
from ladderbook.sources.store import RowCountMismatch, Store
from tests.support import (
    arrow_table,
    assert_same_rows,
    event,
    make_feed_row,
    raw,
    collect_sorted,
    settings,
    make_staged_df,
    stopped_at_commit,
    write_tables,
)


def write_valid_book(
    folder: Path, paid: float = 900.0, remaining_reserve: float = 0.0
) -> str:
    """Write a book with one policy and one settled claim. Checks pass unless a reserve remains."""
    common_fields = {
        "policy_id": 1,
        "line_of_business": "Auto",
        "created_at": "2025-12-31",
    }
    coverage = {
        "effective_date": "2025-01-01",
        "exposure_end_date": "2025-12-31",
        "active_years": 1,
    }
    terms = common_fields | {"annual_premium": 365.0, "is_lapsed": False}
    period = {"earned_period": "2025-01-01", "earned_year": 2025, "earned_days": 31}
    dates = {
        "accident_date": "2025-02-01",
        "report_date": "2025-02-02",
        "accident_year": 2025,
    }
    claim = common_fields | dates | {"claim_id": 1}
    return write_tables(
        folder,
        {
            "policies": [terms | coverage] * 2,
            "policy_changes": [terms | {"change_id": 1, "change_date": "2025-01-01"}],
            "premiums": [
                common_fields | period | {"premium_id": 1, "earned_premium": 31.0}
            ],
            "claims": [claim | {"status": "Closed", "closed_date": "2025-03-01"}],
            "claims_truth": [claim | {"is_reported": True, "ultimate_loss": paid}],
            "claim_transactions": [
                event(1, 1, "2025-02-02", "OPEN", 0.0, 800.0),
                event(2, 1, "2025-03-01", "CLOSE", paid, remaining_reserve - 800.0),
            ],
        },
    )


def make_claim_header(claim_id, year, created_at, status="Open"):
    return {
        "claim_id": claim_id,
        "accident_year": year,
        "created_at": created_at,
        "status": status,
    }


def simulate_partition_loss(monkeypatch):
    original_write = Store.write

    def write_and_drop_partition(*args):
        files = original_write(*args)
        return replace(files, folders=files.folders[1:])

    monkeypatch.setattr(Store, "write", write_and_drop_partition)


def test_failed_quality_check_preserves_previous_release(spark, tmp_path):
    target = str(tmp_path / "out")
    passed_run = daily.daily_reserving_run(
        spark, write_valid_book(tmp_path / "monday"), target
    )
    assert (passed_run.released, passed_run.failed_checks) == (True, 0)

    failed_run = daily.daily_reserving_run(
        spark, write_valid_book(tmp_path / "tuesday", 950.0, 0.01), target
    )
    assert (failed_run.released, failed_run.failed_checks) == (False, 1)
    assert (
        collect_sorted(failed_run.marts.read("chain_ladder_reserve"), "paid_to_date")
        == [(950,)] * 4
    )
    released_df = Store(spark, f"{target}/release").read("chain_ladder_reserve")
    assert collect_sorted(released_df, "paid_to_date") == [(900,)] * 4
    with pytest.raises(audit.DataQualityError):
        failed_run.verdicts["marts"].require_passed()


def test_interrupted_run_halts_and_resumes_from_failed_step(spark, tmp_path):
    source = write_valid_book(tmp_path / "in")
    target = tmp_path / "out"
    with stopped_at_commit("/live"):
        daily.daily_reserving_run(spark, source, str(target), run_id="monday")
    assert sorted(path.name for path in target.iterdir()) == ["live", "silver"]
    silver_tables = Store(spark, f"{target}/silver").tables

    assert daily.daily_reserving_run(
        spark, source, str(target), run_id="monday"
    ).released
    assert Store(spark, f"{target}/silver").tables == silver_tables
    assert Store(spark, f"{target}/live").read("claim_transactions").count() == 2


def test_silver_and_quarantine_reconcile_to_source_after_rerun(
    spark, messy_dir, tmp_path
):
    silver.bronze_to_silver(spark, messy_dir, str(tmp_path))
    store = silver.bronze_to_silver(spark, messy_dir, str(tmp_path))
    for name, source_df in scan_book(spark, messy_dir).items():
        valid_df = store.read(name)
        combined_df = valid_df.union(store.read(f"{name}_quarantine").drop("outcome"))
        assert collect_sorted(stage_table(combined_df)) == collect_sorted(
            stage_table(source_df)
        )
        assert (
            valid_df.count() == valid_df.select(TABLES[name].key).distinct().count() > 0
        )
    amounts = [
        amount for (amount,) in collect_sorted(store.read("premiums"), "earned_premium")
    ]
    assert amounts == [round(amount, 2) for amount in amounts]
    expected_history = policy_dimension(read_staged(spark, messy_dir, "policy_changes"))
    assert collect_sorted(store.read("policy_history")) == collect_sorted(
        expected_history
    )


def stray_file(spark, folder: Path) -> None:
    premiums = scan_table(spark, str(folder), "premiums")
    write_table(premiums, str(folder / "in"), "premiums.parquet", ["earned_year"])
    pq.write_table(
        arrow_table("premiums", []), folder / "in/premiums.parquet/stray.parquet"
    )


def add_second_policy_file(transform):
    def write_policy_files(spark, folder: Path) -> None:
        (folder / "in/policies.parquet").mkdir()
        policies = pq.read_table(folder / "policies.parquet")
        pq.write_table(policies, folder / "in/policies.parquet/a.parquet")
        pq.write_table(transform(policies), folder / "in/policies.parquet/b.parquet")

    return write_policy_files


def no_year(spark, folder: Path) -> None:
    ledger = pq.read_table(folder / "claim_transactions.parquet").drop_columns(
        "transaction_year"
    )
    pq.write_table(ledger, folder / "in/claim_transactions.parquet")


@pytest.mark.parametrize(
    "spoil, problem",
    [
        (stray_file, "stray.parquet is not filed under a year"),
        (
            add_second_policy_file(lambda table: table.drop_columns("state")),
            "state is missing from .*/b",
        ),
        (
            add_second_policy_file(
                lambda table: table.set_column(0, "policy_id", [["1", "1"]])
            ),
            "type",
        ),
        (no_year, "transaction_year is missing"),
    ],
)
def test_silver_rejects_invalid_layout_before_writing(spark, tmp_path, spoil, problem):
    write_valid_book(tmp_path)
    (tmp_path / "in").mkdir()
    spoil(spark, tmp_path)
    for table_path in tmp_path.glob("*.parquet"):
        if not (tmp_path / "in" / table_path.name).exists():
            shutil.copy(table_path, tmp_path / "in")
    with pytest.raises(SchemaError, match=problem):
        silver.bronze_to_silver(spark, str(tmp_path / "in"), str(tmp_path / "silver"))
    assert not (tmp_path / "silver").exists()


def test_silver_limits_file_count_with_many_partitions_and_compacts(
    spark, sample_dir, tmp_path
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        store = silver.bronze_to_silver(spark, sample_dir, str(tmp_path), history=False)
    for name, max_files in (("premiums", 20), ("premiums_quarantine", 10)):
        original_df = store.read(name)
        assert len(original_df.inputFiles()) <= max_files
        compaction.compact(store, name)
        assert len(store.read(name).inputFiles()) == 10
        assert store.read(name).exceptAll(original_df).isEmpty()


@pytest.fixture
def landing(spark, tmp_path) -> Path:
    claims = raw(
        spark,
        "claims",
        [
            make_claim_header(1, 2024, "2025-01-01"),
            make_claim_header(2, 2025, "2025-01-01"),
        ],
    )
    write_table(claims, str(tmp_path / "landing"), "claims", ["accident_year"])
    return tmp_path / "landing"


def test_full_refresh_overwrites_table_and_records_source_files(
    spark, landing, tmp_path
):
    (landing / "claims" / "accident_year=2024" / "notes.txt").write_text("not data")
    for _ in range(2):
        store = full_refresh(spark, str(landing), str(tmp_path / "live"), ["claims"])
    lineage_expr = "_source_file LIKE concat('%/landing/claims/accident_year=', accident_year, '/%')"
    assert collect_sorted(store.read("claims"), "claim_id", lineage_expr) == [
        (1, True),
        (2, True),
    ]
    assert store.notes["sources"]["claims"]["years"] == [2024, 2025]
    assert "_loaded_at" in stage_table(store.read("claims")).columns
    assert "_source_file" not in stage_table(store.read("claims")).columns


def test_full_refresh_is_not_committed_on_row_count_mismatch(
    spark, landing, tmp_path, monkeypatch
):
    original_tables = full_refresh(
        spark, str(landing), str(tmp_path / "live"), ["claims"]
    ).tables
    simulate_partition_loss(monkeypatch)
    with pytest.raises(RowCountMismatch, match="loaded 1 rows of 2"):
        full_refresh(spark, str(landing), str(tmp_path / "live"), ["claims"])
    assert Store(spark, str(tmp_path / "live")).tables == original_tables


@pytest.mark.parametrize(
    "path, problem",
    [
        ("stray.parquet", "not filed under a year"),
        (
            "accident_year=__HIVE_DEFAULT_PARTITION__/part.parquet",
            "not filed under a year",
        ),
        ("accident_year=2025/torn.parquet", "torn.parquet"),
    ],
)
def test_full_refresh_loads_nothing_if_any_source_is_invalid(
    spark, landing, tmp_path, path, problem
):
    write_table(raw(spark, "policies", [{"policy_id": 1}]), str(landing), "policies")
    (landing / "claims" / path).parent.mkdir(exist_ok=True)
    # Write a deliberately corrupt Parquet file.
    (landing / "claims" / path).write_text("PAR1 and then nothing")
    with pytest.raises(Exception, match=problem):
        full_refresh(
            spark, str(landing), str(tmp_path / "live"), ["policies", "claims"]
        )
    assert not (tmp_path / "live").exists()


@pytest.mark.parametrize("column", ["array(1)", "binary('x')"])
def test_full_refresh_rejects_nested_and_binary_columns(spark, tmp_path, column):
    write_table(
        spark.sql(f"SELECT 1 AS policy_id, {column} AS extra"),
        str(tmp_path),
        "policies",
    )
    with pytest.raises(SchemaError, match="extra has the unsupported type"):
        full_refresh(spark, str(tmp_path), str(tmp_path / "live"), ["policies"])


def test_marts_commit_atomically_and_failed_gates_block_release(spark, tmp_path):
    source = write_valid_book(tmp_path / "in")
    target = str(tmp_path / "marts")
    initial_build = marts.build_marts(spark, source, target)
    assert initial_build.notes["fit_for_release"]
    with stopped_at_commit("/marts"):
        marts.build_marts(spark, source, target, incurred_tail=1.5)
    assert Store(spark, target).tables == initial_build.tables
    failed_build = marts.build_marts(spark, source, target, incurred_tail=0.0)
    assert not failed_build.notes["fit_for_release"]
    assert failed_build.notes["failed_gates"] == [
        "factors_positive",
        "backtest_tolerance",
    ]


def test_book_build_reconciles_to_facts_and_requires_explicit_overwrite(
    spark, messy_dir, tmp_path
):
    facts = [
        scan_table(spark, messy_dir, name) for name in ("policy_facts", "claim_facts")
    ]
    book.build_book_from_facts(*facts, str(tmp_path), VALUATION_DATE, VALUATION_DATE)
    with pytest.raises(FileExistsError):
        book.build_book_from_facts(
            *facts, str(tmp_path), VALUATION_DATE, VALUATION_DATE
        )
    book.build_book_from_facts(
        *facts, str(tmp_path), VALUATION_DATE, VALUATION_DATE, overwrite=True
    )
    output_tables = {
        name: scan_table(spark, str(tmp_path), name, verify=True)
        for name in BOOK_TABLES
    }
    source_to_target = {"policy_facts": "policies", "claim_facts": "claims_truth"}
    for source_df, (source_name, target_name) in zip(facts, source_to_target.items()):
        quarantined_count = scan_table(
            spark, f"{tmp_path}/quarantine", source_name
        ).count()
        assert (
            0
            < quarantined_count
            == source_df.count() - output_tables[target_name].count()
        )


def test_incremental_load_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "ledger")
    triangle_root = str(tmp_path / "triangle")
    initial_ledger = make_staged_df(
        spark, "claim_transactions", [event(1, 1, "2025-05-01", paid=5.0)]
    )
    feed = raw(
        spark,
        "ledger_feed",
        [
            make_feed_row(1, 1),
            make_feed_row(2, 2, paid_amount="ten"),
            make_feed_row(3, 2, "2026-02-28", transaction_date="2025-12-01"),
            make_feed_row(4, 2, "2026-03-31", paid_amount="99"),
            make_feed_row(5, 3, "2026-03-31"),
        ],
    )
    initial_folders = (
        incremental.initialize_ledger(initial_ledger, root).tables["ledger"].folders
    )
    with stopped_at_commit("/ledger", after=2):
        incremental.load_deliveries(feed, root)
    assert Store(spark, root).notes["deliveries"] == [
        "opening",
        "2026-01-31",
        "2026-02-28",
    ]
    compaction.compact(Store(spark, root), "quarantine")
    incremental.refresh_triangle(Store(spark, root), triangle_root)

    for _ in range(2):
        incremental.initialize_ledger(initial_ledger, root)
        store = incremental.load_deliveries(feed, root)
        columns = (
            "month(batch_date)",
            "received",
            "rejected",
            "skipped",
            "inserted",
            "ledger_rows",
        )
        assert collect_sorted(store.read("batches"), *columns) == [
            (1, 2, 1, 1, 0, 1),
            (2, 1, 0, 0, 1, 2),
            (3, 2, 0, 1, 1, 3),
        ]
        events = collect_sorted(store.read("ledger"), "transaction_id", "paid_amount")
        assert events == [(1, 5), (2, 10), (3, 10)]
        rejected = collect_sorted(
            store.read("quarantine"), "paid_amount", "reject_reason"
        )
        assert rejected == [("ten", "paid_amount")]
        rebuilt_df = triangle_from_ledger(stage_table(store.read("ledger")))
        refreshed_df = incremental.refresh_triangle(store, triangle_root).read(
            "triangle"
        )
        assert collect_sorted(refreshed_df, *rebuilt_df.columns) == collect_sorted(
            rebuilt_df
        )
    assert set(initial_folders) < set(store.tables["ledger"].folders)


def test_incremental_load_and_triangle_refresh_work_after_compaction(spark, tmp_path):
    root = str(tmp_path / "ledger")
    triangle_root = str(tmp_path / "triangle")
    initial_ledger = make_staged_df(
        spark, "claim_transactions", [event(1, 1, "2025-05-01", paid=5.0)]
    )
    feed = [make_feed_row(n, n, f"2026-0{n}-01") for n in (2, 3, 4)]
    incremental.initialize_ledger(initial_ledger, root)
    store = incremental.load_deliveries(raw(spark, "ledger_feed", feed[:1]), root)
    incremental.refresh_triangle(store, triangle_root)
    store = incremental.load_deliveries(raw(spark, "ledger_feed", feed[:2]), root)
    assert collect_sorted(compaction.compact(store, "ledger")) == [
        (2025, 1, 1),
        (2026, 2, 1),
    ]
    store = incremental.load_deliveries(raw(spark, "ledger_feed", feed), root)
    refreshed_df = incremental.refresh_triangle(store, triangle_root).read("triangle")
    assert collect_sorted(
        refreshed_df.filter("measure = 'paid'"), "max(cumulative_amount)"
    ) == [(35,)]


def test_upsert_moves_claim_between_partitions_without_rewriting_others(
    spark, tmp_path
):
    root = str(tmp_path / "claims")
    existing = [
        make_claim_header(1, 2022, "2025-06-01"),
        make_claim_header(2, 2023, "2025-06-01"),
    ]
    updates = [
        make_claim_header(1, 2022, "2025-05-31", "stale"),
        make_claim_header(2, 2024, "2025-06-01", None),
        make_claim_header(3, 2024, "2020-01-01", "new"),
    ]
    original_files = merges.store_claims(raw(spark, "claims", existing), root).tables[
        "claims"
    ]
    with stopped_at_commit("/claims"):
        merges.upsert_claims(raw(spark, "claims", updates), root)
    assert Store(spark, root).tables["claims"] == original_files

    for _ in range(2):
        store = merges.upsert_claims(raw(spark, "claims", updates), root)
        merged = collect_sorted(
            store.read("claims"), "claim_id", "accident_year", "status"
        )
        assert merged == [(1, 2022, "Open"), (2, 2024, None), (3, 2024, "new")]
    unchanged_files = store.tables["claims"].without("accident_year", [2024])
    assert unchanged_files == original_files.only("accident_year", [2022])


def test_dimension_merged_in_batches_matches_full_rebuild(spark, messy_dir, tmp_path):
    changes = read_staged(spark, messy_dir, "policy_changes")
    merges.store_policy_dimension(changes.filter("change_id % 3 = 0"), str(tmp_path))
    for batch_filter in ("change_id % 3 = 1", "change_id % 3 = 2", "true"):
        store = merges.merge_policy_images(changes.filter(batch_filter), str(tmp_path))
    assert_same_rows(store.read("dimension"), collect_sorted(policy_dimension(changes)))
    assert store.read("changes").isEmpty()


def test_merge_writes_only_changed_policies_until_layers_are_compacted(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_LAYERS", 2)
    changes = read_staged(spark, messy_dir, "policy_changes")
    batch_filter = "policy_id % 5 = {} AND change_id % 2 = 0".format
    base_files = merges.store_policy_dimension(
        changes.filter(f"NOT ({batch_filter(1)} OR {batch_filter(2)})"), str(tmp_path)
    ).tables["dimension"]
    store = merges.merge_policy_images(changes.filter(batch_filter(1)), str(tmp_path))
    assert store.tables["dimension"].folders[:-1] == base_files.folders
    assert set(
        collect_sorted(
            store.scan(store.tables["dimension"] - base_files), "policy_id % 5"
        )
    ) == {(1,)}
    store = merges.merge_policy_images(changes.filter(batch_filter(2)), str(tmp_path))
    assert len(store.tables["dimension"].folders) == 2
    assert_same_rows(store.read("dimension"), collect_sorted(policy_dimension(changes)))


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, messy_dir, tmp_path
):
    premiums = scan_table(spark, messy_dir, "premiums")
    store = compaction.land_monthly_deliveries(premiums, str(tmp_path), "premiums")
    snapshot_df = store.read("premiums")
    partition_stats = compaction.compact(
        store, "premiums", target_bytes=12_000
    ).collect()
    assert any(1 < row.files_after < row.files_before for row in partition_stats)
    assert {
        row.files_after for row in compaction.compact(store, "premiums").collect()
    } == {1}
    version = store.version
    compaction.compact(store, "premiums")
    assert store.version == version
    assert (
        collect_sorted(store.read("premiums"))
        == collect_sorted(snapshot_df)
        == collect_sorted(premiums)
    )


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, messy_dir, tmp_path, monkeypatch
):
    premiums = scan_table(spark, messy_dir, "premiums")
    store = compaction.land_monthly_deliveries(premiums, str(tmp_path), "premiums")
    simulate_partition_loss(monkeypatch)
    with pytest.raises(RowCountMismatch):
        compaction.compact(store, "premiums")
    assert Store(spark, str(tmp_path)).read("premiums").count() == premiums.count()


def test_compacts_unpartitioned_table_after_appends(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for start_id in (0, 5):
        new_files = store.write(
            "log", spark.range(start_id, start_id + 5, numPartitions=2)
        )
        store.commit(store.extended({"log": new_files}))
    assert collect_sorted(compaction.compact(store, "log")) == [(0, 4, 1)]
    store.create_views("stored_")
    assert collect_sorted(spark.sql("SELECT count(*), sum(id) FROM stored_log")) == [
        (10, 45)
    ]

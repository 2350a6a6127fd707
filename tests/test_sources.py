"""Tests for scans, directory-based tables and the store: layout, validation and read isolation."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ladderbook.sources.folders import append_batch, write_book, write_table
from ladderbook.sources.scans import scan_book, scan_landed, scan_table
from ladderbook.sources.schemas import SchemaError, conform_types
from ladderbook.sources.store import Store
from tests.support import arrow_table, collect_sorted


def years(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id long, year int")


def test_scan_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table claims"):
        scan_table(spark, str(tmp_path), "claims")


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    table = arrow_table("policies", []).drop_columns(["state", "annual_premium"])
    table = table.append_column("annual_premium", pa.array([], pa.string()))
    pq.write_table(table, tmp_path / "policies.parquet")
    with pytest.raises(
        SchemaError, match="state is missing; annual_premium is string, not double"
    ):
        scan_table(spark, str(tmp_path), "policies", verify=True)


def test_scan_always_requires_year_column(spark, tmp_path):
    ledger = arrow_table("claim_transactions", []).drop_columns("transaction_year")
    pq.write_table(ledger, tmp_path / "claim_transactions.parquet")
    with pytest.raises(SchemaError, match="transaction_year is missing"):
        scan_table(spark, str(tmp_path), "claim_transactions")


def test_scan_discovers_partition_columns_at_any_depth(spark, messy_dir, tmp_path):
    claims_df = scan_table(spark, messy_dir, "claims")
    batch_df = claims_df.selectExpr("*", "'monday' AS batch")
    batch_df.write.partitionBy("batch", "accident_year").parquet(
        str(tmp_path / "claims")
    )
    for scan in (scan_table, scan_landed):
        assert collect_sorted(
            scan(spark, str(tmp_path), "claims"), *claims_df.columns
        ) == collect_sorted(claims_df)


def test_conform_types_casts_date_columns_to_date_and_ids_to_long(spark):
    raw_df = spark.sql(
        "SELECT 7 AS claim_id, TIMESTAMP_NTZ'2020-02-29 23:30:00' AS report_date"
    )
    assert conform_types(raw_df).dtypes == [
        ("claim_id", "bigint"),
        ("report_date", "date"),
    ]
    assert collect_sorted(conform_types(raw_df)) == [(7, date(2020, 2, 29))]


def test_book_round_trip_preserves_schema_and_rows(spark, messy_dir, tmp_path):
    book = scan_book(spark, messy_dir)
    write_book(book, tmp_path.as_uri())
    assert (tmp_path / "premiums" / "earned_year=2020").is_dir()
    assert list((tmp_path / "policies").glob("*.parquet"))
    for name, stored_df in scan_book(spark, str(tmp_path)).items():
        assert (stored_df.dtypes, collect_sorted(stored_df)) == (
            book[name].dtypes,
            collect_sorted(book[name]),
        )


def test_write_book_writes_nothing_if_any_table_exists(spark, messy_dir, tmp_path):
    (tmp_path / "claims_truth").mkdir()
    with pytest.raises(FileExistsError, match="claims_truth"):
        write_book(scan_book(spark, messy_dir), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["claims_truth"]


def test_in_place_overwrite_drops_stale_partitions(spark, messy_dir, tmp_path):
    write_book(scan_book(spark, messy_dir), str(tmp_path))
    book = scan_book(spark, str(tmp_path))
    policy_count = book["policies"].count()
    filtered_book = book | {"premiums": book["premiums"].filter("earned_year = 2020")}
    write_book(filtered_book, str(tmp_path), overwrite=True)
    assert [path.name for path in tmp_path.glob("premiums/*=*")] == ["earned_year=2020"]
    assert scan_table(spark, str(tmp_path), "policies").count() == policy_count
    assert list(tmp_path.glob("_replaced/*/premiums/earned_year=2019"))


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broken"):
        write_table(
            spark.range(3).filter("raise_error('broken') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3


def test_retried_batch_replaces_all_its_partitions_and_preserves_other_batches(
    spark, tmp_path
):
    def read_stored_rows():
        return collect_sorted(spark.read.parquet(str(tmp_path)), "batch_name", "year")

    append_batch(years(spark, 2020, 2021), str(tmp_path), "first", "year")
    append_batch(years(spark, 2021), str(tmp_path), "second", "year")
    append_batch(years(spark, 2022), str(tmp_path), "first", "year")
    assert read_stored_rows() == [("first", 2022), ("second", 2021)]
    append_batch(years(spark), str(tmp_path), "first", "year")
    assert read_stored_rows() == [("second", 2021)]
    with pytest.raises(ValueError, match="batch name"):
        append_batch(years(spark), str(tmp_path), "../second", "year")


def test_readers_keep_their_snapshot_and_never_see_uncommitted_rows(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.publish("table", years(spark, 2020), ["year"])
    snapshot_df = Store(spark, str(tmp_path)).read("table")
    uncommitted_table = writer.write("table", years(spark, 2021, 2022), ["year"])
    assert collect_sorted(Store(spark, str(tmp_path)).read("table"), "year") == [
        (2020,)
    ]
    writer.commit({"table": uncommitted_table})
    assert collect_sorted(snapshot_df, "year") == [(2020,)]
    assert collect_sorted(Store(spark, str(tmp_path)).read("table"), "year") == [
        (2021,),
        (2022,),
    ]


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit({}, writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit({}, writer="second")
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.publish("table", years(spark, 2020))
    with pytest.raises(ValueError, match="do not fit"):
        store.extended({"table": store.write("table", spark.range(1))})


def test_superseded_folders_are_unused_unless_referenced_by_release(spark, tmp_path):
    store = Store(spark, str(tmp_path / "marts"))
    store.publish("table", years(spark, 2020))
    first_version = store.release(str(tmp_path / "release")).tables["table"]
    store.publish("table", years(spark, 2021), ["year"])
    assert store.unused_folders() == []
    store.release(str(tmp_path / "release"))
    assert store.unused_folders() == first_version.folders


def test_superseded_partition_is_unused_while_sibling_partitions_are_live(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    written_table = store.write("table", years(spark, 2020, 2021), ["year"])
    store.commit({"table": written_table.without("year", [2020])})
    assert store.unused_folders() == written_table.only("year", [2020]).folders

"""Land a table in monthly deliveries and compact the resulting small files."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from ladderbook.functions import literal_rows, to_utc
from ladderbook.operators.rows import repartition_for_write
from ladderbook.session import run_concurrently
from ladderbook.sources.scans import dataset_manifest
from ladderbook.sources.schemas import TABLES
from ladderbook.sources.store import Files, RowCountMismatch, Store

TARGET_FILE_BYTES = 128 * 1024 * 1024

COMPACTED = "compacted"
"""Partition value that compaction assigns to levels above the year, such as the delivery."""


def land_monthly_deliveries(raw_df: DataFrame, root: str, name: str) -> Store:
    """Publish raw table ``name`` partitioned by year, with separate files per UTC arrival month."""
    store = Store(raw_df.sparkSession, root)
    deliveries = raw_df.selectExpr(
        "*", f"trunc(date({to_utc('created_at')}), 'month') AS delivery"
    )
    partition_cols = [*TABLES[name].folders, "delivery"]
    files = store.write(name, *repartition_for_write(deliveries, partition_cols))
    store.commit({name: files.hiding("delivery")})
    return store


def compact(
    store: Store, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each year partition of table ``name`` into as few files as ``target_bytes`` allows.

    Files are coalesced without a shuffle, and years that are already compact are skipped. The year
    may be at any partition level; a table without one is treated as the single year 0. The new
    files are published in one commit, and only if every year's row count is unchanged.

    Returns ``files_before`` and ``files_after`` for each ``folder_year``.
    """
    old_files = store.tables[name]
    year_cols = [
        c
        for c in old_files.partition_by
        if old_files.columns.get(c) in ("smallint", "int")
    ][:1]
    year_col, partition_cols = "0", old_files.partition_by
    if year_cols:
        (year_col,) = year_cols
        old_files, partition_cols = (
            store.down_to(old_files, year_col),
            partition_cols[: partition_cols.index(year_col) + 1],
        )
    partition_exprs = [
        f"'{COMPACTED}' AS {c}" for c in partition_cols if c not in old_files.columns
    ]

    def collect_manifest(files: Files) -> dict[int, Row]:
        year_stats = dataset_manifest(store.scan(files), year_col).collect()
        return {row.folder_year: row for row in year_stats}

    def compact_year(year: int) -> Files:
        files = old_files.only(year_col, [year]) if year_cols else old_files
        target_file_count = math.ceil(before[year].bytes / target_bytes)
        if (
            before[year].files <= target_file_count
            and old_files.partition_by == partition_cols
        ):
            return files
        df = (
            store.scan(files)
            .selectExpr("*", *partition_exprs)
            .coalesce(target_file_count)
        )
        return replace(
            store.write(old_files.base.rpartition("/")[2], df, partition_cols),
            columns=old_files.columns,
        )

    before = collect_manifest(old_files)
    empty_file_set = replace(old_files, folders=[], partition_by=partition_cols)
    new_files = sum(
        run_concurrently(store.spark, compact_year, sorted(before)).values(),
        empty_file_set,
    )
    after = collect_manifest(new_files)

    counts = [
        {year: row.row_count for year, row in manifest.items()}
        for manifest in (before, after)
    ]
    if counts[0] != counts[1]:
        raise RowCountMismatch(
            f"{name}: rows by year were {counts[0]} and would be {counts[1]}"
        )
    if set(new_files.folders) != set(old_files.folders):
        store.commit({name: new_files})
    report_expr = literal_rows(
        [(year, before[year].files, after[year].files) for year in sorted(before)],
        "folder_year INT, files_before BIGINT, files_after BIGINT",
    )
    return store.spark.sql(f"SELECT {report_expr}")

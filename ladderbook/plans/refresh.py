"""Full refresh: load landed Parquet datasets into the live raw tables."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ladderbook.functions import exprs, literal, total
from ladderbook.operators.repeats import id_bitmap_exprs, max_groups_expr
from ladderbook.operators.rows import dealt_by, union_all
from ladderbook.session import run_concurrently
from ladderbook.sources.scans import scan_landed, with_lineage
from ladderbook.sources.schemas import (
    BOOK_TABLES,
    TABLES,
    SchemaError,
    require_flat_columns,
)
from ladderbook.sources.store import Files, RowCountMismatch, Store


def full_refresh(
    spark: SparkSession, source: str, target: str, tables: Sequence[str] = BOOK_TABLES
) -> Store:
    """Replace the live ``tables`` in the store at ``target`` with those landed under ``source``."""
    scans = run_concurrently(
        spark, lambda name: scan_landed(spark, source, name), tables
    )
    return load_tables(spark, scans, target)


def load_tables(spark: SparkSession, scans: dict[str, DataFrame], target: str) -> Store:
    """Copy file scans into the store at ``target`` unchanged, adding lineage columns.

    All sources are validated before any is loaded, and all row counts are reconciled before any
    table is published. On failure, the live tables are unchanged. Source metadata is saved in the
    store's notes under ``sources``, and ``id_groups`` sizes the shuffle in
    :func:`build_load_report`.
    """
    store = Store(spark, target)
    loaded_at = datetime.now(timezone.utc)
    source_metadata = run_concurrently(
        spark, lambda name: _inspect_source(name, scans[name]), scans
    )
    group_counts = dict(store.notes.get("id_groups", {}))

    def load_table(name: str) -> Files:
        files = store.write(
            name, with_lineage(scans[name], loaded_at), TABLES[name].folders
        )
        loaded_df = store.scan(files)
        key = TABLES[name].key
        group_count_expr = (
            max_groups_expr(loaded_df, key) if key in loaded_df.columns else "count(*)"
        )
        loaded_count, group_counts[name] = loaded_df.selectExpr(
            "count(*)", group_count_expr
        ).first()
        expected_count = source_metadata[name]["row_count"]
        if loaded_count != expected_count:
            raise RowCountMismatch(
                f"{name}: loaded {loaded_count} rows of {expected_count}"
            )
        return files

    table_files = run_concurrently(spark, load_table, scans)
    store.commit(
        table_files,
        sources=store.notes.get("sources", {}) | source_metadata,
        id_groups=group_counts,
    )
    return store


def build_load_report(store: Store) -> DataFrame:
    """Count rows, distinct ids and rows with lineage per live table and year partition.

    With ``count(DISTINCT)``, each task would hold every id it reads. Instead, up to 64 adjacent ids
    share a bitmap, and ids too sparse to benefit are first repartitioned across enough tasks.
    """
    group_counts = store.notes.get("id_groups", {})

    def summarize_by_year(name: str) -> DataFrame:
        table, df = TABLES[name], store.read(name)
        ids = df.selectExpr(
            f"CAST({table.year_column or 'NULL'} AS INT) AS folder_year",
            f"{table.key} AS id",
            "_source_file IS NOT NULL AND _loaded_at IS NOT NULL AS has_lineage",
        )
        bucket_expr, bitmask_expr = id_bitmap_exprs(ids, "id")
        bitmaps = (
            dealt_by(ids, bucket_expr, group_counts.get(name, 0))
            .selectExpr("*", f"{bucket_expr} AS block", f"{bitmask_expr} AS mark")
            .groupBy("folder_year", "block")
            .agg(
                *exprs(
                    "count(*) AS n",
                    "bit_or(mark) AS seen",
                    "count_if(has_lineage) AS traced",
                )
            )
        )
        totals = bitmaps.groupBy("folder_year").agg(
            *exprs(
                f"{total('n')} AS row_count",
                f"{total('bit_count(seen)')} AS distinct_ids",
                f"{total('traced')} AS rows_with_lineage",
            )
        )
        return totals.selectExpr(
            f"{literal(name)} AS table_name", "*", f"{len(df.columns)} AS column_count"
        )

    return union_all(summarize_by_year(name) for name in store.tables)


def _inspect_source(name: str, source_df: DataFrame) -> dict:
    """Validate a source and return its schema, years and row count.

    Counting opens every file, so an unreadable file fails here rather than partway through a load.
    """
    require_flat_columns(source_df)
    year_col = TABLES[name].year_column
    counts = dict(
        source_df.groupBy(*exprs(f"CAST({year_col or 'NULL'} AS INT)"))
        .count()
        .collect()
    )
    if year_col and None in counts:
        raise SchemaError(f"{name}: {counts[None]} rows have no {year_col}")
    return {
        "columns": dict(source_df.dtypes),
        "years": sorted(counts) if year_col else [],
        "row_count": sum(counts.values()),
    }

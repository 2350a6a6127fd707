"""Read Parquet tables that are unpartitioned, partitioned by year, or committed to a store."""

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ladderbook.functions import exprs
from ladderbook.sources.filesystem import FileSystem
from ladderbook.sources.schemas import (
    BOOK_TABLES,
    TABLES,
    Book,
    SchemaError,
    conform_to_schema,
    require_declared_columns,
)
from ladderbook.sources.store import Store, is_store


def scan_table(
    spark: SparkSession, root: str, name: str, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema, using the latest commit if ``root`` is a store.

    Fails if the year column is missing or a file sits outside the year partitions. Any other column
    missing from a file is read as null, so jobs that ingest external data pass ``verify``, which
    validates the schema of every file and fails on a missing column or type mismatch.
    """
    fs, schema = FileSystem(spark, root), TABLES[name]
    if is_store(fs, root):
        df = Store(spark, root).read(name)
        require_declared_columns(name, dict(df.dtypes), check_types=verify)
        return conform_to_schema(df, name)
    path, is_partitioned = _locate_table(fs, root, name)
    df = _parquet_reader(spark).schema(schema.ddl).parquet(path)
    if verify:
        require_declared_columns(
            name, dict(_read_with_merged_schema(spark, path, name).dtypes)
        )
        _require_columns_in_all_files(df, name)
    elif schema.year_column and not is_partitioned:
        # Keep the array in the JVM: the public inputFiles() makes one Py4J call per path.
        first_file = islice(df._jdf.inputFiles(), 1)
        _require_columns_in_files(fs, first_file, name, [schema.year_column])
    columns_in_order = df.columns == list(schema.columns)
    return df if columns_in_order else df.selectExpr(*schema.columns)


def scan_book(spark: SparkSession, root: str) -> Book:
    """Read the five raw tables under ``root``."""
    return {name: scan_table(spark, root, name) for name in BOOK_TABLES}


def scan_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its stored schema, using the latest commit if ``root`` is a store.

    Fails if the year column is missing, a file sits outside the year partitions, or the files
    have inconsistent schemas.
    """
    fs = FileSystem(spark, root)
    year_column = TABLES[name].year_column
    if is_store(fs, root):
        df = Store(spark, root).read(name)
    else:
        df = _read_with_merged_schema(spark, _locate_table(fs, root, name)[0], name)
        _require_columns_in_all_files(df, name)
    if year_column and year_column not in df.columns:
        raise SchemaError(f"{name}: {year_column} is missing")
    return df


def with_lineage(source_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add the source file path and load timestamp to each row of a file scan."""
    return source_df.withColumns(
        {"_source_file": F.col("_metadata.file_path"), "_loaded_at": F.lit(loaded_at)}
    )


def dataset_manifest(source_df: DataFrame, year_column: str | None) -> DataFrame:
    """Count a scan's files, bytes and rows by year. Files spanning years get a null year."""
    year_expr = f"CAST({year_column or 'NULL'} AS INT) AS year"
    file_year_expr = "IF(min(year) = max(year), min(year), NULL) AS folder_year"
    return (
        source_df.selectExpr(year_expr, "_metadata.file_path", "_metadata.file_size")
        .groupBy("file_path", "file_size")
        .agg(*exprs(file_year_expr, "count(*) AS count"))
        .groupBy("folder_year")
        .agg(
            *exprs(
                "count(*) AS files",
                "sum(file_size) AS bytes",
                "sum(count) AS row_count",
            )
        )
    )


def _locate_table(fs: FileSystem, root: str, name: str) -> tuple[str, bool]:
    """Return a table's path (``name.parquet`` or ``name``) and whether it is partitioned by year.

    Fails on data outside the year partitions, which Spark would silently skip.
    """
    path = next(filter(fs.exists, (f"{root}/{name}.parquet", f"{root}/{name}")), None)
    if path is None:
        raise FileNotFoundError(f"no table {name} under {root}")
    year_column = TABLES[name].year_column
    if not (year_column and fs.last_name(f"{path}/{year_column}=*")):
        return path, False
    for entry in fs.names(path):
        is_data = "=" in entry or entry.endswith(".parquet")
        if is_data and not re.fullmatch(rf"{year_column}=-?[0-9]+", entry):
            raise SchemaError(f"{name}: {entry} is not filed under a year")
    return path, True


def _read_with_merged_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    try:
        return _parquet_reader(spark).parquet(path, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"{name}: its files differ in the type of a column"
        ) from error


def _require_columns_in_all_files(source_df: DataFrame, name: str) -> None:
    """Check every Parquet footer for missing columns, which a merged schema would hide.

    Footers are read on the executors, or on the driver if PyArrow cannot access the file system.
    """
    spark = source_df.sparkSession
    paths = source_df.inputFiles()
    columns = _non_partition_columns(source_df.columns, paths[0]) if paths else []

    def find_invalid_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_columns = (
                pq.read_schema(path).names for path in batch["path"].to_pylist()
            )
            yield batch.filter(
                pa.array([not set(columns) <= set(names) for names in file_columns])
            )

    if len(paths) > 1 and _is_readable_by_arrow(paths[0]):
        paths_df = spark.createDataFrame(pa.table({"path": paths}))
        paths = [
            path
            for (path,) in paths_df.mapInArrow(find_invalid_files, "path string").take(
                1
            )
        ]
    if paths:
        _require_columns_in_files(FileSystem(spark, paths[0]), paths, name, columns)


def _require_columns_in_files(
    fs: FileSystem, uris: Iterable[str], name: str, columns: Sequence[str]
) -> None:
    for path in map(unquote, uris):
        missing = sorted(
            set(_non_partition_columns(columns, path)) - set(fs.parquet_columns(path))
        )
        if missing:
            raise SchemaError(f"{name}: {', '.join(missing)} is missing from {path}")


def _non_partition_columns(columns: Sequence[str], path: str) -> list[str]:
    """Return the columns a file must contain because they are not in its partition path."""
    return [column for column in columns if f"/{column}=" not in path]


def _is_readable_by_arrow(uri: str) -> bool:
    try:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        return fs.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def _parquet_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", "*.parquet")

"""Writers for plain Parquet directories, the layout used to exchange books with other tools.

Overwritten directories are not deleted. They are moved under a sibling ``_replaced`` directory,
where they are hidden from readers and can be restored.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.session import run_concurrently, generate_unique_name
from ladderbook.sources.filesystem import FileSystem
from ladderbook.sources.parquet import write_parquet
from ladderbook.sources.schemas import BOOK_TABLES, TABLES, Book, conform_types


def write_table(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``root/name``, replacing any existing table."""
    _write_tables({name: df}, root, {name: partition_by})


def require_no_book(fs: FileSystem, root: str) -> None:
    """Raise if any of the five tables exists under ``root``, to avoid mixing two books."""
    existing_tables = [name for name in BOOK_TABLES if fs.exists(f"{root}/{name}")]
    if existing_tables:
        raise FileExistsError(f"{root} already holds {', '.join(existing_tables)}")


def write_book(book: Book, root: str, overwrite: bool = False) -> None:
    """Write the five raw tables under ``root``, partitioning all except policies by year.

    Raises before writing anything if a table already exists, unless ``overwrite`` is set.
    Overwriting replaces entire tables, so no stale year partitions remain.
    """
    fs = FileSystem(book["policies"].sparkSession, root)
    for name in BOOK_TABLES:
        if fs.exists(f"{root}/{name}.parquet"):
            raise FileExistsError(
                f"{root}/{name}.parquet would be read instead of the new table"
            )
    if not overwrite:
        require_no_book(fs, root)
    tables = {name: conform_types(book[name]) for name in BOOK_TABLES}
    _write_tables(tables, root, {name: TABLES[name].folders for name in BOOK_TABLES})


def append_batch(
    df: DataFrame, dataset_dir: str, batch_name: str, year_column: str
) -> None:
    """Append ``df`` to a dataset as one named batch; see :func:`append_batches`.

    Retrying with an empty DataFrame clears the batch.
    """
    if not re.fullmatch(r"[A-Za-z][\w.-]*", batch_name, re.ASCII):
        raise ValueError(f"{batch_name!r} is not usable as a batch name")
    batch_df = df.withColumn("batch_name", F.lit(batch_name))
    _write_batches(
        batch_df, dataset_dir, year_column, also_replace={f"batch_name={batch_name}"}
    )


def append_batches(df: DataFrame, dataset_dir: str, year_column: str) -> None:
    """Append all batches identified by the ``batch_name`` column to a dataset in one pass.

    Each batch is a ``batch_name=NAME`` partition, subpartitioned by year, and the dataset reads as
    one table. Reusing a name overwrites all years of that batch and leaves other batches unchanged,
    so retries are idempotent.
    """
    _write_batches(df, dataset_dir, year_column, also_replace=set())


def _write_batches(
    df: DataFrame, dataset_dir: str, year_column: str, also_replace: set[str]
) -> None:
    fs = FileSystem(df.sparkSession, dataset_dir)
    run_id = generate_unique_name()
    staging_dir = f"{dataset_dir}/_incoming/{run_id}"
    write_parquet(df, staging_dir, ["batch_name", year_column])
    written_partitions = set(fs.names(staging_dir))
    for partition in sorted(written_partitions | also_replace):
        _move_to_backup(fs, dataset_dir, partition, run_id)
        if partition in written_partitions:
            fs.move(f"{staging_dir}/{partition}", f"{dataset_dir}/{partition}")


def _write_tables(
    tables: Book, root: str, partition_by: dict[str, Sequence[str]]
) -> None:
    """Write new tables directly; replace existing tables only after all writes have succeeded."""
    spark = next(iter(tables.values())).sparkSession
    fs = FileSystem(spark, root)
    run_id = generate_unique_name()
    existing_tables = [name for name in tables if fs.exists(f"{root}/{name}")]

    def write_table_files(name: str) -> str:
        output_dir = (
            f"{root}/_incoming/{run_id}/{name}"
            if name in existing_tables
            else f"{root}/{name}"
        )
        write_parquet(tables[name], output_dir, partition_by[name])
        if not fs.names(output_dir):
            # An empty partitioned write produces no data files to infer the schema from.
            tables[name].limit(0).write.mode("append").parquet(output_dir)
        return output_dir

    output_dirs = run_concurrently(spark, write_table_files, tables)
    for name in existing_tables:
        _move_to_backup(fs, root, name, run_id)
        fs.move(output_dirs[name], f"{root}/{name}")


def _move_to_backup(fs: FileSystem, parent_dir: str, name: str, run_id: str) -> None:
    if fs.exists(f"{parent_dir}/{name}"):
        fs.move(f"{parent_dir}/{name}", f"{parent_dir}/_replaced/{run_id}/{name}")

"""Atomic commits across multiple Parquet tables.

Overwriting a Parquet directory is not atomic, so jobs write to new directories and then publish
one small commit file that lists the directories of every table::

    root/_loads/ledger/load=.../transaction_year=2025/part-....parquet
    root/_commits/0000000007.json

Readers use the latest commit, so they see all of a change or none of it. Output from an interrupted
job is uncommitted and never read. There is no ``root/ledger`` directory, so a plain Parquet reader
cannot accidentally read all versions as one table. A store supports one writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ladderbook.session import run_concurrently, generate_unique_name
from ladderbook.sources.filesystem import FileSystem
from ladderbook.sources.parquet import write_parquet
from ladderbook.sources.schemas import to_ddl


class RowCountMismatch(RuntimeError):
    """Raised when a table copy's row count differs from its source. The copy is not published."""


def is_store(fs: FileSystem, root: str) -> bool:
    """Return whether ``root`` contains a store's commit log or loads."""
    return fs.last_name(f"{root}/_{{commits,loads}}") is not None


@dataclass(frozen=True)
class Files:
    """A manifest of a table's directories: whole loads (one per write) or individual partitions.

    If ``layer_key`` is set, rows in later directories replace all earlier rows with the same key.
    ``origin`` is the table's initial load, used as a placeholder while ``folders`` is empty.
    """

    base: str
    folders: list[str]
    columns: dict[str, str]
    partition_by: list[str]
    layer_key: str | None = None
    origin: str = field(default="", compare=False)

    def loads(self) -> list[str]:
        """Return the distinct load paths that the directories belong to, oldest first."""
        loads = (re.match(".*/load=[^/]+", folder)[0] for folder in self.folders)
        return list(dict.fromkeys(loads)) or [self.origin]

    def only(self, column: str, values: Iterable) -> "Files":
        """Select the partitions where ``column`` is in ``values``."""
        specs = {f"{column}={value}" for value in values}
        matching = [
            f for f in self.folders if specs & set(f.removeprefix(self.base).split("/"))
        ]
        return replace(self, folders=matching)

    def without(self, column: str, values: Iterable) -> "Files":
        """Exclude the partitions where ``column`` is in ``values``."""
        return self - self.only(column, values)

    def hiding(self, column: str) -> "Files":
        """Return the same files with ``column`` dropped from the read schema."""
        return replace(
            self, columns={c: dtype for c, dtype in self.columns.items() if c != column}
        )

    def __add__(self, other: "Files") -> "Files":
        if replace(other, folders=self.folders) != self:
            raise ValueError(
                f"the rows written to {other.base} do not fit the stored table"
            )
        return replace(self, folders=self.folders + other.folders)

    def __sub__(self, other: "Files") -> "Files":
        excluded = set(other.folders)
        return replace(self, folders=[f for f in self.folders if f not in excluded])


class Store:
    """A snapshot of the tables under ``root``, as of the latest commit when the store was opened.

    ``notes`` holds commit metadata recorded by jobs, such as the last applied batch ID.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.version = 0
        self.tables: dict[str, Files] = {}
        self.notes: dict = {}
        last_commit = self._files.last_name(f"{self.root}/_commits/*.json")
        if last_commit:
            self.version = int(last_commit.removesuffix(".json"))
            self.tables, self.notes = self._read_commit(self.version)

    def read(self, name: str) -> DataFrame:
        """Read a committed table. Later commits do not affect the returned DataFrame."""
        if name not in self.tables:
            raise FileNotFoundError(f"no table {name} is published in {self.root}")
        return self.scan(self.tables[name])

    def create_views(self, prefix: str = "") -> None:
        """Register a temporary view for each table in the current commit."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(prefix + name)

    def scan(
        self, files: Files, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the rows in ``files``, whether committed or not.

        ``key_filter`` restricts each layer to the required keys before the layers are merged.
        """
        reader = self.spark.read.schema(to_ddl(files.columns)).option(
            "basePath", files.base
        )
        columns = [f"`{name}`" for name in files.columns]
        if files.layer_key is None or len(files.folders) < 2:
            return key_filter(reader.parquet(*files.folders).selectExpr(*columns))
        base_df, *change_dfs = (
            key_filter(
                reader.parquet(folder).selectExpr(*columns, f"{layer} AS _layer")
            )
            for layer, folder in enumerate(files.folders)
        )
        changes = reduce(DataFrame.union, change_dfs)
        with_latest_layer = changes.selectExpr(
            "*", f"max(_layer) OVER (PARTITION BY {files.layer_key}) AS _top"
        )
        unchanged = base_df.join(
            changes.select(files.layer_key), files.layer_key, "left_anti"
        )
        return unchanged.selectExpr(*columns).union(
            with_latest_layer.filter("_layer = _top").selectExpr(*columns)
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
    ) -> Files:
        """Write ``df`` as a new load of table ``name``, invisible to readers until committed."""
        base = f"{self.root}/_loads/{name}"
        folder = f"{base}/load={generate_unique_name()}{label}"
        write_parquet(df, folder, partition_by)
        folders = self._children(folder) if partition_by else [folder]
        return Files(base, folders, dict(df.dtypes), list(partition_by), origin=folder)

    def write_all(self, **tables: tuple[DataFrame, Sequence[str]]) -> dict[str, Files]:
        """:meth:`write` tables concurrently, each given as (DataFrame, partition columns)."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, *tables[name]), tables
        )

    def extended(self, new_files: Mapping[str, Files]) -> dict[str, Files]:
        """Return the named tables' manifests with ``new_files`` appended, ready to commit."""
        return {
            name: self.tables[name] + files if name in self.tables else files
            for name, files in new_files.items()
        }

    def commit(self, tables: Mapping[str, Files], **notes) -> None:
        """Atomically commit new versions of ``tables``, leaving other tables and notes unchanged.

        Raises ``FileExistsError`` if another writer has committed since the store was opened.
        """
        tables, notes = {**self.tables, **tables}, {**self.notes, **notes}
        record = {
            "tables": {name: asdict(files) for name, files in tables.items()},
            "notes": notes,
        }
        temp_path = f"{self.root}/_commits/_{generate_unique_name()}"
        self._files.write_text(temp_path, json.dumps(record, indent=1))
        self._files.move(temp_path, self._commit_path(self.version + 1))
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Atomically replace table ``name`` with ``df``."""
        self.commit({name: self.write(name, df, partition_by)})

    def release(self, root: str, **notes) -> "Store":
        """Publish the current snapshot to the store at ``root`` without copying data.

        The release is recorded in this store first, so its loads are never treated as obsolete.
        """
        target_store = Store(self.spark, root)
        release_roots = self.notes.get("releases", [])
        if target_store.root not in release_roots:
            self.commit({}, releases=[*release_roots, target_store.root])
        target_store.commit(self.tables, **notes)
        return target_store

    def releases(self) -> list["Store"]:
        """Return the stores that these tables have been released to."""
        return [Store(self.spark, root) for root in self.notes.get("releases", [])]

    def unused_folders(self) -> list[str]:
        """List the loads and partitions not referenced by the latest commit or any release."""
        tables = [
            files
            for store in (self, *self.releases())
            for files in store.tables.values()
        ]
        referenced = {
            folder for files in tables for folder in files.folders or files.loads()
        }
        ancestors = {
            folder[:end]
            for folder in referenced
            for end, char in enumerate(folder)
            if char == "/"
        }

        def find_unused(folder: str) -> list[str]:
            if folder in ancestors:
                return [
                    path
                    for child in self._children(folder)
                    for path in find_unused(child)
                ]
            return [] if folder in referenced else [folder]

        return [
            folder for _, load in self.written_folders() for folder in find_unused(load)
        ]

    def history(self) -> Iterator[dict[str, Files]]:
        """Iterate over the table manifests of every commit."""
        commits = self._files.names(f"{self.root}/_commits")
        return (
            self._read_commit(int(name.removesuffix(".json")))[0] for name in commits
        )

    def written_folders(self) -> list[tuple[str, str]]:
        """List the table name and directory of every load, including uncommitted ones."""
        base = f"{self.root}/_loads"
        return [
            (t, load)
            for t in self._files.names(base)
            for load in self._children(f"{base}/{t}")
        ]

    def down_to(self, files: Files, column: str) -> Files:
        """Expand the directories in ``files`` to the level of partition column ``column``."""

        def expand(folder: str) -> list[str]:
            if f"/{column}=" in folder.removeprefix(files.base):
                return [folder]
            return [path for child in self._children(folder) for path in expand(child)]

        return replace(
            files, folders=[path for folder in files.folders for path in expand(folder)]
        )

    def _read_commit(self, version: int) -> tuple[dict[str, Files], dict]:
        record = json.loads(self._files.read_text(self._commit_path(version)))
        return {
            name: Files(**files) for name, files in record["tables"].items()
        }, record["notes"]

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._files.names(folder)]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

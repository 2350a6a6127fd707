"""Stream files from an inbox directory and apply each micro-batch to a store exactly once."""

import itertools
import json
from collections.abc import Callable
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ladderbook.functions import listed
from ladderbook.operators.membership import likely_matches
from ladderbook.operators.rows import repartition_for_write
from ladderbook.operators.versions import get_latest_records
from ladderbook.sources.filesystem import FileSystem
from ladderbook.sources.schemas import TABLES
from ladderbook.sources.store import Files, Store

MAX_UPSERT_FOLDERS = 16
LOADS_PER_FOLD = 16


class CheckpointMismatch(RuntimeError):
    """A store was written by a stream with another checkpoint, whose batch numbers mean nothing."""


def read_inbox(
    spark: SparkSession, inbox: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read files arriving in ``inbox`` as a stream of raw rows with the schema of ``table``.

    Set ``bytes_per_batch`` to process a backlog in multiple micro-batches, oldest files first.
    """
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"pathGlobFilter": "*.parquet", "maxFileAge": "36500d"}
    if bytes_per_batch:
        options["maxBytesPerTrigger"] = bytes_per_batch
    return spark.readStream.schema(TABLES[table].ddl).options(**options).parquet(inbox)


def write_to_store(
    stream_df: DataFrame,
    root: str,
    apply_batch: Callable[[DataFrame, Store], dict[str, Files]],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits the tables written by ``apply_batch`` for each micro-batch.

    ``every`` is the trigger interval; if unset, the query processes all available data and stops.
    Each commit records the batch ID, so a batch replayed after a restart is not applied twice. It
    also records the query ID, so a lost checkpoint fails instead of skipping or duplicating rows.
    """
    checkpoint = f"{root}/_stream"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, root)
        metadata = FileSystem(store.spark, root).read_text(f"{checkpoint}/metadata")
        query_id = json.loads(metadata)["id"]
        if store.notes.get("query_id", query_id) != query_id:
            raise CheckpointMismatch(
                f"{root} was written with another checkpoint than {checkpoint}"
            )
        if batch_id > store.notes.get("batch_id", -1):
            store.commit(
                apply_batch(batch_df, store), batch_id=batch_id, query_id=query_id
            )
        else:
            # Force evaluation: Spark only updates streaming state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )


def advance_high_water_mark(store: Store, batch_df: DataFrame, *order: str) -> bool:
    """Update the high-water mark for the next commit, using the integer expressions in ``order``.

    Returns whether the batch contains late data: any row below the previous high-water mark.
    """
    position = f"array({listed(order)})"
    batch_min, batch_max = batch_df.selectExpr(
        f"min({position})", f"max({position})"
    ).first()
    high_water_mark = store.notes.get("position")
    if batch_min is None:
        return False
    store.notes["position"] = max(batch_max, high_water_mark or batch_max)
    return high_water_mark is not None and batch_min < high_water_mark


def append_and_compact(
    store: Store, name: str, existing: Files | None, new_files: Files
) -> Files:
    """Append ``new_files`` to the ``existing`` files of table ``name``, with tiered compaction.

    Once a compaction level has ``LOADS_PER_FOLD`` loads, they are merged into one at the next
    level. The load count and write amplification grow logarithmically with the number of batches.
    """
    table = new_files if existing is None else existing + new_files
    for level in itertools.count():
        folders = [
            f
            for f in table.folders
            if f.removeprefix(table.base).count("-folded") == level
        ]
        candidates = replace(table, folders=folders)
        if len(candidates.loads()) < LOADS_PER_FOLD:
            return table
        write_args = repartition_for_write(store.scan(candidates), table.partition_by)
        table = (
            table
            - candidates
            + store.write(name, *write_args, label="-folded" * (level + 1))
        )


def delete_by_keys(store: Store, name: str, keys: DataFrame) -> Files:
    """Return table ``name`` without rows matching ``keys``, rewriting only affected directories."""
    table, (key,) = store.tables[name], keys.columns
    key_locations = store.scan(table).selectExpr(
        key, "regexp_extract(_metadata.file_path, '.*(/load=.*)/') AS folder"
    )
    matches = (
        likely_matches(key_locations, keys, key).select("folder").distinct().collect()
    )
    affected = replace(
        table, folders=[table.base + unquote(folder) for (folder,) in matches]
    )
    if not affected.folders:
        return table
    retained = store.scan(affected).join(keys, key, "left_anti").select(*table.columns)
    return (
        table
        - affected
        + store.write(name, *repartition_for_write(retained, table.partition_by))
    )


def write_changes(store: Store, name: str, changes_df: DataFrame) -> Files:
    """Write changed rows for table ``name`` with a ``_version`` higher than any stored row's."""
    return store.write(
        name, changes_df.selectExpr("*", f"{store.version}L AS _version")
    )


def upsert_changes(store: Store, name: str, changes: Files, key: str) -> Files:
    """Return table ``name`` with the output of :func:`write_changes` upserted by ``key``.

    Upserts are merge-on-read: each batch only appends its rows, and :func:`get_current_records`
    selects the latest version per key. Existing directories are periodically compacted into one.
    """
    existing = store.tables.get(name)
    if existing is None:
        return changes
    if len(existing.folders) >= MAX_UPSERT_FOLDERS:
        existing = store.write(
            name, get_latest_records(store.scan(existing), key, by="_version")
        )
    return existing + changes


def get_current_records(versions: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key from a table maintained by :func:`upsert_changes`."""
    return get_latest_records(versions, key, by="_version").drop("_version")

"""SparkSession setup and checkpoint helpers that let intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ITEMS = 16

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike the INT96 default, this type has column statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming jobs keep one state row per claim, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the library does not require them."""
    builder = SparkSession.builder.appName("ladderbook").config(
        map=_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ladderbook-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{get_checkpoint_dir(spark)}/ladderbook/{prefix}-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`materialize` and count its rows in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.expr("count(*) AS n"))),
        observation.get["n"],
    )


def observed(
    df: DataFrame, agg_expr: str
) -> tuple[DataFrame, Callable[[], int | None]]:
    """Return ``df`` with ``agg_expr`` as an observed metric, and a getter to call after an action.

    The getter returns None if the action did not need to read ``df``. Retried tasks may be counted
    twice, so use the metric only to size later steps, not in results.
    """
    observation = Observation()

    def get_metric() -> int | None:
        # The public API fails on an observation that Spark has optimized away.
        return observation.get["value"] if observation._jo.getRow().size() else None

    return df.observe(observation, F.expr(f"{agg_expr} AS value")), get_metric


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` concurrently on a few independent items to improve cluster utilization.

    Waits for all calls to finish, then raises the first failure in item order, if any.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ITEMS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}

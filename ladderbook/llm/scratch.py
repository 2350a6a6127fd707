"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import math

from pyspark.sql import DataFrame, Observation, SparkSession

from ladderbook.functions import exprs
from ladderbook.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_NARROW_ROWS_PER_TASK = 200_000


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for the tables of one operator call.

    Inside a ``with`` block, a job's shuffle files are freed as soon as its table is written, and
    the folder is removed at the end, so the result has to be pinned before that. Without a block
    the tables stay, for a result that reads them lazily.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        self._freed_before = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._freed_before)
        scratch_dir = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        scratch_dir.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back.

        Spark splits the skewed partitions of a join only if it shuffles both sides itself, so an
        aggregate that is joined back to its input must be stored first.
        """
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        df.write.options(**_FAST_COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def store_and_measure(self, df: DataFrame, *aggregates: str) -> tuple:
        """Return the :meth:`store` result, then the SQL ``aggregates`` observed in the same pass."""
        observation = Observation()
        aliased_exprs = (
            f"{aggregate} AS figure_{i}" for i, aggregate in enumerate(aggregates)
        )
        stored_df = self.store(df.observe(observation, *exprs(*aliased_exprs)))
        return stored_df, *observation.get.values()


def limit_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce ``df`` to suit ``row_count`` narrow rows, avoiding idle-task overhead in loops."""
    return df.coalesce(max(1, math.ceil(row_count / _NARROW_ROWS_PER_TASK)))

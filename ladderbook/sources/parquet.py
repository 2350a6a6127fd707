"""Partitioned Parquet writes with memory usage independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_PER_TASK = 32
_ROW_GROUP_BYTES = 16 << 20


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new directory at ``path``, using concurrent writers for its partitions.

    By default, each task first sorts its rows by partition, using about 30x their on-disk size.
    Unless already configured, concurrent writers are enabled on the session: one per partition,
    each buffering a small row group. A task that exceeds the writer limit sorts its remaining rows.
    """
    writer = df.write.partitionBy(*partition_by)
    if partition_by:
        conf = df.sparkSession.conf
        if conf.get(_MAX_WRITERS_CONF, None) is None:
            conf.set(_MAX_WRITERS_CONF, _MAX_WRITERS_PER_TASK)
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path)

"""Joins and running totals that handle data skew.

A fleet policy or a mass claim may account for a third of a table. Sums are safe because Spark
partially aggregates before the shuffle, but a row-level join or window would send all those rows
to one task. These operators detect hot keys by sampling and split only those keys across tasks.
Which keys are detected affects performance, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs, listed, one_of
from ladderbook.session import materialize, get_shuffle_partitions

HOT_KEY_ROWS_CONF = "spark.ladderbook.hotKeyRows"
"""Session config key for the row count threshold at which a key is split across tasks."""

_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEYS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Key ``columns`` and a SQL ``condition`` matching their hot values (None if there are none).

    The condition never evaluates to null and matches the same keys in any table with these columns.
    """

    columns: tuple[str, ...]
    condition: str | None


def find_hot_keys(
    df: DataFrame, *columns: str, row_count: int | None = None
) -> HotKeys:
    """Sample ``df`` to find keys with too many rows for a single task.

    At most four keys per shuffle partition are needed: any other key has less than a quarter of
    an average task's rows. Keys are hashed so that null and composite keys need no special
    handling. Sampling is skipped if ``row_count`` is given and is below the hot key threshold.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    if row_count is not None and row_count < threshold:
        return HotKeys(columns, None)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    dtypes = dict(df.dtypes)
    key_hash = (
        f"xxhash64({listed(f'try_cast({name} AS {dtypes[name]})' for name in columns)})"
    )
    hot_key_counts = (
        df.sample(fraction, seed=0)
        .groupBy(F.expr(key_hash))
        .count()
        .filter(f"count >= {round(threshold * fraction)}")
        .orderBy("count", ascending=False)
        .limit(_HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df))
    )
    hashes = [value for value, _ in hot_key_counts.collect()]
    return HotKeys(columns, one_of(key_hash, hashes) if hashes else None)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: HotKeys,
    how: str = "left",
    unique: bool = True,
) -> DataFrame:
    """Join ``left`` to ``right`` on ``hot_keys.columns`` without sending a hot key to one task.

    Hot rows in ``left`` are not shuffled; their matches in ``right``, one row per hot key, are
    broadcast. If the keys of ``right`` are not ``unique``, the matches are unbounded, so a salted
    join is used: hot rows are salted by content hash and their matches are replicated per salt.
    """
    keys = list(hot_keys.columns)
    if hot_keys.condition is None:
        return left.join(right, keys, how)
    hot_left = left.filter(hot_keys.condition)
    hot_right = right.filter(hot_keys.condition)
    if unique:
        hot_joined = hot_left.join(F.broadcast(hot_right), keys, how)
    else:
        num_salts = get_shuffle_partitions(left)
        salted_right = hot_right.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS _lane"
        )
        salted_left = hot_left.selectExpr("*", f"pmod(hash(*), {num_salts}) AS _lane")
        hot_joined = salted_left.join(salted_right, [*keys, "_lane"], how).drop("_lane")
    is_cold = f"NOT {hot_keys.condition}"
    cold_joined = left.filter(is_cold).join(right.filter(is_cold), keys, how)
    return cold_joined.union(hot_joined)


def with_running_total(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Add an inclusive running total of ``amount``, partitioned by ``hot_keys.columns``.

    ``amount`` must not be null. Rows that tie in ``order`` are accumulated one at a time.
    """
    keys = list(hot_keys.columns)
    running_total_expr = f"{_running_sum_expr(amount, keys, order)} AS {name}"
    if hot_keys.condition is None:
        return df.selectExpr("*", running_total_expr)
    cold_totals = df.filter(f"NOT {hot_keys.condition}").selectExpr(
        "*", running_total_expr
    )
    # Exact duplicates need a tie-breaker to be split across range partitions. Use the partition ID
    # after a round-robin repartition, which Spark keeps deterministic across retries.
    hot_df = (
        df.filter(hot_keys.condition)
        .repartition(get_shuffle_partitions(df))
        .selectExpr("*", "spark_partition_id() AS _tie")
    )
    return cold_totals.union(
        _range_partitioned_running_total(
            hot_df, keys, [*order, "_tie"], amount, name
        ).drop("_tie")
    )


def assign_surrogate_keys(
    df: DataFrame, order: Sequence[str], name: str, id_offset: int = 0, width: str = "1"
) -> DataFrame:
    """Assign consecutive IDs starting at ``id_offset + 1``. ``order`` must have no ties.

    A row that will be exploded later reserves ``width`` IDs and is assigned the first of them,
    which avoids sorting the exploded rows.
    """
    numbered = _range_partitioned_running_total(
        df.selectExpr("*", "0 AS _table"), ["_table"], order, width, "_last"
    )
    return numbered.selectExpr(
        *df.columns, f"_last - ({width}) + {id_offset + 1}L AS {name}"
    )


def _range_partitioned_running_total(
    df: DataFrame, keys: list[str], order: Sequence[str], amount: str, name: str
) -> DataFrame:
    """Compute running totals within range partitions, offset by the totals of earlier partitions.

    The partitions are materialized because Spark resamples range bounds on every evaluation. Their
    count is explicit, or AQE would coalesce partitions of duplicates, which compress very well.
    """
    num_partitions = get_shuffle_partitions(df)
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *exprs(*keys, *order)).selectExpr(
            "*", f"struct({listed(keys)}) AS _key", "spark_partition_id() AS _slice"
        )
    )
    group_cols = ["_key", "_slice"]
    # Range partitioning limits this to one row per shuffle partition plus one per hot key.
    offsets = (
        partitioned.groupBy(*group_cols)
        .agg(F.expr(f"sum({amount}) AS _own"))
        .selectExpr(
            *group_cols,
            f"{_running_sum_expr('_own', ['_key'], ['_slice'])} - _own AS _carried",
        )
    )
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .join(F.broadcast(offsets), group_cols)
        .selectExpr(
            *df.columns,
            f"_carried + {_running_sum_expr(amount, group_cols, order)} AS {name}",
        )
    )


def _running_sum_expr(amount: str, keys: Sequence[str], order: Sequence[str]) -> str:
    window = (
        f"PARTITION BY {listed(keys)} ORDER BY {listed(order)} ROWS UNBOUNDED PRECEDING"
    )
    return f"sum({amount}) OVER ({window})"

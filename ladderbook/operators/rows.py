"""DataFrame reshaping and repartitioning helpers shared across operators."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ladderbook.functions import exprs, listed, literal
from ladderbook.session import get_shuffle_partitions

_REPEAT_CHUNK = 10_000
_GROUPS_PER_TASK = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of ``rows``."""
    return rows.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in labels.items()), "*"
    )


def repartition_for_write(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Rebalance ``rows`` by the partition ``columns`` to avoid small files, and return both.

    After a shuffle by ID, every task would otherwise write a file to every partition directory.
    """
    return rows.hint("rebalance", *columns), columns


def dealt_by(rows: DataFrame, key: str, groups: int) -> DataFrame:
    """Repartition ``rows`` by ``key`` if needed to limit the aggregation groups per task.

    ``groups`` is an upper bound on the number of distinct keys. Spark partially aggregates before
    the shuffle, so a task holds every group in its input split. If that could be too many, the rows
    are first shuffled into enough partitions for the groups to fit.
    """
    min_partitions = math.ceil(groups / _GROUPS_PER_TASK)
    if min_partitions <= 1:
        return rows
    return rows.repartition(
        max(min_partitions, get_shuffle_partitions(rows)), *exprs(key)
    )


def repeat_rows(rows: DataFrame, count: str) -> DataFrame:
    """Replicate each row by the value of its ``count`` column, reversing a ``groupBy().count()``.

    Copies are generated in chunks so that a row with a large count is exploded across many tasks.
    The partition count is explicit, or AQE would coalesce the chunks while they are single rows.
    """
    columns = [name for name in rows.columns if name != count]
    return (
        rows.filter(f"{count} > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, {count} - 1, {_REPEAT_CHUNK}L)) AS _done"
        )
        .repartition(get_shuffle_partitions(rows), *columns, "_done")
        .selectExpr(
            "*",
            f"explode(sequence(1L, least({count} - _done, {_REPEAT_CHUNK}))) AS _copy",
        )
        .selectExpr(*columns)
    )


def fill_periods(
    totals: DataFrame,
    keys: Sequence[str],
    period_col: str,
    last_period: str,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Zero-fill missing periods from each key's first period through ``last_period``.

    ``totals`` must have at most one row per key and integer period, and none after ``last_period``.
    """
    next_period = (
        f"lead({period_col}) OVER (PARTITION BY {listed(keys)} ORDER BY {period_col})"
    )
    return (
        totals.selectExpr(
            "*", f"coalesce({next_period} - 1, {last_period}) AS _through"
        )
        .selectExpr(
            *keys,
            *amount_cols,
            f"posexplode(sequence({period_col}, _through)) AS (_gap, {period_col})",
        )
        .selectExpr(
            *keys,
            period_col,
            *(f"IF(_gap = 0, {name}, 0) AS {name}" for name in amount_cols),
        )
    )

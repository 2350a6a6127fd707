"""Deduplication and snapshot comparison for tables with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs, listed
from ladderbook.operators.membership import likely_matches


def get_latest_records(df: DataFrame, *keys: str, by: str = "created_at") -> DataFrame:
    """Return the latest record for each key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, keys, "max_by", by)


def find_existing_keys(
    delivery_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct keys of ``stored_df`` that may also occur in ``delivery_df``.

    The result includes every match and may include false positives. The stored table is usually
    far larger than the delivery. Its key column is scanned, but only about as many keys as the
    delivery contains are shuffled.
    """
    return likely_matches(stored_df.select(key), delivery_df, key).distinct()


def get_earliest_records(df: DataFrame, key: str, by: str = "created_at") -> DataFrame:
    """Return the earliest record for each key."""
    return _deduplicate_by_key(df, [key], "min_by", by)


def snapshot_diff(
    earlier_df: DataFrame, later_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Classify each key of two snapshots as new, missing, changed or unchanged in ``columns``.

    Valuations are append-only, so missing and changed keys are flagged as violations.
    """

    def get_latest_structs(df: DataFrame, alias: str) -> DataFrame:
        latest_expr = f"max_by(struct({listed(columns)}), created_at) AS {alias}"
        return df.groupBy(key).agg(F.expr(latest_expr))

    diff_exprs = listed(f"IF(earlier.{c} <=> later.{c}, NULL, '{c}')" for c in columns)
    return (
        get_latest_structs(earlier_df, "earlier")
        .join(get_latest_structs(later_df, "later"), key, "full")
        .selectExpr(
            key,
            """CASE WHEN earlier IS NULL THEN 'new'
                    WHEN later IS NULL THEN 'missing'
                    WHEN earlier <=> later THEN 'unchanged'
                    ELSE 'changed' END AS change_type""",
            f"concat_ws(',', {diff_exprs}) AS differing",
        )
        .selectExpr(
            key,
            "change_type",
            "IF(change_type = 'changed', differing, NULL) AS changed_columns",
            "change_type IN ('changed', 'missing') AS is_violation",
        )
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, by: str
) -> DataFrame:
    """Deduplicate with one aggregate per column, so that Spark can prune unused columns."""
    agg_exprs = [
        f"{agg_func}({name}, {by}) AS {name}" for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*exprs(*agg_exprs))

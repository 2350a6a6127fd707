"""Backfill a streaming job from a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def replay(
    raw_df: DataFrame,
    order_expr: str,
    inbox: str,
    start: Callable[[], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write ``raw_df`` to ``inbox`` in batches of roughly equal size, ordered by ``order_expr``.

    ``order_expr`` is an integer SQL expression. ``start`` starts the job, which processes each
    batch before the next is written, so ordering does not depend on file modification times.
    """
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    (quantiles,) = raw_df.selectExpr(
        f"percentile_approx({order_expr}, array({fractions}), 100)"
    ).first()
    boundaries = sorted(set((quantiles or [])[:-1]))
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        batch_df = raw_df if lower is None else raw_df.filter(f"{order_expr} > {lower}")
        batch_df = (
            batch_df if upper is None else batch_df.filter(f"{order_expr} <= {upper}")
        )
        batch_df.write.mode("append").parquet(inbox)
        start().awaitTermination()

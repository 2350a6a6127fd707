"""Scalar SQL expression helpers for money and dates.

Each helper takes SQL expressions and returns one, so it works the same way in ``selectExpr``,
``where``, ``F.expr`` and ``spark.sql``, and always runs as generated JVM code.
"""

from ladderbook.functions.dates import anniversary, month_index, month_start, to_utc
from ladderbook.functions.money import (
    MONEY,
    cents,
    dollars,
    pro_rata,
    ratio,
    round_money,
    total,
)
from ladderbook.functions.text import exprs, listed, literal, literal_rows, one_of

__all__ = [
    "MONEY",
    "anniversary",
    "cents",
    "dollars",
    "exprs",
    "listed",
    "literal",
    "literal_rows",
    "month_index",
    "month_start",
    "one_of",
    "pro_rata",
    "ratio",
    "round_money",
    "to_utc",
    "total",
]

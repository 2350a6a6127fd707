"""Helpers for building SQL expressions from Python values and column lists."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for methods like ``agg`` that have no ``selectExpr`` variant."""
    return [F.expr(expression) for expression in expressions]


def listed(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def literal(value: str | int | float | date | None) -> str:
    """Format a Python value as a SQL literal; floats become doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE'{value:%Y-%m-%d}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def literal_rows(rows: Iterable[tuple], schema: str) -> str:
    """Build an ``inline`` generator for a few literal ``rows`` with the given ``schema`` string."""
    structs = listed(f"struct({listed(map(literal, row))})" for row in rows)
    return f"inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"


def one_of(expression: str, values: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    in_list = listed(literal(value) for value in values)
    return f"({expression} IN ({in_list}))" if in_list else "false"

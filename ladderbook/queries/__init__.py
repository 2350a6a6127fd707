"""Predefined queries. Each takes a SparkSession and the directory of the input tables.

Queries apply the operators and jobs to the tables with the parameters of the current valuation.
Queries that write data do so in a new directory under ``spark.checkpoint.dir``.

A query that can be expressed in SQL has a DuckDB reference implementation in an adjacent ``.sql``
file of the same name. It is written independently of the Spark code, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

VALUATION_DATE = date(2025, 12, 31)
"""The as-of date for valuing the book, which is also the coverage horizon of its policies."""

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = member
    return queries


def load_reference_sql(name: str) -> str | None:
    """Load the SQL for query ``name``, if any, inlining ``other.sql`` for each ``$other``."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        return None
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z]\w*)", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )

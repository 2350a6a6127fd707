"""Staging layer: rename and cast raw columns for downstream operators."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.functions import cents, dollars, to_utc
from ladderbook.operators.rows import with_labels, union_all
from ladderbook.sources.scans import scan_table
from ladderbook.sources.schemas import Book

# Every amount is staged twice: as decimal dollars for display, and as integer cents, which are
# several times faster to aggregate. Spark prunes whichever column a query does not use.
_CENTS_COLUMNS = {
    "annual_premium": "premium_cents",
    "earned_premium": "earned_cents",
    "paid_amount": "paid_cents",
    "case_reserve_change": "reserve_cents",
    "incurred_change": "incurred_cents",
    "ultimate_loss": "ultimate_cents",
}

_CONTROL_TOTAL_COLUMNS = {
    "policies": "premium_cents",
    "premiums": "earned_cents",
    "claim_transactions": "incurred_cents",
    "claims_truth": "ultimate_cents",
}


def stage_table(raw_df: DataFrame) -> DataFrame:
    """Convert money to exact types, small integers to INT and ``created_at`` to UTC.

    All rows and string values are preserved. ``status`` is renamed to ``claim_status`` and
    ``_source_file`` is dropped. Ledger tables also get ``incurred_change``: payment plus reserve
    change, each rounded first, or null if either is null.
    """
    cents_exprs = {
        name: cents(name) for name in raw_df.columns if name in _CENTS_COLUMNS
    }
    if {"paid_amount", "case_reserve_change"} <= cents_exprs.keys():
        cents_exprs["incurred_change"] = (
            f"{cents_exprs['paid_amount']} + {cents_exprs['case_reserve_change']}"
        )

    column_exprs = {}
    for name, dtype in raw_df.dtypes:
        if dtype in ("tinyint", "smallint"):
            column_exprs[name] = f"CAST(`{name}` AS INT)"
        elif (name, dtype) == ("created_at", "timestamp"):
            column_exprs[name] = to_utc(name)
        elif name == "status":
            column_exprs["claim_status"] = name
        elif name != "_source_file":
            column_exprs[name] = f"`{name}`"
    column_exprs |= {name: dollars(expr) for name, expr in cents_exprs.items()}
    column_exprs |= {_CENTS_COLUMNS[name]: expr for name, expr in cents_exprs.items()}
    return raw_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in column_exprs.items())
    )


def drop_cents_columns(staged_df: DataFrame) -> DataFrame:
    """Drop the integer cents columns from a staged table, keeping the dollar amounts."""
    return staged_df.drop(*_CENTS_COLUMNS.values())


def read_staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read and stage table ``name`` from ``root``."""
    return stage_table(scan_table(spark, root, name))


def read_staged_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read and stage the named tables from ``root``."""
    return [read_staged(spark, root, name) for name in names]


def stage_book(raw_book: Book) -> Book:
    """Stage every table in a book."""
    return {name: stage_table(df) for name, df in raw_book.items()}


def create_views(book: Book, prefix: str = "staged_") -> None:
    """Register each staged table as a temp view, e.g. ``staged_policies`` or ``staged_claims``."""
    for name, df in book.items():
        drop_cents_columns(df).createOrReplaceTempView(prefix + name)


def control_totals(book: Book) -> DataFrame:
    """Return each table's row count, money total and ``created_at`` range to reconcile a load."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        total_cents = (
            f"sum({_CONTROL_TOTAL_COLUMNS[name]})"
            if name in _CONTROL_TOTAL_COLUMNS
            else "NULL"
        )
        totals = df.selectExpr(
            "count(*) AS row_count",
            f"{dollars(total_cents)} AS money_total",
            "min(created_at) AS first_created_at",
            "max(created_at) AS last_created_at",
        )
        return with_labels(totals, table_name=name)

    return union_all(summarize_table(name, df) for name, df in book.items())

"""Validate and cast the ledger feed's string values. Invalid values become null and never raise."""

from pyspark.sql import DataFrame

from ladderbook.domain import LINE, LINES_OF_BUSINESS, TRANSACTION_TYPES
from ladderbook.functions import MONEY, listed, one_of, to_utc
from ladderbook.operators.versions import find_existing_keys, get_earliest_records

EVENT_COLUMNS = (
    "transaction_id",
    "feed_id",
    "claim_id",
    "transaction_date",
    "transaction_year",
    "transaction_type",
    "paid_amount",
    "case_reserve_change",
    "accident_year",
    LINE,
    "created_at",
)
"""The columns of a stored ledger event."""

# Accepted input formats. Years start at 1900.
_YEAR_FORMAT = "(19|[2-9][0-9])[0-9]{2}"
_DATE_FORMAT = _YEAR_FORMAT + "-[0-9]{2}-[0-9]{2}"
_AMOUNT_FORMAT = "-?[0-9]{1,12}([.][0-9]{1,2})?"
_TYPE_FORMAT = "(?i)" + "|".join(TRANSACTION_TYPES)


def convert_feed(feed: DataFrame) -> DataFrame:
    """Return each raw feed row with typed values, the ``original`` row and a ``reject_reason``.

    The reason is the name of the first missing or invalid column, or null for an accepted row.
    """
    conversions = _conversion_exprs()
    typed_fields = listed(f"{expr} AS {name}" for name, expr in conversions.items())
    null_cases = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in conversions)
    # The generator blocks predicate pushdown, so filtering on the reason does not repeat the casts.
    return feed.selectExpr(
        "feed_id",
        f"inline_outer(array(struct({typed_fields})))",
        "struct(*) AS original",
    ).selectExpr("*", f"CASE {null_cases} END AS reject_reason")


def accepted_events(feed: DataFrame) -> DataFrame:
    """Convert the accepted rows of a raw feed to ledger events, including their batch date."""
    derived = {
        "transaction_year": "year(transaction_date)",
        "created_at": to_utc("original.created_at"),
    }
    return (
        convert_feed(feed)
        .filter("reject_reason IS NULL")
        .selectExpr(
            *(f"{derived.get(name, name)} AS {name}" for name in EVENT_COLUMNS),
            "original.batch_date",
        )
    )


def new_events(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the :func:`accepted_events` not in ``ledger``, deduplicated to the first delivery."""
    key = "transaction_id"
    earliest = get_earliest_records(
        accepted_events(feed), key, by="struct(batch_date, feed_id)"
    )
    return earliest.join(find_existing_keys(feed, ledger, key), key, "left_anti")


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the rejected rows of a raw feed with their original values and reject reason."""
    return (
        convert_feed(feed)
        .filter("reject_reason IS NOT NULL")
        .selectExpr("original.*", "reject_reason")
    )


def _conversion_exprs() -> dict[str, str]:
    """Map each ledger column to a SQL expression yielding its typed value, or null if invalid."""
    year = _cast_if_matches("accident_year", _YEAR_FORMAT, "INT")
    return {
        "transaction_id": "transaction_id",
        "claim_id": "claim_id",
        "transaction_date": _cast_if_matches("transaction_date", _DATE_FORMAT, "DATE"),
        # Validate before upper-casing, which would turn some non-ASCII letters into ASCII ones.
        "transaction_type": f"upper({_cast_if_matches('transaction_type', _TYPE_FORMAT, 'STRING')})",
        "paid_amount": _cast_if_matches("paid_amount", _AMOUNT_FORMAT, MONEY),
        "case_reserve_change": _cast_if_matches(
            "case_reserve_change", _AMOUNT_FORMAT, MONEY
        ),
        "accident_year": f"IF({year} <= year(batch_date), {year}, NULL)",
        LINE: f"IF({one_of(f'trim({LINE})', LINES_OF_BUSINESS)}, trim({LINE}), NULL)",
    }


def _cast_if_matches(column: str, pattern: str, dtype: str) -> str:
    """Build SQL that casts the trimmed value to ``dtype`` if it fully matches ``pattern``.

    Any other value, including one with a trailing newline, becomes null.
    """
    trimmed = f"trim({column})"
    return (
        rf"IF({trimmed} RLIKE r'\A({pattern})\z', try_cast({trimmed} AS {dtype}), NULL)"
    )

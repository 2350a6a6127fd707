"""Date and time SQL helpers, all independent of the session time zone."""


def to_utc(instant: str) -> str:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC.

    Computed as an offset from the epoch, because converting through the session time zone is
    ambiguous during the repeated hour at the end of daylight saving time.
    """
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def anniversary(start_date: str, years: str) -> str:
    """Add ``years`` to ``start_date``; February 29 becomes the 28th only in non-leap years."""
    return f"add_months({start_date}, 12 * ({years}))"


def month_index(date_expr: str) -> str:
    """Convert a date to a month index, where consecutive months differ by one."""
    return f"(12 * year({date_expr}) + month({date_expr}) - 1)"


def month_start(index: str) -> str:
    """Return the first day of the month for an ``index`` from :func:`month_index`."""
    return (
        f"make_date(CAST(({index}) DIV 12 AS INT), CAST(({index}) % 12 AS INT) + 1, 1)"
    )

"""Exact money arithmetic: sums use integer cents, results are decimals, only ratios are doubles."""

from ladderbook.domain import DAYS_PER_YEAR

MONEY = "DECIMAL(18,2)"


def cents(amount: str) -> str:
    """Convert double or decimal dollars to integer cents, rounding half away from zero.

    Uses plain arithmetic, because ``round`` and a decimal cast both format each double as a string.
    """
    return f"CAST(({amount}) * 100 + IF(({amount}) < 0, -0.5, 0.5) AS BIGINT)"


def dollars(amount_cents: str) -> str:
    """Convert integer cents to decimal dollars."""
    return f"CAST(CAST({amount_cents} AS DECIMAL(18,0)) * 0.01 AS {MONEY})"


def round_money(estimate: str) -> str:
    """Round a double dollar estimate to the nearest cent; fails if it overflows ``MONEY``."""
    overflow_error = f"raise_error(concat('the estimate ', {estimate}, ' is too large for an amount'))"
    return f"CAST(IF(abs({estimate}) >= 1E16, {overflow_error}, {estimate}) AS {MONEY})"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` with an optional filter, ignoring nulls and defaulting to 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null if the denominator is zero.

    Uses doubles because decimal division keeps only six decimal places, and multiplying
    development factors would compound the precision loss.
    """
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def pro_rata(annual_cents: str, days: str) -> str:
    """Prorate an annual amount over ``days`` to the nearest cent, using integer arithmetic."""
    numerator = f"(({annual_cents}) * ({days}))"
    rounding_offset = DAYS_PER_YEAR // 2
    return f"(({numerator} + IF({numerator} < 0, -{rounding_offset}, {rounding_offset})) DIV {DAYS_PER_YEAR})"

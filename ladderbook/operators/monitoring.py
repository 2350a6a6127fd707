"""Source monitoring metrics: data freshness, payment size quantiles and active claim counts."""

import math

from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import dollars, exprs, month_index, month_start
from ladderbook.operators.rows import with_labels, union_all
from ladderbook.session import get_shuffle_partitions

# SQL expression for a row's earliest possible delivery date, per monitored table.
BUSINESS_DATES = {
    "premiums": "last_day(earned_period)",
    "claims": "coalesce(closed_date, report_date)",
    "claim_transactions": "transaction_date",
}


def source_freshness(
    tables: dict[str, DataFrame], late_after_days: int = 30
) -> DataFrame:
    """Return row counts, late rows, maximum lag and last arrival per table and UTC arrival month."""
    arrivals = union_all(
        with_labels(
            df.selectExpr(
                "created_at",
                f"datediff(date(created_at), {BUSINESS_DATES[name]}) AS lag_days",
            ),
            table_name=name,
        )
        for name, df in tables.items()
    )
    return arrivals.groupBy(
        *exprs("table_name", "trunc(date(created_at), 'month') AS arrival_month")
    ).agg(
        *exprs(
            "count(*) AS row_count",
            f"count_if(lag_days > {late_after_days}) AS late_rows",
            "max(lag_days) AS max_lag_days",
            "max(created_at) AS last_created_at",
        )
    )


def approx_payment_quantiles(ledger: DataFrame, sketch_size: int = 16_384) -> DataFrame:
    """Estimate p50, p90 and p99 payment size by line and year using mergeable KLL sketches.

    Each quantile is an actual payment amount. Results are exact for up to ``sketch_size``
    payments; beyond that, the rank error is about 0.02% of the payment count.
    """
    merged_sketch = f"kll_merge_agg_bigint(payments, {sketch_size})"
    return (
        _with_salt(ledger.filter("paid_cents > 0"))
        .groupBy(LINE, "transaction_year", "lane")
        .agg(
            *exprs(
                "count(*) AS payment_count",
                f"kll_sketch_agg_bigint(paid_cents, {sketch_size}) AS payments",
                "max(paid_cents) AS largest",
            )
        )
        .groupBy(LINE, "transaction_year")
        .agg(
            *exprs(
                "sum(payment_count) AS payment_count",
                f"kll_sketch_get_quantile_bigint({merged_sketch}, array(0.5D, 0.9D, 0.99D)) AS quantiles",
                "max(largest) AS largest",
            )
        )
        .selectExpr(
            LINE,
            "transaction_year",
            "payment_count",
            f"{dollars('quantiles[0]')} AS p50",
            f"{dollars('quantiles[1]')} AS p90",
            f"{dollars('quantiles[2]')} AS p99",
            f"{dollars('largest')} AS max_paid",
        )
    )


def approx_active_claims(ledger: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct active claims per line for each month and its trailing twelve months.

    A single ledger scan builds monthly theta sketches, which are merged for the trailing count.
    A sketch keeps the ``2 ** sketch_bits`` smallest ID hashes, so it is exact below that many
    claims and has about 1% error above. Row order and duplicates do not affect the estimate.
    """
    trailing_12m_window = (
        f"OVER (PARTITION BY {LINE} ORDER BY month RANGE 11 PRECEDING)"
    )
    return (
        _with_salt(ledger.filter("claim_id IS NOT NULL"))
        .groupBy(*exprs(LINE, f"{month_index('transaction_date')} AS month", "lane"))
        .agg(
            *exprs(
                "count(*) AS transaction_count",
                f"theta_sketch_agg(claim_id, {sketch_bits}) AS claims",
            )
        )
        .groupBy(LINE, "month")
        .agg(
            *exprs(
                "sum(transaction_count) AS transaction_count",
                f"theta_union_agg(claims, {sketch_bits}) AS claims",
            )
        )
        .selectExpr(
            LINE,
            f"{month_start('month')} AS month_start",
            "transaction_count",
            "theta_sketch_estimate(claims) AS active_claims",
            f"""theta_sketch_estimate(theta_union_agg(claims, {sketch_bits}) {trailing_12m_window})
                AS active_claims_12m""",
        )
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, so no single task merges all of a group's partial sketches."""
    num_salts = math.isqrt(get_shuffle_partitions(df))
    return df.selectExpr("*", f"spark_partition_id() % {num_salts} AS lane")

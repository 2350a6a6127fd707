"""Loss development factors: age-to-age, tail and cumulative to ultimate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderbook.domain import BY_LINE
from ladderbook.functions import exprs, listed, literal, ratio, total

_PAIRED_FROM_AMOUNT = "sum(from_amount) FILTER (WHERE to_amount IS NOT NULL)"
_LINK_RATIOS = (
    f"{ratio('sum(to_amount)', _PAIRED_FROM_AMOUNT)} AS ata_factor",
    f"avg({ratio('to_amount', 'from_amount')}) AS simple_average_factor",
    "count(to_amount) AS n_accident_years",
)


def development_pairs(
    triangle: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Pair each accident year's cumulative amounts at consecutive development ages.

    Rows with a null segment are dropped.
    """
    return _with_next_amount(triangle, segments).dropna(subset=[*segments, "to_amount"])


def link_ratios(pairs: DataFrame, segments: Sequence[str] = BY_LINE) -> DataFrame:
    """Compute volume-weighted and simple-average age-to-age factors."""
    group_columns = exprs(*segments, "measure", "from_age", "from_age + 1 AS to_age")
    return pairs.groupBy(*group_columns).agg(*exprs(*_LINK_RATIOS))


def development_factors(
    triangle: DataFrame, incurred_tail: float = 1.0, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Compute link ratios, tail factors and the cumulative factor to ultimate for each age.

    The tail applies at the last age, beyond which no development has been observed. The incurred
    tail is assumed to be ``incurred_tail``. Paid losses have yet to converge to incurred losses,
    so the paid tail is the incurred-to-paid ratio at that age.

    The cumulative product skips null factors. Zero and negative factors are included so that the
    data quality checks can detect them.
    """
    by_age = (
        _with_next_amount(triangle, segments)
        .groupBy(*segments, "measure", "from_age")
        .agg(
            *exprs(
                *_LINK_RATIOS,
                "count(to_amount) = 0 AS is_tail",
                "sum(from_amount) AS amount",
            )
        )
    )
    age_window = f"OVER (PARTITION BY {listed([*segments, 'from_age'])})"
    paid_tail = ratio(
        f"max(IF(measure = 'incurred', amount, NULL)) {age_window}", "amount"
    )
    tail = f"IF(measure = 'paid', {paid_tail}, {literal(float(incurred_tail))})"
    has_segment = " AND ".join(f"{name} IS NOT NULL" for name in segments) or "true"
    cdf_window = Window.partitionBy(*segments, "measure").orderBy(F.desc("from_age"))
    return (
        by_age.filter(f"is_tail OR ({has_segment})")
        .selectExpr(
            *segments,
            "measure",
            "from_age",
            "IF(is_tail, NULL, from_age + 1) AS to_age",
            "is_tail",
            f"IF(is_tail, {tail}, ata_factor) AS ata_factor",
            "simple_average_factor",
            "n_accident_years",
        )
        .withColumn("cdf_to_ultimate", F.product("ata_factor").over(cdf_window))
    )


def tail_factors(factors: DataFrame, segments: Sequence[str] = BY_LINE) -> DataFrame:
    """Select the :func:`development_factors` for development beyond the last observed age."""
    return factors.filter("is_tail").selectExpr(
        *segments, "from_age", "measure", "ata_factor"
    )


def project_without_tail(
    cells: DataFrame, keys: Sequence[str], valuation_year: int
) -> DataFrame:
    """Apply the chain ladder to an additive ``amount``, treating the oldest year as fully developed.

    ``cells`` has ``keys``, ``accident_year``, ``development_age`` and the incremental ``amount``.
    Returns each accident year's ``age_at_valuation``, ``latest`` cumulative amount and
    ``cdf_to_ultimate``. A factor with a zero or missing denominator defaults to 1. The calculation
    is independent of the triangle marts, so it can be used to cross-check them.
    """
    last_age = f"{valuation_year} - accident_year + 1"
    on_diagonal = f"age = {last_age}"
    link_ratio = ratio("sum(amount)", total("amount", "development_age < age"))
    by_age = (
        cells.filter(f"development_age BETWEEN 1 AND {last_age}")
        .selectExpr("*", f"explode(sequence(development_age, {last_age})) AS age")
        .groupBy(*keys, "age")
        .agg(
            *exprs(
                f"coalesce({link_ratio}, 1D) AS growth_into_age",
                f"{total('amount', on_diagonal)} AS latest",
                f"bool_or({on_diagonal}) AS has_rows",
            )
        )
    )
    later_ages_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("age"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_age.withColumn(
            "growth_ahead", F.product("growth_into_age").over(later_ages_window)
        )
        .filter("has_rows")
        .selectExpr(
            *keys,
            f"{valuation_year} - age + 1 AS accident_year",
            "age AS age_at_valuation",
            "latest",
            "coalesce(growth_ahead, 1D) AS cdf_to_ultimate",
        )
    )


def _with_next_amount(triangle: DataFrame, segments: Sequence[str]) -> DataFrame:
    partition_columns = listed([*segments, "measure", "accident_year"])
    window_spec = f"PARTITION BY {partition_columns} ORDER BY development_age"
    return triangle.selectExpr(
        *segments,
        "measure",
        "accident_year",
        "development_age AS from_age",
        "cumulative_amount AS from_amount",
        f"lead(cumulative_amount) OVER ({window_spec}) AS to_amount",
    )

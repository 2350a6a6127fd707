"""Statistical checks that flag arithmetically correct but actuarially implausible mart values."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ladderbook.domain import LINE, MEASURES
from ladderbook.functions import exprs, literal, ratio
from ladderbook.operators.backtest import backtest_summary
from ladderbook.operators.factors import development_pairs
from ladderbook.operators.rows import union_all

# Scales the median absolute deviation (MAD) of a normal sample to its standard deviation.
_MAD_TO_SIGMA = 1.4826
_MIN_RATIOS_FOR_OUTLIERS = 4
_AGE_WINDOW = f"OVER (PARTITION BY {LINE}, measure, from_age)"


@dataclass(frozen=True)
class PlausibilityThresholds:
    """Thresholds and allowed ranges for the plausibility checks."""

    outlier_sigmas: float = 5.0
    outlier_min_gap: float = 0.05
    calendar_effect_sigmas: float = 2.0
    cdf_to_ultimate: tuple[float, float] = (0.9, 25.0)
    paid_over_incurred_ultimate: tuple[float, float] = (0.8, 1.25)
    ultimate_over_previous_year: tuple[float, float] = (0.5, 4.0)
    unpaid_share: tuple[float, float] = (-0.01, 1.0)
    line_error: tuple[float, float] = (-0.1, 0.1)


def mart_statistical_checks(
    marts: dict[str, DataFrame],
    thresholds: PlausibilityThresholds = PlausibilityThresholds(),
) -> DataFrame:
    """Return every computable statistic with its allowed range and a ``passed`` flag.

    * ``link_ratio_outlier``: an accident year's link ratio compared with those of the other years
    * ``calendar_year_effect``: z-score for systematically high or low diagonals, which violate the
      chain ladder assumptions
    * ``cdf_in_range``: cumulative development factor to ultimate
    * ``methods_agree``: ratio of the paid ultimate to the incurred ultimate
    * ``ultimate_growth``: ratio of an accident year's ultimate to the previous year's
    * ``unpaid_share``: unpaid amount as a share of the ultimate
    * ``line_error``: relative error of a line's total estimate against the ground truth
    """
    link_ratios = (
        development_pairs(marts["loss_triangle"])
        .filter("from_amount > 0")
        .selectExpr("*", f"{ratio('to_amount', 'from_amount')} AS link")
        .selectExpr("*", f"median(link) {_AGE_WINDOW} AS typical")
    )
    reserve = marts["chain_ladder_reserve"].withColumnRenamed("method", "measure")
    ultimates_by_method = reserve.groupBy(LINE, "accident_year").agg(
        *exprs(
            *(f"max(IF(measure = '{m}', ultimate_loss, NULL)) AS {m}" for m in MEASURES)
        )
    )
    prev_ultimate_expr = (
        f"lag(ultimate_loss) OVER (PARTITION BY {LINE}, measure ORDER BY accident_year)"
    )
    line_errors = backtest_summary(marts["reserve_backtest"]).withColumnRenamed(
        "method", "measure"
    )
    sigmas = thresholds.calendar_effect_sigmas
    range_checks = {
        "calendar_year_effect": (
            _calendar_year_effect(link_ratios),
            "z_score",
            (-sigmas, sigmas),
        ),
        "cdf_in_range": (
            marts["development_factors"],
            "cdf_to_ultimate",
            thresholds.cdf_to_ultimate,
        ),
        "methods_agree": (
            ultimates_by_method,
            ratio("paid", "incurred"),
            thresholds.paid_over_incurred_ultimate,
        ),
        "ultimate_growth": (
            reserve,
            ratio("ultimate_loss", prev_ultimate_expr),
            thresholds.ultimate_over_previous_year,
        ),
        "unpaid_share": (
            reserve,
            ratio("total_unpaid", "ultimate_loss"),
            thresholds.unpaid_share,
        ),
        "line_error": (line_errors, "error_pct", thresholds.line_error),
    }
    results = [
        _build_check_result(
            name, df, observed_expr, literal(float(lower)), literal(float(upper))
        )
        for name, (df, observed_expr, (lower, upper)) in range_checks.items()
    ]
    return (
        union_all([_link_ratio_outliers(link_ratios, thresholds), *results])
        .filter(f"observed IS NOT NULL AND {LINE} IS NOT NULL")
        .selectExpr("*", "observed BETWEEN lower_bound AND upper_bound AS passed")
    )


def _link_ratio_outliers(
    link_ratios: DataFrame, thresholds: PlausibilityThresholds
) -> DataFrame:
    """Compute link ratio bounds from the median and MAD, so an outlier cannot widen its own range."""
    sigma_expr = f"{_MAD_TO_SIGMA} * median(abs(link - typical)) {_AGE_WINDOW}"
    tolerance_expr = f"greatest({thresholds.outlier_sigmas} * {sigma_expr}, {thresholds.outlier_min_gap} * abs(typical))"
    eligible_ratios = link_ratios.selectExpr(
        "*", f"{tolerance_expr} AS gap", f"count(*) {_AGE_WINDOW} AS years"
    ).filter(f"years >= {_MIN_RATIOS_FOR_OUTLIERS}")
    return _build_check_result(
        "link_ratio_outlier", eligible_ratios, "link", "typical - gap", "typical + gap"
    )


def _calendar_year_effect(link_ratios: DataFrame) -> DataFrame:
    """Compute the z-score of Mack's calendar year effect test for each line and measure.

    With no calendar year effect, each link ratio on a diagonal is equally likely to be above or
    below the median for its age. The z-score compares the size of the smaller group with its
    expected value under that null hypothesis.

    See Mack, "Measuring the Variability of Chain Ladder Reserve Estimates" (1994).
    """
    binomial_term_expr = """aggregate(sequence(0, CAST((n - 1) DIV 2 AS INT)), n * power(0.5D, n),
        (term, k) -> IF(k = 0, term, term * (n - k) / k))"""
    variance_expr = (
        "n * (n - 1) / 4 - middle * (n - 1) + expected - expected * expected"
    )
    return (
        link_ratios.filter("link != typical")
        .groupBy(*exprs(LINE, "measure", "accident_year + from_age AS diagonal"))
        .agg(*exprs("count(*) AS n", "count_if(link > typical) AS high"))
        .selectExpr("*", f"{binomial_term_expr} AS middle")
        .selectExpr("*", "n / 2 - middle AS expected")
        .groupBy(LINE, "measure")
        .agg(
            *exprs(
                f"""try_divide(sum(least(high, n - high) - expected), sqrt(sum({variance_expr})))
                    AS z_score"""
            )
        )
    )


def _build_check_result(
    name: str, df: DataFrame, observed_expr: str, lower_expr: str, upper_expr: str
) -> DataFrame:
    """Project ``df`` to the check result schema, with nulls for dimensions that do not apply."""
    dimension_types = {
        LINE: "STRING",
        "measure": "STRING",
        "accident_year": "INT",
        "from_age": "INT",
    }
    return df.selectExpr(
        f"{literal(name)} AS check_name",
        *(
            c if c in df.columns else f"CAST(NULL AS {dtype}) AS {c}"
            for c, dtype in dimension_types.items()
        ),
        f"{observed_expr} AS observed",
        f"{lower_expr} AS lower_bound",
        f"{upper_expr} AS upper_bound",
    )

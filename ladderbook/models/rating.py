"""Policy-level claim frequency and lapse probability models based on rating factors.

Both are generalised linear models. Policies are first aggregated into rating cells, which preserves
the likelihood and lets each iteration read a small materialized table instead of every policy.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from ladderbook.domain import DAYS_PER_YEAR, LINE, LINES_OF_BUSINESS
from ladderbook.functions import exprs, literal, one_of, ratio, total
from ladderbook.operators.portfolio import renewal_decisions
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize

CATEGORIES = (
    f"IF({one_of(LINE, LINES_OF_BUSINESS)}, {LINE}, 'other') AS line",
    "IF(length(state) = 2 AND state RLIKE '[A-Z]{2}', state, 'other') AS region",
)
"""Line and state features. Null and invalid values map to ``other`` to bound the cardinality."""

# Log premium is binned in 10% bands, and is null if the premium is not positive.
_RATING_FACTORS = (*CATEGORIES, "rint(10 * ln(premium_cents)) / 10 AS log_premium")
_RIDGE_PENALTY = 1e-4
_MIN_RATE = 1e-6


def lapse_model(policies: DataFrame, year: int) -> DataFrame:
    """Return each policy's lapse probability and actual outcome at its anniversary in ``year``.

    Fits a logistic regression on line, state, premium and tenure to all earlier renewal decisions.
    """
    decisions = renewal_decisions(policies).selectExpr(
        "policy_id",
        "anniversary",
        "lapsed",
        "year(effective_date) + anniversary AS decision_year",
        "ln(anniversary) AS log_tenure",
        *_RATING_FACTORS,
    )
    training_data = decisions.filter(f"decision_year < {year}").selectExpr(
        "*", "int(lapsed) AS events", "1 AS exposure"
    )
    renewals_due = decisions.filter(f"decision_year = {year}")
    scored = _with_rate(renewals_due, training_data, "binomial", "log_tenure")
    return scored.selectExpr(
        "policy_id",
        "anniversary",
        "lapsed",
        f"least(rate, 1 - {_MIN_RATE}) AS lapse_probability",
    )


def claim_frequency_model(
    policies: DataFrame, claims: DataFrame, year: int, half_weight_claims: float = 50.0
) -> DataFrame:
    """Return each policy's expected and actual claim counts for ``year``.

    A Poisson regression on line, state and premium predicts the class rate, which is then
    credibility-adjusted for the policy's own claim history (Buhlmann and Straub, 1970).

    A policy with very many claims, such as a fleet, neither represents its class nor is well
    predicted by it. Each policy therefore has a ``weight`` that decays smoothly from 1 and reaches
    0.5 at ``half_weight_claims``. This is its sample weight in the fit, and the remaining
    ``1 - weight`` of its prediction comes from its own observed rate.
    """
    weight = (
        f"1 / (1 + power(events / {literal(float(half_weight_claims))}, 2)) AS weight"
    )
    experience = materialize(
        _claim_experience(policies, claims, year).selectExpr("*", weight)
    )
    weighted_experience = experience.filter("exposure > 0").selectExpr(
        "* EXCEPT (events, exposure)",
        "weight * events AS events",
        "weight * exposure AS exposure",
    )
    scored = _with_rate(experience, weighted_experience, "poisson")

    # Estimate within-class overdispersion: claim count variance in excess of the Poisson variance.
    expected = "rate * exposure"
    excess_variance = ratio(
        f"sum(weight * weight * (power(events - {expected}, 2) - events))",
        f"sum(power(weight * {expected}, 2))",
    )
    (dispersion,) = scored.selectExpr(f"greatest({excess_variance}, 0D)").first()
    modifier = f"(1 + {literal(dispersion)} * events) / (1 + {literal(dispersion)} * {expected})"
    observed_rate = f"coalesce({ratio('events', 'exposure')}, 0D)"
    annual_frequency = f"(weight * rate * {modifier} + (1 - weight) * {observed_rate})"
    return scored.filter("exposure_days > 0").selectExpr(
        "policy_id",
        "exposure_days",
        "actual_claims",
        f"{annual_frequency} * exposure_days / {DAYS_PER_YEAR} AS expected_claims",
    )


def _claim_experience(policies: DataFrame, claims: DataFrame, year: int) -> DataFrame:
    """Return each policy's covered claim count and exposure, both before and during ``year``.

    ``events`` and ``exposure`` (in years) refer to the period before ``year``.
    """
    year_start = literal(date(year, 1, 1))
    year_end = literal(date(year, 12, 31))
    days_before = (
        f"datediff(least(date_add(exposure_end_date, 1), {year_start}), effective_date)"
    )
    coverage_start = f"greatest(effective_date, {year_start})"
    days_within = (
        f"datediff(least(exposure_end_date, {year_end}), {coverage_start}) + 1"
    )
    exposures = (
        get_latest_records(policies, "policy_id")
        .filter("effective_date <= exposure_end_date")
        .selectExpr(
            "policy_id",
            "effective_date",
            "exposure_end_date",
            f"greatest({days_before}, 0) / {DAYS_PER_YEAR} AS exposure",
            f"{days_within} AS exposure_days",
            *_RATING_FACTORS,
        )
    )
    daily_counts = (
        get_latest_records(claims, "claim_id")
        .groupBy("policy_id", "accident_date")
        .count()
    )
    covered = "accident_date BETWEEN effective_date AND exposure_end_date"
    return (
        exposures.join(daily_counts, "policy_id", "left")
        .groupBy(*exposures.columns)
        .agg(
            *exprs(
                f"{total('count', f'{covered} AND year(accident_date) < {year}')} AS events",
                f"{total('count', f'{covered} AND year(accident_date) = {year}')} AS actual_claims",
            )
        )
    )


def _with_rate(
    df: DataFrame, training_data: DataFrame, family: str, *covariates: str
) -> DataFrame:
    """Fit a GLM to ``training_data`` and add the predicted event ``rate`` to ``df``."""
    cells = materialize(
        training_data.groupBy("line", "region", "log_premium", *covariates).agg(
            *exprs("sum(events) AS events", "double(sum(exposure)) AS exposure")
        )
    )
    events, exposure, mean_log_premium = cells.selectExpr(
        total("events"), total("exposure"), "coalesce(avg(log_premium), 0D)"
    ).first()
    if events == 0 or (family == "binomial" and events == exposure):
        # Factor effects cannot be estimated from a constant outcome, so use the rule of succession.
        return df.selectExpr("*", f"{literal((events + 1) / (exposure + 2))} AS rate")

    centred_log_premium = (
        f"coalesce(log_premium - {literal(mean_log_premium)}, 0D) AS size"
    )
    terms = " + ".join(["line", "region", "size", *covariates])
    model = Pipeline(
        stages=[
            RFormula(formula=f"observed ~ {terms}", handleInvalid="keep"),
            GeneralizedLinearRegression(
                family=family, weightCol="exposure", regParam=_RIDGE_PENALTY, tol=1e-4
            ),
        ]
    ).fit(cells.selectExpr("*", centred_log_premium, "events / exposure AS observed"))
    return model.transform(df.selectExpr("*", centred_log_premium)).selectExpr(
        *df.columns, f"greatest(prediction, {_MIN_RATE}) AS rate"
    )

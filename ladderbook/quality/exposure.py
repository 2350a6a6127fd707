"""Checks that policies are valid and that premiums and claims fall within the exposure window.

A rule passes if it cannot be evaluated because of a null value or an unknown policy. The declared
constraints catch those cases.
"""

from datetime import date

from pyspark.sql import DataFrame

from ladderbook.domain import DAYS_PER_YEAR
from ladderbook.functions import dollars, exprs, listed, literal, pro_rata
from ladderbook.operators.skew import find_hot_keys, skew_join
from ladderbook.operators.versions import get_latest_records


def check_exposure_valid(policies: DataFrame, horizon: date) -> DataFrame:
    """Return policies with an invalid exposure window or premium in any of their rows."""
    rules = {
        "end_before_start": "exposure_end_date < effective_date",
        "end_after_horizon": f"exposure_end_date > {literal(horizon)}",
        "no_active_year": "active_years < 1",
        "unlapsed_ends_early": f"NOT is_lapsed AND exposure_end_date < {literal(horizon)}",
        "premium_not_positive": "premium_cents <= 0",
    }
    return _find_violations(policies, "policy_id", rules)


def check_claims_in_exposure(truth: DataFrame, policies: DataFrame) -> DataFrame:
    """Return claims with an accident outside the exposure window or an invalid year, date or loss."""
    rules = {
        "accident_before_cover": "accident_date < effective_date",
        "accident_after_cover": "accident_date > exposure_end_date",
        "wrong_accident_year": "accident_year != year(accident_date)",
        "report_before_accident": "report_date < accident_date",
        "loss_not_positive": "ultimate_cents <= 0",
    }
    return _find_violations(_with_exposure_window(truth, policies), "claim_id", rules)


def check_premiums_in_exposure(premiums: DataFrame, policies: DataFrame) -> DataFrame:
    """Return premiums earned outside the exposure window or with non-positive days or amounts."""
    rules = {
        "month_before_cover": "earned_period < trunc(effective_date, 'month')",
        "month_after_cover": "earned_period > exposure_end_date",
        "premium_not_positive": "earned_cents <= 0",
        "no_earned_days": "earned_days < 1",
    }
    return _find_violations(
        _with_exposure_window(premiums, policies), "premium_id", rules
    )


def check_premium_pro_rata(premiums: DataFrame, policies: DataFrame) -> DataFrame:
    """Return policies whose earned total differs from their annual premium prorated by day.

    Allows one cent of rounding error per premium row. The comparison uses integer arithmetic.
    """
    earned_totals = premiums.groupBy("policy_id").agg(
        *exprs("count(*) AS booked", "sum(earned_cents) AS cents")
    )
    scaled_diff_expr = f"abs(CAST(earned_cents AS DECIMAL(30,0)) * {DAYS_PER_YEAR} - premium_cents * days)"
    return (
        get_latest_records(policies, "policy_id")
        .join(earned_totals, "policy_id", "left")
        .selectExpr(
            "policy_id",
            "premium_cents",
            "datediff(exposure_end_date, effective_date) + 1 AS days",
            "coalesce(booked, 0) AS premium_rows",
            "coalesce(cents, 0) AS earned_cents",
        )
        .filter(f"{scaled_diff_expr} > premium_rows * {DAYS_PER_YEAR}")
        .selectExpr(
            "policy_id",
            "premium_rows",
            f"{dollars('earned_cents')} AS earned_total",
            f"{dollars(pro_rata('premium_cents', 'days'))} AS expected_total",
        )
    )


def _with_exposure_window(df: DataFrame, policies: DataFrame) -> DataFrame:
    exposure_windows = get_latest_records(policies, "policy_id").selectExpr(
        "policy_id", "effective_date", "exposure_end_date"
    )
    return skew_join(df, exposure_windows, find_hot_keys(df, "policy_id"))


def _find_violations(df: DataFrame, key: str, rules: dict[str, str]) -> DataFrame:
    """Return distinct (key, violation) pairs; ``rules`` maps rule names to failure conditions."""
    violation_exprs = listed(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return (
        df.filter(" OR ".join(f"({condition})" for condition in rules.values()))
        .selectExpr(
            key, f"explode(array_compact(array({violation_exprs}))) AS violation"
        )
        .distinct()
    )

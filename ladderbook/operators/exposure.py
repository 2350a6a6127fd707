"""Policy exposure periods and earned premium."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import anniversary, dollars, literal, month_index, pro_rata
from ladderbook.operators.skew import assign_surrogate_keys
from ladderbook.operators.versions import get_latest_records


def was_in_force(horizon: date) -> str:
    """Return a SQL predicate for policy facts with at least one covered day up to ``horizon``."""
    return (
        f"(effective_date <= {literal(horizon)} AND coalesce(years_to_lapse, 1) >= 1)"
    )


def exposure_window(policy_facts: DataFrame, horizon: date) -> DataFrame:
    """Compute each policy's last covered day, policy years begun and lapse flag as of ``horizon``.

    Premiums and claims are both derived from this window, so they share the same end date.
    """
    observed_years = f"{horizon.year + 1} - year(effective_date)"
    active_years = f"least(years_to_lapse, {observed_years})"
    last_day = f"date_sub({anniversary('effective_date', active_years)}, 1)"
    return policy_facts.filter(was_in_force(horizon)).selectExpr(
        "policy_id",
        "policy_holder_id",
        "effective_date",
        f"least({last_day}, {literal(horizon)}) AS exposure_end_date",
        LINE,
        "state",
        "annual_premium",
        f"{active_years} AS active_years",
        f"coalesce(years_to_lapse < {observed_years}, false) AS is_lapsed",
        "premium_cents",
    )


def policy_years(policies: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each policy's latest record into policy years, with the share of each year in force.

    ``keep`` lists additional policy columns to include in the output.
    """
    last_index = (
        "least(active_years - 1, year(exposure_end_date) - year(effective_date))"
    )
    start = anniversary("effective_date", "year_index")
    renewal = anniversary("effective_date", "year_index + 1")
    end = f"least(exposure_end_date, date_sub({renewal}, 1))"
    return (
        get_latest_records(policies, "policy_id")
        .filter("active_years >= 1 AND effective_date <= exposure_end_date")
        .selectExpr("*", f"explode(sequence(0, {last_index})) AS year_index")
        .filter(f"{start} <= exposure_end_date")
        .selectExpr(
            "policy_id",
            *keep,
            "year_index",
            f"{start} AS start_date",
            f"{end} AS end_date",
            f"datediff({end}, {start}) + 1 AS exposure_days",
            f"datediff({renewal}, {start}) AS full_days",
        )
        .selectExpr("*", "exposure_days / full_days AS exposure_share")
    )


def earned_premium(exposures: DataFrame, id_offset: int = 0) -> DataFrame:
    """Prorate the premium of each :func:`exposure_window` by day, one row per calendar month.

    Surrogate keys are ordered by policy and month. A key range is reserved for each policy, which
    avoids shuffling the monthly rows (about 40 per policy).
    """
    month_count = (
        f"{month_index('exposure_end_date')} - {month_index('effective_date')} + 1"
    )
    with_ids = assign_surrogate_keys(
        exposures.selectExpr(
            "policy_id",
            "effective_date",
            "exposure_end_date",
            LINE,
            "state",
            "premium_cents",
            f"{month_count} AS months",
        ),
        order=["policy_id"],
        name="first_id",
        id_offset=id_offset,
        width="months",
    )
    first_day = "greatest(effective_date, earned_period)"
    last_day = "least(exposure_end_date, last_day(earned_period))"
    return (
        with_ids.selectExpr("*", "explode(sequence(0, months - 1)) AS month_no")
        .selectExpr(
            "*", "add_months(trunc(effective_date, 'month'), month_no) AS earned_period"
        )
        .selectExpr("*", f"datediff({last_day}, {first_day}) + 1 AS earned_days")
        .selectExpr(
            "first_id + month_no AS premium_id",
            "policy_id",
            "earned_period",
            "year(earned_period) AS earned_year",
            "earned_days",
            f"{dollars(pro_rata('premium_cents', 'earned_days'))} AS earned_premium",
            LINE,
            "state",
        )
    )

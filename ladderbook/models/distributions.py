"""Lognormal models of claim severity and settlement time per line of business."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import exprs, literal
from ladderbook.models.solvers import fit_censored_normal
from ladderbook.operators.ledger import claim_totals
from ladderbook.operators.versions import get_latest_records

MIN_OBSERVATIONS = 10
"""Minimum number of claim amounts, or distinct settlement durations, required to fit a line."""


def claim_severity_model(
    claims: DataFrame, ledger: DataFrame, base_year: int
) -> DataFrame:
    """Fit a least-squares regression of log severity on accident year, using closed claims.

    ``mu`` and ``expected_severity`` are for ``base_year``; ``trend`` is the annual log inflation.
    """
    regr_args = f"ln(paid_cents / 100), accident_year - {base_year}"
    residual_ss = (
        f"regr_syy({regr_args}) - regr_slope({regr_args}) * regr_sxy({regr_args})"
    )
    return (
        get_latest_records(claims, "claim_id")
        .where(f"claim_status = 'Closed' AND {LINE} IS NOT NULL")
        .join(claim_totals(ledger).where("paid_cents > 0"), "claim_id")
        .groupBy(LINE)
        .agg(
            *exprs(
                "count(*) AS claim_count",
                f"regr_intercept({regr_args}) AS mu",
                f"regr_slope({regr_args}) AS trend",
                f"sqrt(greatest({residual_ss}, 0D) / count(*)) AS sigma",
                "min(accident_year) < max(accident_year) AS spans_years",
            )
        )
        .where(f"claim_count >= {MIN_OBSERVATIONS} AND spans_years")
        .selectExpr(
            "* EXCEPT (spans_years)", "exp(mu + sigma * sigma / 2) AS expected_severity"
        )
    )


def settlement_time_fit(claims: DataFrame, valuation_date: date) -> DataFrame:
    """Fit a lognormal to settlement days by maximum likelihood, with open claims right-censored.

    Using only closed claims would underestimate durations in long-tail lines, where slow claims
    are still open. Each line is fitted on claim counts by duration, with at most one row per day.
    """
    end_date = f"""CASE WHEN claim_status = 'Closed' THEN closed_date
                         WHEN claim_status IN ('Open', 'Reopened') THEN {literal(valuation_date)} END"""
    durations = (
        get_latest_records(claims, "claim_id")
        .selectExpr(
            LINE, "claim_status", f"datediff({end_date}, report_date) + 1 AS days"
        )
        .where(f"{LINE} IS NOT NULL AND days >= 1")
        .groupBy(LINE, "days")
        .agg(
            *exprs(
                "count_if(claim_status = 'Closed') AS closed",
                "count_if(claim_status != 'Closed') AS censored",
            )
        )
    )

    def fit_lognormal(counts: pd.DataFrame) -> pd.DataFrame:
        if (counts["closed"] > 0).sum() < MIN_OBSERVATIONS:
            return pd.DataFrame()
        days, closed, censored = (
            counts[["days", "closed", "censored"]].to_numpy(float).T
        )
        mu, sigma = fit_censored_normal(np.log(days), closed, censored)
        line = counts[LINE].iloc[0]
        return pd.DataFrame(
            [(line, counts["closed"].sum(), counts["censored"].sum(), mu, sigma)]
        )

    schema = f"{LINE} string, closed_count bigint, censored_count bigint, mu double, sigma double"
    fitted_params = durations.groupBy(LINE).applyInPandas(fit_lognormal, schema)
    return fitted_params.selectExpr("*", "exp(mu) AS median_days")

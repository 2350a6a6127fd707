"""Queries for fitted distributions, model predictions and reserve ranges."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.models import (
    bootstrap,
    distributions,
    open_claims,
    rating,
    relativities,
)
from ladderbook.operators.portfolio import experience_cells
from ladderbook.operators.staging import read_staged_tables, read_staged
from ladderbook.queries import VALUATION_DATE

_LEDGER_TABLE = "claim_transactions"


def bootstrap_reserve_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a range for future chain-ladder development from 200 bootstrap samples of claims."""
    return bootstrap.bootstrap_reserve_range(
        read_staged(spark, data_dir, _LEDGER_TABLE), VALUATION_DATE.year
    )


def settlement_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lognormal settlement time distribution per line, treating open claims as censored."""
    return distributions.settlement_time_fit(
        read_staged(spark, data_dir, "claims"), VALUATION_DATE
    )


def claim_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lognormal claim severity model with an annual inflation trend for each line."""
    tables = read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    return distributions.claim_severity_model(*tables, base_year=VALUATION_DATE.year)


def loss_ratio_relativities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit line, state and year loss ratio relativities that balance to the observed losses."""
    cells = experience_cells(
        *read_staged_tables(spark, data_dir, "premiums", "claims", _LEDGER_TABLE)
    )
    return relativities.loss_ratio_relativities(cells)


def claim_frequency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's valuation-year claim count from prior years, and include actuals."""
    tables = read_staged_tables(spark, data_dir, "policies", "claims")
    return rating.claim_frequency_model(*tables, VALUATION_DATE.year)


def lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each policy's lapse probability in the valuation year from prior renewals."""
    return rating.lapse_model(
        read_staged(spark, data_dir, "policies"), VALUATION_DATE.year
    )


def open_claim_ultimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and true ultimate loss for each open claim."""
    claims, ledger, claims_truth = read_staged_tables(
        spark, data_dir, "claims", _LEDGER_TABLE, "claims_truth"
    )
    return open_claims.with_true_ultimate(
        open_claims.open_claim_ultimates(claims, ledger), claims_truth
    )

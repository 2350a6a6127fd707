"""Portfolio performance queries: loss ratios, claim frequency and severity, and renewals."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators import policy_history, portfolio
from ladderbook.operators.staging import read_staged_tables, read_staged
from ladderbook.plans.marts import build_portfolio_mart
from ladderbook.session import new_scratch_path

_LEDGER_TABLE = "claim_transactions"


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of incurred losses to earned premium by line and year."""
    return portfolio.loss_ratio(
        *read_staged_tables(spark, data_dir, _LEDGER_TABLE, "premiums")
    )


def claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of reported claims per exposure year by line and state."""
    return portfolio.claim_frequency(
        *read_staged_tables(spark, data_dir, "claims", "policies")
    )


def claim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average loss per reported claim and per closed claim by line and accident year."""
    return portfolio.claim_severity(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of observed policy anniversaries ending in a lapse, by line and state."""
    return portfolio.lapse_rate(read_staged(spark, data_dir, "policies"))


def policy_persistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of policies still renewing at each anniversary by line and cohort year."""
    return portfolio.policy_persistency(read_staged(spark, data_dir, "policies"))


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median number of days from report to first close by line."""
    return portfolio.settlement_lag(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def case_reserve_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of opening reserves to final cost, and the reopen rate, of closed claims."""
    return portfolio.case_reserve_adequacy(
        *read_staged_tables(spark, data_dir, "claims", _LEDGER_TABLE)
    )


def policy_year_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return premium, claims and losses for each policy year."""
    return portfolio.policy_year_experience(
        *read_staged_tables(spark, data_dir, "policies", "claims", _LEDGER_TABLE)
    )


def claims_with_policy_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the policy version in effect on its accident date."""
    claims, policy_changes = read_staged_tables(
        spark, data_dir, "claims", "policy_changes"
    )
    policy_dim = policy_history.policy_dimension(policy_changes)
    return policy_history.claims_with_policy_version(claims, policy_dim)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the portfolio mart and return loss ratio, frequency and severity with all subtotals."""
    output_dir = new_scratch_path(spark, "portfolio")
    return build_portfolio_mart(spark, data_dir, output_dir).read("portfolio_summary")

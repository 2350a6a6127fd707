"""Test operators with parameter values that the built-in queries do not use."""

from datetime import date

import pytest

from ladderbook.operators import backtest, ledger, portfolio
from ladderbook.operators.staging import read_staged_tables
from tests.support import event, collect_sorted, make_staged_df


@pytest.mark.parametrize(
    "metric, tables, additive",
    [
        (portfolio.loss_ratio, ("claim_transactions", "premiums"), "incurred_loss"),
        (portfolio.claim_frequency, ("claims", "policies"), "claim_count"),
        (portfolio.claim_severity, ("claims", "claim_transactions"), "incurred_loss"),
        (portfolio.lapse_rate, ("policies",), "anniversaries"),
        (portfolio.settlement_lag, ("claims", "claim_transactions"), "claim_count"),
        (
            backtest.development_maturity,
            ("claim_transactions", "claims_truth"),
            "true_ultimate_loss",
        ),
    ],
)
def test_grand_total_equals_sum_of_group_totals(
    spark, messy_dir, metric, tables, additive
):
    inputs = read_staged_tables(spark, messy_dir, *tables)
    assert collect_sorted(metric(*inputs, by=()), additive) == collect_sorted(
        metric(*inputs), f"sum({additive})"
    )


def test_ultimate_loss_ratio_uses_ground_truth_losses(spark):
    truth = make_staged_df(spark, "claims_truth", [{"ultimate_loss": 65.0}])
    premiums = make_staged_df(spark, "premiums", [{"earned_premium": 100.0}])
    ratio = portfolio.loss_ratio(truth, premiums, by=(), amount="ultimate_cents")
    assert collect_sorted(ratio) == [(65, 100, 0.65)]


def test_inventory_ends_at_last_full_month_for_mid_month_valuation(spark):
    rows = [
        event(1, 1, "2025-01-20", "OPEN", reserved=50.0),
        event(2, 1, "2025-03-05", "CLOSE", reserved=-50.0),
        event(3, 1, "2025-04-30", "REOPEN", reserved=7.0),
    ]
    events = make_staged_df(spark, "claim_transactions", rows)
    inventory = ledger.open_claim_inventory(events, date(2025, 6, 15), aged_days=30)
    assert collect_sorted(
        inventory, "month(month_end)", "aged_claims", "case_reserve"
    ) == [
        (1, 0, 50),
        (2, 1, 50),
        (4, 1, 7),
        (5, 1, 7),
    ]

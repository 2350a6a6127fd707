"""Unit tests and book-level invariants for deriving exposure, premium and ledger from facts."""

from datetime import date

import pytest

from ladderbook.operators import exposure, lifecycle
from ladderbook.operators.staging import stage_book
from ladderbook.operators.versions import snapshot_diff
from ladderbook.plans.book import book_from_facts
from ladderbook.quality import claims as claim_checks
from ladderbook.quality import exposure as exposure_checks
from ladderbook.session import materialize
from ladderbook.sources.scans import scan_table
from tests.support import raw, collect_sorted, make_staged_df

HORIZON = date(2025, 12, 31)


def claim_with_plan(spark, plan, loss=100_000):
    payments = [{"fraction": fraction, "weight": weight} for fraction, weight in plan]
    dates = {"report_date": "2024-01-01", "settle_date": "2024-01-11"}
    facts = {
        "claim_id": 1,
        "base_loss_cents": loss,
        "adequacy": 0.8,
        "payment_plan": payments,
    }
    return raw(spark, "claim_facts", [facts | dates])


@pytest.fixture(scope="module")
def derive(spark, sample_dir):
    facts = [
        scan_table(spark, sample_dir, name) for name in ("policy_facts", "claim_facts")
    ]

    def build_book_as_of(valuation_date):
        book = book_from_facts(*facts, HORIZON, valuation_date)
        return stage_book({name: materialize(df) for name, df in book.items()})

    return build_book_as_of


def test_leap_day_policy_earns_exact_annual_premium(spark):
    facts = {"policy_id": 1, "effective_date": "2020-02-29", "annual_premium": 365.0}
    policy = make_staged_df(spark, "policy_facts", [facts | {"years_to_lapse": 1}])
    exposure_df = exposure.exposure_window(policy, date(2023, 12, 31))
    assert collect_sorted(exposure_df, "exposure_end_date", "is_lapsed") == [
        (date(2021, 2, 27), True)
    ]
    premiums = collect_sorted(
        exposure.earned_premium(exposure_df, id_offset=100),
        "premium_id",
        "earned_premium",
    )
    assert (premiums[0], premiums[-1]) == ((101, 1), (113, 27))
    assert sum(amount for _, amount in premiums) == 365


def test_payments_are_ordered_by_fraction_with_rounding_remainder_in_last(spark):
    reserve_path = lifecycle.case_reserve_path(
        claim_with_plan(spark, [(0.9, 3), (0.15, 1), (0.15, 2)])
    )
    columns = (
        "payment_no",
        "day(payment_date)",
        "amount_cents",
        "reserve_change_cents",
    )
    assert collect_sorted(reserve_path, *columns) == [
        (1, 2, 16666, -10807),
        (2, 2, 33333, -24471),
        (3, 11, 50001, -44722),
    ]


def test_large_payment_plan_reconciles_in_linear_time(spark):
    plan = [(step / 200_000, 1 + step % 5) for step in range(200_000)]
    reserve_path = lifecycle.case_reserve_path(
        claim_with_plan(spark, plan, loss=123_456_789_012)
    )
    totals = collect_sorted(
        reserve_path, "count(*)", "sum(amount_cents)", "sum(reserve_change_cents)"
    )
    assert totals == [(200_000, 123_456_789_012, -98_765_431_210)]


def test_ledger_is_append_only_across_valuation_dates(derive):
    earlier_df, later_df = (
        derive(as_of)["claim_transactions"] for as_of in (date(2021, 6, 30), HORIZON)
    )
    columns = [
        "claim_id",
        "transaction_date",
        "transaction_type",
        "paid_cents",
        "reserve_cents",
    ]
    changes = snapshot_diff(earlier_df, later_df, "transaction_id", columns)
    assert collect_sorted(changes.select("change_type").distinct()) == [
        ("new",),
        ("unchanged",),
    ]


def test_run_off_book_reconciles_except_claims_with_incomplete_reopen_data(
    spark, sample_dir, derive
):
    valuation_date = date(2100, 1, 1)
    book = derive(valuation_date)
    claims = book["claims"]
    ledger = book["claim_transactions"]
    truth = book["claims_truth"]
    incomplete_reopens = scan_table(spark, sample_dir, "claim_facts").filter(
        """int(reopen_date IS NULL) + int(reclose_date IS NULL) + int(reopen_loss_cents IS NULL)
           IN (1, 2)"""
    )
    unreconciled_df = claim_checks.check_settled_reconciles(claims, truth, ledger)
    assert unreconciled_df.join(incomplete_reopens, "claim_id", "left_anti").isEmpty()
    assert claim_checks.check_single_open(claims, ledger).isEmpty()
    assert claim_checks.check_reserve_nonnegative(ledger).isEmpty()
    assert claim_checks.check_valuation_cut(
        claims, truth, ledger, valuation_date
    ).isEmpty()
    assert exposure_checks.check_premium_pro_rata(
        book["premiums"], book["policies"]
    ).isEmpty()

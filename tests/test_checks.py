"""Test every violation the data quality checks can report against hand-written expected rows."""

from datetime import date
from decimal import Decimal

from ladderbook.quality import claims as claim_checks
from ladderbook.quality import declared, exposure
from tests.support import claim, event, policy, raw, collect_sorted, make_staged_df

VALUATION_DATE = date(2025, 12, 31)
LEDGER_TABLE = "claim_transactions"


def test_declared_checks_other_than_not_null_ignore_nulls(spark):
    rows = [
        claim(1),
        claim(1),
        claim(1, created_at="2025-12-30"),
        claim(2, policy_id=None, status=None),
        claim(3, policy_id=9, status="open"),
    ]
    claims = raw(spark, "claims", rows)
    policies = raw(spark, "policies", [policy(1)] * 2)
    null_violations = declared.check_not_null(
        claims, "claim_id", ["policy_id", "status", "state"]
    )
    assert collect_sorted(null_violations) == [("policy_id", 2), ("status", 2)]
    assert collect_sorted(declared.check_unique(claims, "claim_id")) == [(1, 3, 2)]
    assert collect_sorted(
        declared.check_accepted_values(claims, "status", ["Open"])
    ) == [("open", 1)]
    orphans = declared.check_relationships(claims, "claim_id", "policy_id", policies)
    assert collect_sorted(orphans) == [(3, 9)]


def test_flags_valuation_cutoff_violations(spark):
    headers = [
        claim(1, report_date="2025-12-31"),
        claim(2, report_date="2026-01-01"),
        claim(3),
    ]
    truth = [
        claim(n, is_reported=flag)
        for n, flag in ((1, True), (2, True), (3, None), (4, True))
    ]
    ledger = [
        event(8, 1, "2025-12-31"),
        event(9, 1, "2026-01-01", transaction_year=2025),
    ]
    violations = claim_checks.check_valuation_cut(
        make_staged_df(spark, "claims", headers),
        make_staged_df(spark, "claims_truth", truth),
        make_staged_df(spark, LEDGER_TABLE, ledger * 2),
        VALUATION_DATE,
    )
    assert collect_sorted(violations) == [
        ("claim_not_reported_in_truth", 3),
        ("report_after_valuation", 2),
        ("reported_truth_without_claim", 4),
        ("transaction_after_valuation", 9),
    ]


def test_event_order_flags_event_once_per_conflicting_header(spark):
    headers = [
        claim(1),
        claim(1),
        claim(2, report_date="2025-01-05"),
        claim(3, report_date=None),
    ]
    event_args = (
        (1, 1, "2025-01-31"),
        (2, 1, "2025-02-01"),
        (3, 2, "2025-06-01"),
        (4, 3, "2020-01-01"),
    )
    ledger = make_staged_df(spark, LEDGER_TABLE, [event(*args) for args in event_args])
    violations = claim_checks.check_event_order(
        make_staged_df(spark, "claims", headers), ledger
    )
    assert collect_sorted(violations, "transaction_id") == [(1,), (1,), (3,)]


def test_each_claim_requires_exactly_one_open_event(spark):
    open_events = [
        (1, "2025-02-01"),
        (4, "2025-02-01"),
        (4, "2025-02-01"),
        (5, "2025-02-02"),
    ]
    ledger = [
        event(n, claim_id, day, "OPEN") for n, (claim_id, day) in enumerate(open_events)
    ]
    ledger += [event(7, 3, "2025-02-01", "open"), event(8, 6, "2025-02-01", "OPEN")]
    headers = make_staged_df(spark, "claims", map(claim, range(1, 6)))
    assert collect_sorted(
        claim_checks.check_single_open(
            headers, make_staged_df(spark, LEDGER_TABLE, ledger)
        )
    ) == [
        (2, "no_transactions", 0),
        (3, "no_open", 0),
        (4, "multiple_opens", 2),
        (5, "open_not_on_report_date", 1),
        (6, "no_header", 1),
    ]


def test_settled_claims_reconcile_to_the_cent(spark):
    headers = [claim(n, status="Closed") for n in (1, 2, 3)] + [claim(4)]
    amounts = {1: (50.0, 0.0), 2: (49.99, 0.0), 3: (50.0, 0.01), 4: (50.0, 0.0)}
    ledger = [event(n, n, "2025-03-01", "CLOSE", *amounts[n]) for n in amounts]
    headers = make_staged_df(spark, "claims", headers)
    ledger = make_staged_df(spark, LEDGER_TABLE, ledger)
    truth = make_staged_df(
        spark, "claims_truth", [claim(n, ultimate_loss=50.0) for n in range(1, 6)]
    )
    violations = claim_checks.check_settled_reconciles(headers, truth, ledger)
    assert collect_sorted(
        violations, "claim_id", "paid_differs", "reserve_left", "not_closed"
    ) == [
        (2, True, False, False),
        (3, False, True, False),
        (4, False, False, True),
        (5, True, False, True),
    ]
    assert collect_sorted(claim_checks.check_closed_no_reserve(headers, ledger)) == [
        (3, Decimal("0.01"))
    ]


def test_flags_negative_reserves_and_payments(spark):
    amounts = [(0.0, 10.0), (0.0, -10.0), (0.0, -1.0), (-2.0, 5.0), (None, None)]
    ledger = [
        event(n, 1, "2025-03-01", "PAYMENT", *pair) for n, pair in enumerate(amounts)
    ]
    ledger += [
        event(8, None, "2025-03-01", paid=-3.0),
        event(9, None, "2025-03-01", reserved=-3.0),
    ]
    violations = claim_checks.check_reserve_nonnegative(
        make_staged_df(spark, LEDGER_TABLE, ledger)
    )
    assert collect_sorted(violations, "transaction_id", "case_reserve") == [
        (2, -1),
        (3, 4),
        (8, None),
    ]


def test_status_closed_date_and_last_event_must_be_consistent(spark):
    closed = {"status": "Closed", "closed_date": "2025-03-01"}
    headers = [
        claim(1, **closed),
        claim(2, **closed),
        claim(3, status="Closed"),
        claim(4),
        claim(5),
    ]
    ledger = [event(10 * n, n, "2025-03-01", "CLOSE") for n in (1, 2, 3, 4)]
    ledger.append(event(21, 2, "2025-02-01", "REOPEN"))
    violations = claim_checks.check_status_matches_ledger(
        make_staged_df(spark, "claims", headers),
        make_staged_df(spark, LEDGER_TABLE, ledger),
    )
    last_events = collect_sorted(violations, "claim_id", "last_transaction_type")
    assert last_events == [(2, "REOPEN"), (3, "CLOSE"), (4, "CLOSE")]


def test_flags_invalid_policy_exposure(spark):
    policies = [
        policy(1),
        policy(2, exposure_end_date="2024-12-31", is_lapsed=True),
        policy(3, exposure_end_date="2026-01-01"),
        policy(4, active_years=0),
        policy(5, exposure_end_date="2025-12-30"),
        policy(6, annual_premium=0.004),
        policy(7, exposure_end_date=None, annual_premium=None),
    ]
    assert collect_sorted(
        exposure.check_exposure_valid(
            make_staged_df(spark, "policies", policies), VALUATION_DATE
        )
    ) == [
        (2, "end_before_start"),
        (3, "end_after_horizon"),
        (4, "no_active_year"),
        (5, "unlapsed_ends_early"),
        (6, "premium_not_positive"),
    ]


def test_claims_and_premiums_must_be_within_coverage_period(spark):
    policy_row = policy(1, effective_date="2025-01-10", exposure_end_date="2025-01-20")
    policies = make_staged_df(spark, "policies", [policy_row])
    truth = [
        claim(1, accident_date="2025-01-20"),
        claim(2, accident_date="2025-01-09"),
        claim(3, accident_date="2025-01-21"),
        claim(4, accident_year=2024),
        claim(5, report_date="2025-01-09"),
        claim(6, policy_id=9, ultimate_loss=0.0),
    ]
    violations = exposure.check_claims_in_exposure(
        make_staged_df(spark, "claims_truth", truth), policies
    )
    assert collect_sorted(violations) == [
        (2, "accident_before_cover"),
        (3, "accident_after_cover"),
        (4, "wrong_accident_year"),
        (5, "report_before_accident"),
        (6, "loss_not_positive"),
    ]
    base_row = {
        "policy_id": 1,
        "earned_period": "2025-01-01",
        "earned_days": 11,
        "earned_premium": 11,
    }
    overrides = [{}, {"earned_period": "2024-12-01"}, {"earned_period": "2025-02-01"}]
    overrides += [{"earned_premium": 0}, {"earned_days": 0}]
    premiums = [
        base_row | override | {"premium_id": n} for n, override in enumerate(overrides)
    ]
    violations = exposure.check_premiums_in_exposure(
        make_staged_df(spark, "premiums", premiums), policies
    )
    assert collect_sorted(violations) == [
        (1, "month_before_cover"),
        (2, "month_after_cover"),
        (3, "premium_not_positive"),
        (4, "no_earned_days"),
    ]


def test_pro_rata_check_tolerates_one_cent_per_premium_row(spark):
    earned = [(1, 300.0), (1, 65.02), (2, 300.0), (2, 65.03)]
    premiums = make_staged_df(
        spark, "premiums", [{"policy_id": n, "earned_premium": x} for n, x in earned]
    )
    violations = exposure.check_premium_pro_rata(
        premiums, make_staged_df(spark, "policies", map(policy, (1, 2, 3)))
    )
    assert collect_sorted(violations) == [
        (2, 2, Decimal("365.03"), 365),
        (3, 0, 0, 365),
    ]

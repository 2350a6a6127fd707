"""Test ledger, exposure and portfolio operators on small datasets with hand-calculated results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from ladderbook.queries import catalog
from tests.support import claim, event, policy, collect_sorted, write_tables

LEDGER_TABLE = "claim_transactions"

# Claim 1 is closed, reopened and closed again; claim 2 is open.
EVENTS = [
    event(1, 1, "2025-02-01", "OPEN", 0.0, 80.0),
    event(2, 1, "2025-02-11", "CLOSE", 70.0, -80.0),
    event(3, 1, "2025-10-01", "REOPEN", 0.0, 20.0),
    event(4, 1, "2025-12-31", "CLOSE", 30.0, -20.0),
    event(5, 2, "2025-02-01", "OPEN", 0.0, 300.0),
]
HEADERS = [
    claim(1, status="Closed"),
    claim(1, created_at="2025-02-01"),
    claim(2),
    claim(2),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a catalog query on the sample data, with optional overrides."""

    def run_query(query_name: str, *columns: str, **table_overrides) -> list[tuple]:
        tables = {
            LEDGER_TABLE: EVENTS,
            "claims": HEADERS,
            "policies": [policy(1)] * 2,
        } | table_overrides
        return collect_sorted(
            catalog()[query_name](spark, write_tables(tmp_path / query_name, tables)),
            *columns,
        )

    return run_query


def test_staging_rounds_amounts_and_converts_timestamps_to_utc(run):
    base_row = {"created_at": "2025-11-02 05:30:00"}
    for query_name, table, amount_col in (
        ("stage_policies", "policies", "annual_premium"),
        ("stage_premiums", "premiums", "earned_premium"),
        ("stage_truth", "claims_truth", "ultimate_loss"),
    ):
        actual = run(
            query_name,
            amount_col,
            "created_at",
            **{table: [base_row | {amount_col: 0.1 + 0.2}] * 2},
        )
        assert actual == [(Decimal("0.30"), datetime(2025, 11, 2, 5, 30))] * 2


def test_claim_balances_latest_transaction_and_large_losses(run):
    events_with_null = [*EVENTS, event(6, 2, "2025-01-01", paid=9.0, reserved=None)]
    tables = {LEDGER_TABLE: events_with_null}
    assert run("claim_balances", **tables) == [(1, 4, 100, 0, 100), (2, 2, 9, 300, 300)]
    latest = run(
        "latest_transaction", "transaction_id", "case_reserve_change", **tables
    )
    assert latest == [(4, -20), (6, None)]
    assert run("large_losses") == [
        ("Auto", 2025, 1, 2, 300, 0.75),
        ("Auto", 2025, 2, 1, 100, 0.25),
    ]
    tied_losses = {
        LEDGER_TABLE: [event(n, n, "2025-01-01", paid=1.0) for n in range(12)]
    }
    assert run("large_losses", "loss_rank", "claim_id", **tied_losses) == [
        (n + 1, n) for n in range(10)
    ]


def test_valuation_cut_filters_by_date_only(run):
    headers = [
        claim(n, report_date=day)
        for n, day in enumerate(["2023-12-31", "2024-01-01", None])
    ]
    events = [
        event(7, 1, "2023-12-31", transaction_year=2024),
        event(8, 0, "2024-01-01"),
    ]
    actual = run(
        "valuation_cut",
        "claim_id",
        "transaction_id",
        claims=headers,
        **{LEDGER_TABLE: events},
    )
    assert actual == [(0, None), (1, 7)]


def test_case_reserve_roll_forward_includes_months_without_transactions(run):
    columns = ("opening_reserve", "new_reserves", "reopened_reserves", "other_changes")
    actual = run(
        "case_reserve_roll_forward", "month(month_start)", *columns, "closing_reserve"
    )
    assert actual == [
        (2, 0, 380, 0, -80, 300),
        *((month, 300, 0, 0, 0, 300) for month in range(3, 10)),
        (10, 300, 0, 20, 0, 320),
        (11, 320, 0, 0, 0, 320),
        (12, 320, 0, 0, -20, 300),
    ]


def test_development_quarters_start_at_accident_quarter(run):
    actual = run(
        "quarterly_triangle",
        "development_quarter",
        "cumulative_paid",
        "cumulative_incurred",
    )
    assert actual == [(1, 70, 370), (2, 70, 370), (3, 70, 370), (4, 100, 400)]


def test_snapshot_diff_compares_values_and_ignores_created_at(run):
    current_events = [
        EVENTS[0] | {"created_at": "2026-01-01"},
        EVENTS[1] | {"paid_amount": None},
        EVENTS[3],
    ]
    assert run(
        "snapshot_diff", prior_transactions=EVENTS[:3], **{LEDGER_TABLE: current_events}
    ) == [
        (1, "unchanged", None, False),
        (2, "changed", "paid_amount", True),
        (3, "missing", None, True),
        (4, "new", None, False),
    ]


def test_policy_years_with_leap_day_effective_date(run):
    leap_day_policy = policy(
        1, effective_date="2020-02-29", exposure_end_date="2024-03-01", active_years=9
    )
    actual = run(
        "policy_years",
        "start_date",
        "exposure_days",
        "full_days",
        policies=[leap_day_policy],
    )
    assert actual == [
        (date(2020, 2, 29), 365, 365),
        (date(2021, 2, 28), 365, 365),
        (date(2022, 2, 28), 365, 365),
        (date(2023, 2, 28), 366, 366),
        (date(2024, 2, 29), 2, 365),
    ]


def test_claim_stays_reopened_until_reclosed_and_inherits_policy_attributes(run):
    lifecycle_dates = {
        "accident_date": "2024-12-31",
        "report_date": "2025-01-02",
        "settle_date": "2025-02-01",
    }
    reopened = lifecycle_dates | {"policy_id": 1, "reopen_date": "2025-12-31"}
    facts = [
        lifecycle_dates | {"claim_id": 1, "policy_id": 9, "settle_date": "2026-01-01"},
        reopened | {"claim_id": 2, "reclose_date": "2026-01-01"},
        reopened | {"claim_id": 3, "reclose_date": "2025-12-31"},
        reopened | {"claim_id": 4, "reopen_date": "2026-01-01"},
    ]
    tables = {"claim_facts": facts, "policy_facts": [policy(1)]}
    assert run("claim_status_as_of", "claim_id", "status", "closed_date", **tables) == [
        (1, "Open", None),
        (2, "Reopened", None),
        (3, "Closed", date(2025, 12, 31)),
        (4, "Closed", date(2025, 2, 1)),
    ]
    segments = run(
        "enrich_claims", "line_of_business", "state", "accident_year", **tables
    )
    assert segments == [(None, None, 2024)] + [("Auto", "OH", 2024)] * 3


def test_portfolio_ratios(run):
    policies = [
        policy(1),
        policy(2, active_years=4),
        policy(3, is_lapsed=True),
        policy(4),
    ]
    assert run("claim_frequency", policies=policies) == [("Auto", "OH", 2, 4, 0.5)]
    assert run("lapse_rate", policies=policies) == [("Auto", "OH", 4, 1, 4, 0.25, 0.75)]
    assert run("case_reserve_adequacy") == [("Auto", 2025, 1, 80, 100, 0.8, 1)]
    assert run("policy_year_experience") == [
        (1, 0, date(2025, 1, 1), 365, 365, 2, 400, 400 / 365)
    ]
    both_closed = {LEDGER_TABLE: [*EVENTS, event(6, 2, "2025-02-16", "CLOSE")]}
    assert run("settlement_lag", **both_closed) == [("Auto", 2, 12.5)]
    ground_truth = [claim(1, ultimate_loss=100.0), claim(2, ultimate_loss=100.0)]
    assert run("development_maturity", claims_truth=ground_truth) == [
        ("Auto", 2025, 100, 400, 200, 0.5, 2)
    ]


def test_policy_change_on_accident_date_applies_to_claim(run):
    policy_versions = [
        policy(1, change_id=n, change_date=day, state=state)
        for n, (day, state) in enumerate([("2025-01-05", "OH"), ("2025-01-10", "TX")])
    ]
    headers = [claim(day, accident_date=f"2025-01-{day:02d}") for day in (4, 9, 10)]
    actual = run(
        "claims_with_policy_version",
        "claim_id",
        "state",
        claims=headers,
        policy_changes=policy_versions,
    )
    assert actual == [(4, None), (9, "OH"), (10, "TX")]


def test_severity_model_fits_annual_doubling_trend(run):
    losses = [(2024, 50.0), (2024, 200.0), (2025, 100.0), (2025, 400.0)] * 3
    headers = [
        claim(n, status="Closed", accident_year=year)
        for n, (year, _) in enumerate(losses)
    ]
    payments = [
        event(n, n, "2025-03-01", "CLOSE", amount)
        for n, (_, amount) in enumerate(losses)
    ]
    (fit,) = run(
        "claim_severity_model",
        "mu",
        "trend",
        "sigma",
        claims=headers,
        **{LEDGER_TABLE: payments},
    )
    assert fit == pytest.approx((math.log(200), math.log(2), math.log(2)))


def test_source_freshness_counts_rows_as_late_after_thirty_utc_days(run):
    arrival_times = ("2025-01-31 23:59:59", "2025-02-01 00:00:00")
    events = [
        event(n, 1, "2025-01-01", created_at=ts) for n, ts in enumerate(arrival_times)
    ]
    columns = ("month(arrival_month)", "row_count", "late_rows", "max_lag_days")
    actual = run(
        "source_freshness", *columns, premiums=[], claims=[], **{LEDGER_TABLE: events}
    )
    assert actual == [(1, 1, 0, 30), (2, 1, 1, 31)]

"""Test chain ladder analyses against hand-calculated results for a three-claim ledger."""

import pytest

from ladderbook.operators.analysis import reserve_change, build_valuation
from ladderbook.operators.triangles import development_cells
from ladderbook.queries import catalog
from tests.support import claim, event, collect_sorted, make_staged_df, write_tables

# Accident year 2021: cumulative paid 100, 200 and incurred 200, 300. 2022: paid 50, incurred 400.
# Claim 2 occurs in 2021 and is reported in 2022.
EVENTS = [
    event(1, 1, "2021-03-01", "OPEN", 100.0, 100.0),
    event(2, 1, "2022-03-01", "PAYMENT", 100.0, -80.0, accident_year=2021),
    event(3, 2, "2022-03-01", "OPEN", 0.0, 80.0, accident_year=2021),
    event(4, 3, "2022-03-01", "OPEN", 50.0, 350.0),
]
NEXT_YEAR_EVENTS = [event(5, 3, "2023-03-01", "PAYMENT", 70.0, 0.0, accident_year=2022)]
HEADERS = [
    claim(1, accident_year=2021, report_date="2021-03-01", ultimate_loss=250.0),
    claim(
        2, accident_year=2021, report_date="2022-03-01", ultimate_loss=150.0, state="TX"
    ),
    claim(3, accident_year=2022, report_date="2022-03-01", ultimate_loss=500.0),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, *columns: str, events=EVENTS) -> list[tuple]:
        tables = {
            "claim_transactions": events,
            "claims": HEADERS * 2,
            "claims_truth": HEADERS,
        }
        result = catalog()[query_name](spark, write_tables(tmp_path, tables))
        return collect_sorted(result.filter("line_of_business = 'Auto'"), *columns)

    return run_query


def test_cash_flows_use_paid_development_and_tail_factors(run):
    actual = run(
        "reserve_cash_flows",
        "accident_year",
        "payment_year",
        "is_tail",
        "expected_payment",
    )
    assert actual == [
        (2021, 2023, True, 100),
        (2022, 2023, False, 50),
        (2022, 2024, True, 50),
    ]


def test_ibnr_splits_into_known_claim_development_and_unreported_reserve(run):
    columns = (
        "accident_year",
        "ibnr_reserve",
        "known_development",
        "unreported_reserve",
    )
    assert run("ibnr_split", *columns) == [(2021, 0, 8, -8), (2022, 200, 40, 160)]


def test_development_factors_are_computed_per_state(run):
    actual = run(
        "reserve_by_state", "method", "state", "accident_year", "ultimate_loss"
    )
    assert [row[1:] for row in actual if row[0] == "incurred"] == [
        ("OH", 2021, 220),
        ("OH", 2022, 440),
        ("TX", 2021, 80),
        ("TX", 2022, 0),
    ]


def test_reserve_history_uses_transactions_as_of_each_year_end(run):
    actual = run(
        "reserve_history",
        "valuation_year",
        "accident_year",
        "ultimate_loss",
        "ultimate_change",
    )
    both_methods = [(2021, 2021, 200, None)] * 2 + [(2022, 2021, 300, 100)] * 2
    assert actual == [*both_methods, (2022, 2022, 150, None), (2022, 2022, 600, None)]


def test_actual_vs_expected_for_latest_year(run):
    columns = (
        "measure",
        "accident_year",
        "expected_amount",
        "actual_amount",
        "deviation",
    )
    actual = run("actual_vs_expected", *columns, events=EVENTS + NEXT_YEAR_EVENTS)
    assert actual == [("incurred", 2022, 200, 70, -130), ("paid", 2022, 50, 70, 20)]


def test_tail_backtest_compares_factors_with_ground_truth(run):
    error_exprs = (
        "round(ultimate_error_pct, 3)",
        "round(ultimate_error_pct_without_tail, 3)",
    )
    actual = run(
        "tail_backtest",
        "method",
        "tail_factor",
        "round(true_tail_factor, 3)",
        *error_exprs
    )
    assert actual == [("incurred", 1, 1.333, 0, 0), ("paid", 1.5, 2, -0.5, -0.667)]


def test_unreported_claim_counts_apply_development_factor(spark, tmp_path):
    reports = [
        (2024, "2024-05-01"),
        (2024, "2025-05-01"),
        *[(2025, "2025-05-01")] * 3,
        (2025, None),
    ]
    headers = [
        claim(n, accident_year=year, report_date=day)
        for n, (year, day) in enumerate(reports)
    ]
    counts = catalog()["unreported_claim_counts"](
        spark, write_tables(tmp_path, {"claims": headers})
    )
    assert collect_sorted(counts) == [
        ("Auto", 2024, 2, 1, 2, 0),
        ("Auto", 2025, 3, 2, 6, 3),
    ]


@pytest.mark.parametrize(
    "year, ultimates",
    [
        (2021, [(2021, 200)]),
        (2022, [(2021, 300), (2022, 600)]),
        (2023, [(2021, 300), (2022, 400), (2023, 0)]),
    ],
)
def test_unsegmented_valuation_as_of_given_year(spark, year, ultimates):
    cells = development_cells(
        make_staged_df(spark, "claim_transactions", EVENTS), segments=[]
    )
    reserve = build_valuation(cells, segments=[], valuation_year=year).reserve
    assert (
        collect_sorted(
            reserve.filter("method = 'incurred'"), "accident_year", "ultimate_loss"
        )
        == ultimates
    )


def test_reserve_change_is_fully_attributed(spark):
    prior = make_staged_df(
        spark, "claim_transactions", [EVENTS[0] | {"case_reserve_change": 90.0}]
    )
    change = reserve_change(
        prior, make_staged_df(spark, "claim_transactions", EVENTS), 2021, 2022, []
    )
    assert collect_sorted(change.explanation.filter("method = 'incurred'")) == [
        ("incurred", 2021, 190, 200, 300, 10, 100, 0, 0),
        ("incurred", 2022, 0, 0, 600, 0, 0, 0, 600),
    ]


def test_raises_when_estimate_overflows_amount_type(run):
    overflow_events = [
        EVENTS[0] | {"paid_amount": 0.01},
        *(row | {"paid_amount": 1e12} for row in EVENTS[1:]),
    ]
    with pytest.raises(Exception, match="too large for an amount"):
        run("reserve_by_state", events=overflow_events)

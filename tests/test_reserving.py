"""Tests for the reserving pipeline against hand-calculated results for a seven-claim book."""

import itertools
import statistics
from decimal import Decimal

import pytest

from ladderbook.operators.backtest import reserve_backtest
from ladderbook.operators.factors import development_factors
from ladderbook.operators.reserves import (
    bornhuetter_ferguson_reserve,
    chain_ladder_reserve,
)
from ladderbook.operators.triangles import triangle_from_ledger, pivot_triangle
from ladderbook.quality import marts as checks
from ladderbook.quality.plausibility import mart_statistical_checks
from ladderbook.queries import load_reference_sql, quality, reserving
from ladderbook.session import materialize
from tests.support import connect_duckdb, event, collect_sorted, make_staged_df

LIABILITY = "General Liability"

# Line of business, accident year, true ultimate loss, and events through the end of 2023.
CLAIMS = [
    (
        "Auto",
        2021,
        1000,
        [
            (2021, "OPEN", 0, 800),
            (2021, "PAYMENT", 500, -400),
            (2022, "CLOSE", 500, -400),
        ],
    ),
    (
        "Auto",
        2022,
        1500,
        [(2022, "OPEN", 0, 1000), (2022, "CLOSE", 1200, -1000)]
        + [(2023, "REOPEN", 0, 250), (2023, "CLOSE", 300, -250)],
    ),
    (
        "Auto",
        2023,
        1050,
        [(2023, "OPEN", 0, 700), (2023, "CLOSE", 600, -700), (2023, "REOPEN", 0, 400)],
    ),
    (
        LIABILITY,
        2021,
        5000,
        [(2021, "OPEN", 0, 4000), (2021, "PAYMENT", 1000, -500)]
        + [(2022, "PAYMENT", 2000, -1700), (2023, "PAYMENT", 1000, -850)],
    ),
    (
        LIABILITY,
        2022,
        4000,
        [
            (2022, "OPEN", 0, 3000),
            (2022, "PAYMENT", 500, -300),
            (2023, "PAYMENT", 1500, -1000),
        ],
    ),
    (LIABILITY, 2023, 2500, [(2023, "OPEN", 0, 2000)]),
    (LIABILITY, 2023, 700, []),
]


def make_ledger_and_truth(spark, claims):
    events, truth_rows = [], []
    for claim_id, (line, accident_year, ultimate, history) in enumerate(claims):
        segment = {"line_of_business": line, "accident_year": accident_year}
        truth_rows.append(
            segment | {"ultimate_loss": ultimate, "is_reported": bool(history)}
        )
        for year, event_type, paid, reserved in history:
            event_date = f"{year}-12-31"
            events.append(
                event(
                    len(events),
                    claim_id,
                    event_date,
                    event_type,
                    paid,
                    reserved,
                    **segment,
                )
            )
    return make_staged_df(spark, "claim_transactions", events), make_staged_df(
        spark, "claims_truth", truth_rows
    )


def make_marts(ledger_df, truth_df):
    triangle_df = materialize(triangle_from_ledger(ledger_df))
    factors_df = materialize(development_factors(triangle_df))
    reserve_df = materialize(chain_ladder_reserve(triangle_df, factors_df))
    return {
        "loss_triangle": triangle_df,
        "development_factors": factors_df,
        "chain_ladder_reserve": reserve_df,
        "reserve_backtest": materialize(reserve_backtest(reserve_df, truth_df)),
    }


@pytest.fixture(scope="module")
def book(spark):
    return make_ledger_and_truth(spark, CLAIMS)


@pytest.fixture(scope="module")
def marts(book):
    return make_marts(*book)


def test_triangle_forward_fills_inactive_years_and_leaves_future_ages_null(marts):
    pivoted_df = pivot_triangle(marts["loss_triangle"], [1, 2, 3])
    paid_df = pivoted_df.filter("line_of_business = 'Auto' AND measure = 'paid'")
    assert collect_sorted(paid_df, "accident_year", "age_1", "age_2", "age_3") == [
        (2021, 500, 1000, 1000),
        (2022, 1200, 1500, None),
        (2023, 600, None, None),
    ]


@pytest.mark.parametrize(
    "line, measure, ratios, cdfs",
    [
        ("All lines", "paid", [2.34375, 1.25, 1.19], [3.486328, 1.4875, 1.19]),
        ("All lines", "incurred", [1.122449, 1.025862, 1], [1.151478, 1.025862, 1]),
        (LIABILITY, "paid", [3.333333, 1.333333, 1.2375], [5.5, 1.65, 1.2375]),
    ],
)
def test_development_factors(marts, line, measure, ratios, cdfs):
    factors_df = marts["development_factors"]
    segment_df = factors_df.filter(
        f"line_of_business = '{line}' AND measure = '{measure}'"
    )
    _, actual_ratios, actual_cdfs = zip(
        *collect_sorted(segment_df, "from_age", "ata_factor", "cdf_to_ultimate")
    )
    assert [*actual_ratios, *actual_cdfs] == pytest.approx(ratios + cdfs, abs=1e-6)


def test_incurred_tail_scales_only_incurred_factors(marts):
    factors_df = development_factors(marts["loss_triangle"], incurred_tail=1.1)
    first_age_df = factors_df.filter("line_of_business = 'All lines' AND from_age = 1")
    cdfs = dict(collect_sorted(first_age_df, "measure", "cdf_to_ultimate"))
    assert cdfs == pytest.approx(
        {"incurred": 1.151478 * 1.1, "paid": 3.486328}, abs=1e-6
    )


def test_reserves_round_half_cents_and_allow_negative_ibnr(marts):
    liability_df = marts["chain_ladder_reserve"].filter(
        f"line_of_business = '{LIABILITY}'"
    )
    amount_exprs = (
        "string(ultimate_loss)",
        "string(ibnr_reserve)",
        "string(total_unpaid)",
    )
    assert collect_sorted(liability_df, "method", "accident_year", *amount_exprs) == [
        ("incurred", 2021, "4950.00", "0.00", "950.00"),
        ("incurred", 2022, "3815.63", "115.63", "1815.63"),
        ("incurred", 2023, "2276.79", "276.79", "2276.79"),
        ("paid", 2021, "4950.00", "0.00", "950.00"),
        ("paid", 2022, "3300.00", "-400.00", "1300.00"),
        ("paid", 2023, "0.00", "-2000.00", "0.00"),
    ]


def test_backtest_counts_unreported_claims_and_has_null_reserve_error_when_fully_paid(
    marts,
):
    rows_by_key = {row[:3]: row for row in marts["reserve_backtest"].collect()}
    latest_row = rows_by_key["All lines", "paid", 2023]
    assert (latest_row.estimated_ultimate_loss, latest_row.true_unreported_claims) == (
        Decimal("2091.80"),
        1,
    )
    assert latest_row.ultimate_error_pct == pytest.approx(-0.507812, abs=1e-6)
    assert latest_row.reserve_error_pct == pytest.approx(-0.591288, abs=1e-6)
    assert rows_by_key["Auto", "paid", 2021].reserve_error_pct is None


def test_bornhuetter_ferguson_estimates_reserve_with_zero_paid_losses(spark, marts):
    premium_rows = [
        {"line_of_business": LIABILITY, "earned_year": 2023, "earned_premium": 5500.0}
    ]
    reserve_df = bornhuetter_ferguson_reserve(
        marts["chain_ladder_reserve"],
        make_staged_df(spark, "premiums", premium_rows),
        0.6,
    )
    ultimates = {row[:3]: row.ultimate_loss for row in reserve_df.collect()}
    assert ultimates[LIABILITY, "paid", 2023] == 2700
    assert ultimates["Auto", "paid", 2022] == 1500


def test_marts_match_independent_projection_to_the_cent(spark, sample_dir):
    select_exprs = ("accident_year", "CAST(ultimate_loss AS DECIMAL(18,2))")
    reserve_df = reserving.chain_ladder_reserve(spark, sample_dir)
    actual_df = reserve_df.filter(
        "line_of_business = 'All lines' AND method = 'incurred'"
    )
    expected_df = reserving.chain_ladder_no_tail(spark, sample_dir).filter(
        "measure = 'incurred'"
    )
    assert collect_sorted(actual_df, *select_exprs) == collect_sorted(
        expected_df, *select_exprs
    )


def failures(spark, marts, ledger_df):
    report_df = checks.mart_quality_report(
        marts, make_staged_df(spark, "claims", []), ledger_df
    )
    return dict(
        collect_sorted(report_df.filter("NOT passed"), "check_name", "failures")
    )


def test_small_book_fails_only_backtest_tolerance_check(spark, book, marts):
    assert failures(spark, marts, book[0]) == {"backtest_tolerance": 2}


def test_quality_checks_detect_corrupted_marts(spark, book, marts):
    auto_2022 = (
        "line_of_business = 'Auto' AND accident_year = 2022 AND development_age = 2"
    )
    corrupted_marts = marts | {
        "loss_triangle": marts["loss_triangle"]
        .filter(f"NOT ({auto_2022} AND measure = 'incurred')")
        .selectExpr(
            "* EXCEPT (incremental_amount)",
            f"IF({auto_2022}, -1, incremental_amount) AS incremental_amount",
        ),
        "development_factors": marts["development_factors"].replace(
            1.25, -1.25, "ata_factor"
        ),
        "chain_ladder_reserve": marts["chain_ladder_reserve"].replace(
            "paid", "Paid", "method"
        ),
        "reserve_backtest": marts["reserve_backtest"].filter("accident_year = 2021"),
    }
    assert failures(
        spark, corrupted_marts, book[0].filter("transaction_type != 'REOPEN'")
    ) == {
        "accepted_reserve_method": 1,
        "factors_positive": 1,
        "lines_sum_to_total": 1,
        "paid_monotone": 1,
        "triangle_complete": 1,
        "triangle_reconciles": 1,
    }


def make_claims_with_growth(growth_rate):
    """Build claims for 12 accident years with paid losses growing at ``growth_rate``.

    ``growth_rate(accident_year, year)`` is applied in every year after the accident year.
    """
    claims = []
    for accident_year in range(2014, 2026):
        history = [(accident_year, "PAYMENT", 100_000, 0)]
        paid = 100_000
        for year in range(accident_year + 1, 2026):
            history.append(
                (year, "PAYMENT", round(paid * growth_rate(accident_year, year)), 0)
            )
            paid += history[-1][2]
        claims.append(
            ("Auto", accident_year, paid * 1.105 ** (accident_year - 2014), history)
        )
    return claims


def get_plausibility_failures(spark, growth_rate):
    report_df = mart_statistical_checks(
        make_marts(*make_ledger_and_truth(spark, make_claims_with_growth(growth_rate)))
    )
    failed_df = report_df.filter(
        "NOT passed AND line_of_business = 'Auto' AND measure = 'paid'"
    )
    return collect_sorted(failed_df, "check_name", "accident_year", "from_age")


def test_statistical_checks_detect_link_ratio_outlier(spark):
    def growth_rate(accident_year, year):
        baseline_rate = 0.1 + (accident_year**2 + 3 * year**2) % 11 / 1000
        return 0.4 if (accident_year, year) == (2018, 2020) else baseline_rate

    assert get_plausibility_failures(spark, growth_rate) == [
        ("link_ratio_outlier", 2018, 2)
    ]


def test_statistical_checks_detect_calendar_year_effect(spark):
    actual = get_plausibility_failures(
        spark,
        lambda accident_year, year: 0.1 + year % 2 / 100 + accident_year % 7 / 10_000,
    )
    assert actual == [("calendar_year_effect", None, None)]


def test_calendar_year_score_matches_enumerated_null_distribution(spark, messy_dir):
    pairs = (
        connect_duckdb(messy_dir)
        .sql(load_reference_sql("development_pairs"))
        .df()
        .query("from_amount > 0")
    )
    link_ratio = pairs.to_amount / pairs.from_amount
    group_keys = [pairs.line_of_business, pairs.measure, pairs.from_age]
    median_ratio = link_ratio.groupby(group_keys).transform("median")
    pairs = pairs.assign(
        high=link_ratio > median_ratio, diagonal=pairs.accident_year + pairs.from_age
    )
    triangles = pairs[link_ratio != median_ratio].groupby(
        ["line_of_business", "measure"]
    )

    report_df = quality.mart_statistical_checks(spark, messy_dir)
    scores = report_df.filter("check_name = 'calendar_year_effect'").collect()
    assert scores and report_df.filter("passed IS NULL").isEmpty()
    for score in scores:
        deviation = variance = 0
        for _, is_high in triangles.get_group(score[1:3]).groupby("diagonal").high:
            n = len(is_high)
            minority_counts = [
                min(sum(outcome), n - sum(outcome))
                for outcome in itertools.product((0, 1), repeat=n)
            ]
            deviation += min(is_high.sum(), n - is_high.sum()) - statistics.fmean(
                minority_counts
            )
            variance += statistics.pvariance(minority_counts)
        assert score.observed == pytest.approx(deviation / variance**0.5)


def test_statistical_checks_return_no_rows_for_empty_book(spark, empty_dir):
    assert quality.mart_statistical_checks(spark, empty_dir).isEmpty()

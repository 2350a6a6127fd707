"""Validate model fits against brute-force implementations and predictions against holdout data."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from ladderbook.models import bootstrap, open_claims, rating
from ladderbook.models.distributions import settlement_time_fit
from ladderbook.models.solvers import fit_marginal_totals, fit_censored_normal
from ladderbook.operators.staging import read_staged_tables, read_staged
from ladderbook.queries import load_reference_sql, models
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    event,
    collect_sorted,
    make_staged_df,
)

LINE = "line_of_business"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(load_reference_sql(name)).df()


def fit_by_imputation(
    observed: np.ndarray, censored: np.ndarray
) -> tuple[float, float]:
    """Fit by expectation-maximisation, which is slow but independent of the solver under test."""
    mu = observed.mean()
    sigma = observed.std()
    n = len(observed) + len(censored)
    for _ in range(500):
        z = (censored - mu) / sigma
        survival = np.array([math.erfc(value / math.sqrt(2)) / 2 for value in z])
        hazard = np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi) / survival
        second_moments = mu**2 + sigma**2 + sigma * (censored + mu) * hazard
        mu = (observed.sum() + (mu + sigma * hazard).sum()) / n
        sigma = math.sqrt(((observed**2).sum() + second_moments.sum()) / n - mu**2)
    return mu, sigma


def future_development(increments: np.ndarray) -> float:
    """Return no-tail chain-ladder development from a square matrix, oldest accident year first."""
    size = len(increments)
    cumulative = increments.cumsum(axis=1)
    factors = [
        cumulative[: size - age, age].sum() / cumulative[: size - age, age - 1].sum()
        for age in range(1, size)
    ]
    return sum(
        cumulative[year, size - 1 - year] * (math.prod(factors[size - 1 - year :]) - 1)
        for year in range(size)
    )


def test_settlement_fit_matches_expectation_maximisation(spark, sample_dir):
    claims = run_reference_sql(sample_dir, "latest_claims")
    is_closed = claims.claim_status == "Closed"
    is_open = claims.claim_status.isin(["Open", "Reopened"])
    observation_end = claims.closed_date.where(is_closed, pd.Timestamp("2025-12-31"))
    days = (observation_end - claims.report_date).dt.days + 1
    fits = models.settlement_time_fit(spark, sample_dir).collect()
    assert len(fits) == 4
    for fit in fits:
        is_eligible = (claims[LINE] == fit[LINE]) & (days >= 1)
        observed, censored = (
            np.log(days[is_eligible & mask].to_numpy()) for mask in (is_closed, is_open)
        )
        assert (fit.closed_count, fit.censored_count) == (len(observed), len(censored))
        assert (fit.mu, fit.sigma) == pytest.approx(
            fit_by_imputation(observed, censored), rel=1e-9
        )
        assert fit.median_days == pytest.approx(math.exp(fit.mu))
        assert fit.mu > observed.mean()


def test_settlement_fit_uses_latest_valid_headers_and_skips_sparse_lines(spark):
    def make_claim(claim_id, status, days, **overrides):
        end = date(2025, 12, 31)
        dates = {"report_date": end - timedelta(days - 1), "closed_date": end}
        header = {
            "claim_id": claim_id,
            LINE: "Auto",
            "status": status,
            "created_at": "2026-01-02",
        }
        return header | dates | overrides

    observed = [3 * n * n for n in range(1, 11)]
    censored = [1, 90, 700]
    valid_rows = [make_claim(n, "Closed", days) for n, days in enumerate(observed)]
    valid_rows += [
        make_claim(20, "Open", 1),
        make_claim(21, "Open", 90),
        make_claim(22, "Reopened", 700),
    ]
    excluded_rows = [
        valid_rows[0],
        make_claim(1, "Open", 2000, created_at="2026-01-01"),
        make_claim(30, "closed", 5),
        make_claim(31, "Closed", 0),
        make_claim(32, "Closed", 5, closed_date=None),
        make_claim(33, "Open", 5, report_date=None),
        *(
            make_claim(40 + n, "Closed", 1 + n, line_of_business=None)
            for n in range(12)
        ),
        *(
            make_claim(60 + n, "Closed", 1 + n % 9, line_of_business="Marine")
            for n in range(12)
        ),
    ]
    fit = settlement_time_fit(
        make_staged_df(spark, "claims", valid_rows + excluded_rows), date(2025, 12, 31)
    )
    mu, sigma = fit_by_imputation(np.log(observed), np.log(censored))
    assert_same_rows(fit, [("Auto", 10, 3, mu, sigma, math.exp(mu))])


def test_censored_fit_maximises_likelihood_under_extreme_censoring():
    values = np.log([*range(1000, 1010), 30_000.0])
    observed = np.array([1.0] * 10 + [0])
    censored = np.array([0.0] * 10 + [1e6])

    def log_likelihood(mu: float, sigma: float) -> float:
        z = (values - mu) / sigma
        survival = math.erfc(z[-1] / math.sqrt(2)) / 2
        return (
            -(z[:10] ** 2).sum() / 2 - 10 * math.log(sigma) + 1e6 * math.log(survival)
        )

    mu, sigma = fit_censored_normal(values, observed, censored)
    param_grid = [
        (mu + a, sigma + b) for a in (-1e-3, 0, 1e-3) for b in (-1e-3, 0, 1e-3)
    ]
    assert max(param_grid, key=lambda params: log_likelihood(*params)) == (mu, sigma)


@pytest.mark.parametrize("book", ["sample_dir", "messy_dir"])
def test_relativities_match_marginal_totals_and_are_multiplicative(
    spark, request, book
):
    data_dir = request.getfixturevalue(book)
    cells = models.loss_ratio_relativities(spark, data_dir).toPandas()
    summary = run_reference_sql(data_dir, "portfolio_summary")
    summary = summary.dropna(subset=[LINE, "state", "experience_year"])
    assert len(cells) == (summary.earned_premium > 0).sum()

    dimensions = [LINE, "state", "experience_year"]
    fitted = cells.earned_premium.astype(float) * cells.fitted_loss_ratio
    residuals = fitted - cells.incurred_loss.astype(float)
    for dimension in dimensions:
        assert residuals.groupby(cells[dimension]).sum().abs().max() < 0.05
    positive_cells = cells[cells.fitted_loss_ratio > 0]
    design = pd.get_dummies(positive_cells[dimensions].astype(str)).to_numpy(float)
    log_ratios = np.log(positive_cells.fitted_loss_ratio.to_numpy())
    assert design @ np.linalg.lstsq(design, log_ratios)[0] == pytest.approx(
        log_ratios, abs=1e-7
    )


def test_marginal_totals_fit_converges_when_no_finite_factors_exist():
    levels = np.array([[0, 0, 1], [2, 3, 3]])
    fitted = fit_marginal_totals(
        levels, np.array([1e9, 50.0, 2e8]), np.array([7e8, 0.0, 1e8])
    )
    assert fitted == pytest.approx([0.7, 0.0, 0.5], abs=1e-7)


def test_marginal_totals_fit_is_zero_without_losses():
    fitted = fit_marginal_totals(np.array([[0, 1], [2, 2]]), np.ones(2), np.zeros(2))
    assert list(fitted) == [0, 0]


def test_bootstrap_matches_numpy_reference(spark, sample_dir):
    ledger = run_reference_sql(sample_dir, "stage_transactions")
    ledger = ledger.dropna(subset=["claim_id", "accident_year"])
    ledger = ledger[ledger.accident_year <= ledger.transaction_year]
    claim_idx, claim_ids = pd.factorize(ledger.claim_id)
    cell_idx = (
        10 * (ledger.accident_year - 2016)
        + ledger.transaction_year
        - ledger.accident_year
    )
    weights = np.random.default_rng(0).poisson(1, (3000, len(claim_ids)))

    result = models.bootstrap_reserve_range(spark, sample_dir)
    ranges = {row.measure: row for row in result.collect()}
    for measure, amount_col in (
        ("paid", "paid_amount"),
        ("incurred", "incurred_change"),
    ):
        claim_amounts = np.zeros((len(claim_ids), 100))
        np.add.at(
            claim_amounts,
            (claim_idx, cell_idx.to_numpy(int)),
            ledger[amount_col].fillna(0),
        )
        totals = [
            future_development(row.reshape(10, 10)) for row in weights @ claim_amounts
        ]
        std_error = np.std(totals)
        actual = ranges[measure]
        point_estimate = future_development(claim_amounts.sum(axis=0).reshape(10, 10))
        assert actual.point_estimate == pytest.approx(point_estimate, rel=1e-9)
        assert actual.mean_estimate == pytest.approx(
            np.mean(totals), abs=0.3 * std_error
        )
        assert actual.standard_error == pytest.approx(std_error, rel=0.2)
        percentiles = np.percentile(totals, [5, 95])
        assert (actual.p05, actual.p95) == pytest.approx(
            percentiles, abs=0.6 * std_error
        )


def test_bootstrap_weights_are_per_claim_with_unit_mean_and_variance(spark):
    """Claim 1 sets the development factor to 2 and claim 2 has 100 paid, so each replicate equals
    100 times claim 2's weight, or 0 when claim 1's weight is 0."""
    rows = [
        event(1, 1, "2024-03-01", paid=50.0),
        event(2, 1, "2025-03-01", paid=50.0, accident_year=2024),
        *[event(3, 2, "2025-03-01", paid=50.0)] * 2,
        event(4, None, "2025-03-01", paid=9e6),
        event(5, 2, "2026-01-01", paid=9e6, accident_year=2025),
        event(6, 2, "2025-03-01", paid=9e6, accident_year=None),
        event(7, 2, "2025-03-01", paid=None),
    ]
    ledger = make_staged_df(spark, "claim_transactions", rows)
    actual = bootstrap.bootstrap_reserve_range(ledger, 2025, replicates=20_000).first()
    p_sampled = 1 - math.exp(-1)
    assert (actual.point_estimate, actual.p05) == (100, 0)
    assert actual.mean_estimate == pytest.approx(100 * p_sampled, rel=0.04)
    assert actual.standard_error == pytest.approx(
        100 * math.sqrt(2 * p_sampled - p_sampled**2), rel=0.04
    )


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, sample_dir):
    ledger = read_staged(spark, sample_dir, "claim_transactions")

    def run_bootstrap(df, seed):
        return bootstrap.bootstrap_reserve_range(df, 2025, replicates=20, seed=seed)

    baseline = collect_sorted(run_bootstrap(ledger, 1))
    assert_same_rows(run_bootstrap(ledger.repartition(7), 1), baseline)
    assert collect_sorted(run_bootstrap(ledger, 2)) != baseline


def test_frequency_model_outperforms_flat_rate_on_holdout_year(spark, large_dir):
    experience = run_reference_sql(large_dir, "claim_experience")
    scored = models.claim_frequency_model(spark, large_dir).toPandas().merge(experience)
    assert len(scored) == (experience.days > 0).sum()
    assert (scored.exposure_days == scored.days).all()
    assert (scored.actual_claims == scored.claims).all()

    train_set = experience[experience.earlier <= 200]
    eval_set = scored[scored.earlier <= 200]

    def poisson_deviance(expected: pd.Series) -> float:
        y = eval_set.claims
        return 2 * (y * np.log(y.clip(lower=1) / expected) - y + expected).sum()

    baseline = eval_set.days * train_set.earlier.sum() / train_set.days_before.sum()
    assert poisson_deviance(eval_set.expected_claims) < 0.9 * poisson_deviance(baseline)
    fleet = scored[scored.earlier > 200]
    assert list(fleet.expected_claims) == pytest.approx(list(fleet.claims), rel=0.25)


def test_frequency_model_has_no_leakage_from_prediction_year(spark, sample_dir):
    policies, claims = read_staged_tables(spark, sample_dir, "policies", "claims")

    def predict(known_claims):
        return rating.claim_frequency_model(policies, known_claims, 2025).drop(
            "actual_claims"
        )

    assert_same_rows(
        predict(claims.where("year(accident_date) < 2025")),
        collect_sorted(predict(claims)),
    )


def test_lapse_model_outperforms_base_rate_on_holdout_year(spark, large_dir):
    curves = run_reference_sql(large_dir, "policy_persistency")
    year = curves.cohort_year + curves.anniversary
    base_rate = (
        1 - curves.renewed[year < 2025].sum() / curves.at_risk[year < 2025].sum()
    )
    scored = models.lapse_model(spark, large_dir).toPandas()
    assert len(scored) == curves.at_risk[year == 2025].sum()
    assert (~scored.lapsed).sum() == curves.renewed[year == 2025].sum()

    def log_loss(probability) -> float:
        return -np.log(np.where(scored.lapsed, probability, 1 - probability)).mean()

    assert log_loss(scored.lapse_probability) < 0.95 * log_loss(base_rate)


def test_lapse_model_has_no_leakage_from_prediction_year(spark, sample_dir):
    policies = read_staged(spark, sample_dir, "policies")
    lapsed_in_2025 = "(is_lapsed AND year(effective_date) + active_years = 2025 AND active_years > 0)"
    all_renewed = policies.selectExpr(
        "* EXCEPT (active_years, is_lapsed)",
        f"IF({lapsed_in_2025}, active_years + 1, active_years) AS active_years",
        f"IF({lapsed_in_2025}, false, is_lapsed) AS is_lapsed",
    )
    expected = collect_sorted(rating.lapse_model(policies, 2025).drop("lapsed"))
    assert_same_rows(rating.lapse_model(all_renewed, 2025).drop("lapsed"), expected)


def test_open_claim_model_outperforms_case_estimates(spark, large_dir):
    scored = models.open_claim_ultimate_model(spark, large_dir).toPandas().astype(float)
    eval_set = scored[(scored.true_ultimate_loss > 0) & (scored.incurred_to_date > 0)]

    def mean_abs_log_error(estimate: pd.Series) -> float:
        return np.log(estimate / eval_set.true_ultimate_loss).abs().mean()

    assert len(eval_set) > 2000
    assert mean_abs_log_error(eval_set.predicted_ultimate) < 0.75 * mean_abs_log_error(
        eval_set.incurred_to_date
    )


def test_open_claim_model_falls_back_to_case_estimate_without_closed_claims(spark):
    header = {"status": "Open", "created_at": "2025-01-01"}
    claims = make_staged_df(
        spark, "claims", [header | {"claim_id": 1}, header | {"claim_id": 2}]
    )
    ledger = make_staged_df(
        spark, "claim_transactions", [event(1, 1, "2025-03-01", "OPEN", 0.0, 800.0)]
    )
    predictions = open_claims.open_claim_ultimates(claims, ledger)
    assert collect_sorted(predictions, "claim_id", "predicted_ultimate") == [
        (1, 800.0),
        (2, 0.01),
    ]


def test_lapse_probability_defaults_to_one_half_without_history(spark):
    policy = {"effective_date": date(2024, 5, 1), "active_years": 2, "is_lapsed": False}
    policies = make_staged_df(
        spark, "policies", [policy | {"policy_id": 1, "created_at": "2025-06-01"}]
    )
    assert collect_sorted(rating.lapse_model(policies, 2025)) == [(1, 1, False, 0.5)]


@pytest.mark.parametrize(
    "query",
    [
        models.bootstrap_reserve_range,
        models.settlement_time_fit,
        models.loss_ratio_relativities,
        models.claim_frequency_model,
        models.lapse_model,
        models.open_claim_ultimate_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

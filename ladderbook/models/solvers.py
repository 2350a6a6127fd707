"""Maximum-likelihood solvers that run inside Spark tasks on small, pre-aggregated tables."""

import math
import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 200
_MAX_HALVINGS = 40


def fit_censored_normal(
    values: np.ndarray, observed: np.ndarray, censored: np.ndarray
) -> tuple[float, float]:
    """Estimate the mean and standard deviation of a normal distribution from counts per value.

    ``censored`` counts right-censored observations, known only to exceed the value. Uses Newton's
    method on ``(mu / sigma, 1 / sigma)``, in which the log-likelihood is concave (Olsen, 1978).
    """
    centre = np.average(values, weights=observed)
    scale = math.sqrt(np.average((values - centre) ** 2, weights=observed + censored))
    design = np.stack([-np.ones_like(values), (values - centre) / scale])
    n = observed.sum()

    def log_likelihood(params: np.ndarray) -> float:
        if params[1] <= 0:
            return -math.inf
        z = params @ design
        return (
            n * math.log(params[1]) - observed @ z**2 / 2 + censored @ _log_survival(z)
        )

    params = np.array([0.0, 1.0])
    for _ in range(_MAX_STEPS):
        z = params @ design
        hazard = np.exp(-(z**2) / 2 - _log_survival(z)) / math.sqrt(2 * math.pi)
        gradient = np.array([0, n / params[1]]) - design @ (
            observed * z + censored * hazard
        )
        neg_hessian = (
            design * (observed + censored * hazard * (hazard - z))
        ) @ design.T
        neg_hessian[1, 1] += n / params[1] ** 2
        step = np.linalg.solve(neg_hessian, gradient)
        current_loglik = log_likelihood(params)
        for _ in range(_MAX_HALVINGS):
            if log_likelihood(params + step) >= current_loglik - 1e-12 * abs(
                current_loglik
            ):
                break
            step /= 2
        params += step
        if np.abs(step).max() <= 1e-12 * np.abs(params).max():
            return float(centre + scale * params[0] / params[1]), float(
                scale / params[1]
            )
    raise ArithmeticError(f"the censored fit did not converge in {_MAX_STEPS} steps")


def fit_marginal_totals(
    levels: np.ndarray, weight: np.ndarray, amount: np.ndarray
) -> np.ndarray:
    """Fit one factor per level to match the marginal totals, and return their product per cell.

    ``levels`` has one row per dimension holding each cell's level index; indices must not overlap
    between rows. Matching the totals is equivalent to maximising a Poisson likelihood. Newton's
    method is used because iterative proportional fitting would need millions of iterations when
    some cells converge to zero.
    """
    num_levels = levels.max() + 1

    def sum_by_level(cell_values: np.ndarray) -> np.ndarray:
        return sum(np.bincount(row, cell_values, num_levels) for row in levels)

    has_positive_marginals = (sum_by_level(amount) > 0)[levels].all(axis=0)
    rates = np.where(has_positive_marginals, amount.sum() / weight.sum(), 0.0)
    for _ in range(_MAX_STEPS):
        fitted = weight * rates
        neg_hessian = np.zeros((num_levels, num_levels))
        np.add.at(neg_hessian, (levels[:, None], levels[None, :]), fitted)
        scale = np.sqrt(
            np.where(neg_hessian.diagonal() > 0, neg_hessian.diagonal(), 1.0)
        )
        solution, *_ = np.linalg.lstsq(
            neg_hessian / np.outer(scale, scale),
            sum_by_level(amount - fitted) / scale,
            rcond=1e-14,
        )
        step = np.where(
            has_positive_marginals, (solution / scale)[levels].sum(axis=0), 0.0
        )
        # Limiting each cell's growth to a factor of e ensures the step increases the likelihood.
        delta = rates * np.expm1(step / max(step.max(), 1.0))
        rates += delta
        if np.all(np.abs(delta) <= 1e-10 * rates + 1e-16):
            return rates
    raise ArithmeticError(f"the factors did not converge in {_MAX_STEPS} steps")


def _log_survival(z: np.ndarray) -> np.ndarray:
    """Return the log survival function of the standard normal distribution.

    Uses an asymptotic series for large ``z`` to avoid underflow.
    """
    tail_z = np.maximum(z, 30.0)
    series = -(tail_z**2) / 2 - np.log(tail_z * math.sqrt(2 * math.pi))
    series += np.log1p(-1 / tail_z**2 + 3 / tail_z**4 - 15 / tail_z**6)
    tail_prob = np.array(
        [math.erfc(min(abs(value), 30.0) / math.sqrt(2)) / 2 for value in z]
    )
    return np.select(
        [z > 30.0, z > 0], [series, np.log(tail_prob)], np.log1p(-tail_prob)
    )

"""Bootstrap intervals for the chain-ladder estimate, using claim-level resampling."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from ladderbook.functions import exprs
from ladderbook.operators.factors import project_without_tail
from ladderbook.operators.triangles import development_cells, stack_measures

# The probability that a Poisson(1) sample exceeds this is below double precision.
_MAX_WEIGHT = 17


def bootstrap_reserve_range(
    ledger: DataFrame, valuation_year: int, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate each measure's future development, excluding the tail, with bootstrap statistics.

    Each replicate gives every claim a Poisson weight derived from a hash of the claim, replicate
    and ``seed``, so weights are deterministic across task retries and repartitioning. All
    replicates come from one pass over per-claim cells and are aggregated to triangles before the
    shuffle.
    """
    claim_cells = development_cells(
        ledger.filter(f"claim_id IS NOT NULL AND transaction_year <= {valuation_year}"),
        ["claim_id"],
    )
    poisson_weight = _poisson_inverse_cdf(f"xxhash64({seed}L, claim_id, replicate)")
    # Replicate 0 is the original sample and provides the point estimate.
    weighted_cells = (
        claim_cells.selectExpr("*", f"explode(sequence(0, {replicates})) AS replicate")
        .selectExpr("*", f"IF(replicate = 0, 1, {poisson_weight}) AS weight")
        .selectExpr(
            "replicate",
            "accident_year",
            "transaction_year",
            "weight * paid_cents AS paid_cents",
            "weight * incurred_cents AS incurred_cents",
        )
    )
    replicate_cells = development_cells(weighted_cells, ["replicate"])
    cells = stack_measures(replicate_cells, ["replicate", "accident_year"])
    projected = project_without_tail(
        cells.withColumnRenamed("amount_cents", "amount"),
        ["measure", "replicate"],
        valuation_year,
    )
    return (
        projected.groupBy("measure", "replicate")
        .agg(*exprs("sum(latest / 100 * (cdf_to_ultimate - 1)) AS estimate"))
        .selectExpr("*", "IF(replicate > 0, estimate, NULL) AS resampled")
        .groupBy("measure")
        .agg(
            *exprs(
                "min_by(estimate, replicate) AS point_estimate",
                "avg(resampled) AS mean_estimate",
                "stddev_samp(resampled) AS standard_error",
                "percentile(resampled, 0.05) AS p05",
                "percentile(resampled, 0.95) AS p95",
            )
        )
    )


def _poisson_inverse_cdf(uniform_long: str) -> str:
    """Build a SQL expression mapping a uniform 64-bit integer to Poisson(1) by the inverse CDF."""
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_MAX_WEIGHT))
    when_clauses = " ".join(
        f"WHEN {uniform_long} < {int((cumulative_prob - 0.5) * 2**64)}L THEN {count}"
        for count, cumulative_prob in enumerate(accumulate(pmf))
    )
    return f"CASE {when_clauses} ELSE {_MAX_WEIGHT} END"

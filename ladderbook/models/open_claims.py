"""Claim-level reserving: predict ultimate losses of open claims from closed-claim development."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ladderbook.functions import dollars, exprs, literal, month_index, total
from ladderbook.models.rating import CATEGORIES
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize

# Case estimate error comes entirely from the outstanding reserve and shrinks with it. It varies by
# line and state, and is indicated by the drift from the opening estimate: drift that appears
# earlier in a claim's development implies more future drift.
_FORMULA = """log_error ~ reserved + line:reserved + line:uncertain + region:uncertain
    + drift:reserved + drift:uncertain + drift_ahead"""

# Clip log ratios to this bound so that a bad ledger row cannot dominate the fit.
_MAX_LOG_RATIO = 2.0
_GRID_STEP = 0.02


def open_claim_ultimates(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the paid, incurred and predicted ultimate loss of each open or reopened claim.

    Training examples are the month-end snapshots at which now-closed claims still had a reserve,
    labelled with the log ratio of final paid to incurred at the time. Claims with nothing incurred
    use the examples' geometric mean severity. With no training data, the case estimates are used.
    """
    snapshots = materialize(_examples_and_open_claims(claims, ledger))
    open_claims = _with_derived_features(snapshots.filter("NOT is_example"))

    # Bin the features and aggregate examples per bin to bound the size of the training set.
    bins = [
        f"rint({c} / {_GRID_STEP}) * {_GRID_STEP} AS {c}" for c in ("reserved", "drift")
    ]
    agg_exprs = (
        "count(*) AS examples",
        "avg(log_error) AS log_error",
        "sum(log_size) AS sizes",
    )
    training_cells = materialize(
        snapshots.filter("is_example")
        .groupBy(*exprs("line", "region", *bins))
        .agg(*exprs(*agg_exprs))
    )
    (geomean_severity,) = training_cells.selectExpr(
        "exp(sum(sizes) / sum(examples))"
    ).first()

    ultimate_expr = "incurred"
    if geomean_severity is not None:
        regression = LinearRegression(
            weightCol="examples", solver="normal", regParam=1e-6, standardization=False
        )
        pipeline = Pipeline(
            stages=[RFormula(formula=_FORMULA, handleInvalid="keep"), regression]
        )
        open_claims = pipeline.fit(_with_derived_features(training_cells)).transform(
            open_claims
        )
        adjusted_incurred = f"incurred * exp({_clip_log_ratio('prediction')})"
        ultimate_expr = (
            f"IF(incurred > 0, {adjusted_incurred}, {literal(geomean_severity)})"
        )
    return open_claims.selectExpr(
        "claim_id",
        f"{dollars('paid')} AS paid_to_date",
        f"{dollars('incurred')} AS incurred_to_date",
        f"greatest({ultimate_expr}, paid, 1) / 100 AS predicted_ultimate",
    )


def with_true_ultimate(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join each claim's true ultimate loss to its prediction for evaluation."""
    true_losses = get_latest_records(ground_truth, "claim_id").selectExpr(
        "claim_id", "ultimate_loss AS true_ultimate_loss"
    )
    return predictions.join(true_losses, "claim_id", "left")


def _examples_and_open_claims(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return historical snapshots of closed claims and the latest snapshot of each open claim."""
    headers = get_latest_records(claims, "claim_id").selectExpr(
        "claim_id", "claim_status", *CATEGORIES
    )
    is_example = """claim_status = 'Closed' AND NOT is_latest
        AND paid >= 0 AND incurred > paid AND final_paid > 0"""
    is_open = "claim_status IN ('Open', 'Reopened') AND coalesce(is_latest, true)"
    return (
        headers.join(_month_end_positions(ledger), "claim_id", "left")
        .filter(f"({is_example}) OR ({is_open})")
        .selectExpr(
            "claim_id",
            "claim_status = 'Closed' AS is_example",
            "line",
            "region",
            "coalesce(paid, 0) AS paid",
            "coalesce(incurred, 0) AS incurred",
            "least(greatest(1 - try_divide(paid, incurred), 0D), 1D) AS reserved",
            f"{_log_ratio('incurred', 'opening')} AS drift",
            f"{_log_ratio('final_paid', 'incurred')} AS log_error",
            "ln(final_paid) AS log_size",
        )
    )


def _with_derived_features(df: DataFrame) -> DataFrame:
    uncertainty = "power(reserved, 2)"
    future_drift = _clip_log_ratio(f"drift * {uncertainty} / (1.05 - {uncertainty})")
    return df.selectExpr(
        "*", f"{uncertainty} AS uncertain", f"{future_drift} AS drift_ahead"
    )


def _month_end_positions(ledger: DataFrame) -> DataFrame:
    """Return each claim's cumulative amounts in cents at the end of each month with transactions.

    Aggregating first limits each claim's window partition to one row per month.
    """
    running_window = "OVER (PARTITION BY claim_id ORDER BY month)"
    claim_window = "OVER (PARTITION BY claim_id)"
    return (
        ledger.filter("claim_id IS NOT NULL")
        .groupBy(*exprs("claim_id", f"{month_index('transaction_date')} AS month"))
        .agg(
            *exprs(
                f"{total('paid_cents')} AS paid_cents",
                f"{total('incurred_cents')} AS incurred_cents",
                "sum(IF(transaction_type = 'OPEN', incurred_cents, NULL)) AS opening_cents",
            )
        )
        .selectExpr(
            "claim_id",
            f"sum(paid_cents) {running_window} AS paid",
            f"sum(incurred_cents) {running_window} AS incurred",
            f"sum(opening_cents) {running_window} AS opening",
            f"sum(paid_cents) {claim_window} AS final_paid",
            f"month = max(month) {claim_window} AS is_latest",
        )
    )


def _log_ratio(numerator: str, denominator: str) -> str:
    return _clip_log_ratio(f"coalesce(ln(try_divide({numerator}, {denominator})), 0D)")


def _clip_log_ratio(log_ratio: str) -> str:
    return f"least(greatest({log_ratio}, -{_MAX_LOG_RATIO}D), {_MAX_LOG_RATIO}D)"

"""Multiplicative loss ratio relativities by line, state and year (Bailey's minimum bias method)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import dollars
from ladderbook.models.solvers import fit_marginal_totals
from ladderbook.sources.schemas import to_ddl

_DIMENSIONS = (LINE, "state", "experience_year")
_NEGLIGIBLE_RATIO = 1e-6


def loss_ratio_relativities(cells: DataFrame) -> DataFrame:
    """Smooth the loss ratios of experience cells, pooling related cells to stabilise sparse ones.

    Fitted losses match the observed marginal totals for each line, state and year. The factors are
    solved jointly in a single task. Its input has one row per line, state and year: a few hundred
    rows, regardless of the number of underlying premiums and claims.
    """
    is_valid = f"{LINE} IS NOT NULL AND state IS NOT NULL AND earned_cents > 0"
    valid_cells = cells.where(is_valid).selectExpr(
        *_DIMENSIONS, "earned_cents", "greatest(incurred_cents, 0) AS loss_cents"
    )

    def fit_loss_ratios(pdf: pd.DataFrame) -> pd.DataFrame:
        codes = [
            pd.factorize(pdf[name], use_na_sentinel=False)[0] for name in _DIMENSIONS
        ]
        offsets = np.cumsum([0] + [code.max() + 1 for code in codes[:-1]])
        premium, loss = pdf[["earned_cents", "loss_cents"]].to_numpy(float).T
        return pdf.assign(
            fitted=fit_marginal_totals(codes + offsets[:, None], premium, loss)
        )

    return (
        valid_cells.groupBy()
        .applyInPandas(
            fit_loss_ratios, to_ddl(dict(valid_cells.dtypes) | {"fitted": "double"})
        )
        .selectExpr(
            *_DIMENSIONS,
            f"{dollars('earned_cents')} AS earned_premium",
            f"{dollars('loss_cents')} AS incurred_loss",
            f"IF(fitted < {_NEGLIGIBLE_RATIO}, 0D, fitted) AS fitted_loss_ratio",
        )
    )

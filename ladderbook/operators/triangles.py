"""Loss triangles: paid and incurred loss development for each accident period.

:func:`development_cells` is the only step that reads the ledger. It returns one row per segment,
accident year and transaction year, so the cost of later steps is independent of the ledger size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ladderbook.domain import ALL_LINES, BY_LINE, LINE
from ladderbook.functions import (
    dollars,
    exprs,
    listed,
    literal,
    literal_rows,
    month_index,
    month_start,
    total,
)
from ladderbook.operators.versions import get_latest_records
from ladderbook.session import materialize

_CELL_KEYS = ("accident_year", "transaction_year")
_SUM_EXPRS = ("sum(paid_cents) AS paid_cents", "sum(incurred_cents) AS incurred_cents")


def development_cells(
    ledger: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Sum paid and incurred cents by segment, accident year and transaction year.

    The output keeps the ledger's column names, so this can also re-aggregate a union of cells.
    """
    return ledger.groupBy(*segments, *_CELL_KEYS).agg(*exprs(*_SUM_EXPRS))


def aggregate_cells_by_state(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate development cells by line and the state on each claim's latest header.

    The ledger is pre-aggregated by claim, so a claim with many transactions does not skew the join.
    """
    states = get_latest_records(
        claims.select("claim_id", "state", "created_at"), "claim_id"
    )
    claim_cells = development_cells(
        ledger.filter(f"{LINE} IS NOT NULL"), ["claim_id", LINE]
    )
    cells_with_state = claim_cells.join(states.filter("state IS NOT NULL"), "claim_id")
    return development_cells(cells_with_state, [LINE, "state"])


def valuation_bounds(cells: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the triangle's bounds: the first accident year and the last transaction year."""
    return cells.groupBy(*group_by).agg(
        *exprs(
            "min(accident_year) AS first_accident_year",
            "max(transaction_year) AS valuation_year",
        )
    )


def with_bounds(cells: DataFrame, valuation_year: int | None = None) -> DataFrame:
    """Add the book-wide bounds to every cell, so that all segments have the same shape.

    An explicit ``valuation_year`` filters out later cells and applies even if that year has no
    transactions. The bounds are computed eagerly, so ``cells`` should be materialized or stored.
    """
    overrides = {}
    if valuation_year is not None:
        cells = cells.filter(f"transaction_year <= {valuation_year}")
        overrides = {"valuation_year": valuation_year}
    bounds = valuation_bounds(cells).first().asDict() | overrides
    return cells.selectExpr(
        "*", *(f"int({literal(year)}) AS {c}" for c, year in bounds.items())
    )


def build_year_end_snapshots(cells: DataFrame) -> DataFrame:
    """Return the cells booked as of each ``year_end``, with the bounds as of that year end.

    Only transaction years present in ``cells`` get a snapshot. ``cells`` should be materialized.
    """
    first_years, snapshot_bounds = [], []
    for year, first_year, _ in sorted(
        valuation_bounds(cells, ["transaction_year"]).collect()
    ):
        if first_year is not None:
            first_years.append(first_year)
        if first_years:
            snapshot_bounds.append((year, min(first_years), year))
    year_ends = literal_rows(
        snapshot_bounds, "year_end INT, first_accident_year INT, valuation_year INT"
    )
    return cells.selectExpr("*", year_ends).filter("transaction_year <= year_end")


def with_all_lines_total(cells: DataFrame) -> DataFrame:
    """Add an all-lines copy of each cell. Amounts with a null line count only in that total."""
    amount_cols = ("paid_cents", "incurred_cents")
    other_cols = [name for name in cells.columns if name not in (LINE, *amount_cols)]
    return cells.selectExpr(
        f"explode(array({LINE}, {literal(ALL_LINES)})) AS {LINE}",
        *other_cols,
        *amount_cols,
    ).selectExpr(
        LINE,
        *other_cols,
        *(f"IF({LINE} IS NULL, 0, {name}) AS {name}" for name in amount_cols),
    )


def build_development_spine(
    cells: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Generate the full set of triangle cells per segment from the bounds columns of ``cells``.

    Without the spine, a settled year would have no cells at later ages and would be excluded from
    the development factors for those ages.
    """
    return (
        cells.select(*segments, "first_accident_year", "valuation_year")
        .filter("first_accident_year <= valuation_year")
        .distinct()
        .selectExpr(
            *segments,
            "valuation_year",
            "explode(sequence(first_accident_year, valuation_year)) AS accident_year",
        )
        .selectExpr(
            "*", "explode(sequence(accident_year, valuation_year)) AS transaction_year"
        )
    )


def stack_measures(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each ledger row or cell into paid and incurred rows, adding the development age."""
    return df.selectExpr(
        *id_cols,
        "transaction_year - accident_year + 1 AS development_age",
        "stack(2, 'paid', paid_cents, 'incurred', incurred_cents) AS (measure, amount_cents)",
    )


def build_claim_development(
    cells: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Return incremental amounts in long format, filling missing cells with zero."""
    group_keys = [*segments, "valuation_year", *_CELL_KEYS]
    # Each segment's triangle is small. Repartition by segment so that the downstream running sums
    # and factors need no further shuffle.
    dense_cells = (
        cells.filter("accident_year <= transaction_year")
        .unionByName(build_development_spine(cells, segments), allowMissingColumns=True)
        .repartition(*segments or [1])
        .groupBy(*group_keys)
        .agg(*exprs(*_SUM_EXPRS))
    )
    return stack_measures(dense_cells, group_keys).selectExpr(
        *segments,
        "measure",
        "accident_year",
        "development_age",
        "transaction_year AS calendar_year",
        f"{dollars('coalesce(amount_cents, 0)')} AS incremental_amount",
        "valuation_year",
    )


def loss_triangle(
    development: DataFrame, segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Compute running totals of :func:`build_claim_development` by age for each accident year."""
    partition_keys = listed([*segments, "measure", "accident_year"])
    window_spec = f"PARTITION BY {partition_keys} ORDER BY development_age"
    return development.selectExpr(
        *segments,
        "measure",
        "accident_year",
        "development_age",
        "12 * development_age AS development_months",
        "calendar_year",
        "incremental_amount",
        f"CAST(sum(incremental_amount) OVER ({window_spec}) AS DECIMAL(18,2)) AS cumulative_amount",
        "calendar_year = valuation_year AS is_latest_diagonal",
        "valuation_year",
    )


def triangle_from_cells(
    cells: DataFrame,
    segments: Sequence[str] = BY_LINE,
    valuation_year: int | None = None,
) -> DataFrame:
    """Build a triangle for each segment from materialized or stored cells.

    Segmenting by line also adds an all-lines total. Empty ``segments`` yields one triangle for the
    whole book. ``valuation_year`` defaults to the latest transaction year.
    """
    bounded_cells = with_bounds(cells, valuation_year)
    if LINE in segments:
        bounded_cells = with_all_lines_total(bounded_cells)
    return loss_triangle(build_claim_development(bounded_cells, segments), segments)


def triangle_from_ledger(
    ledger: DataFrame,
    segments: Sequence[str] = BY_LINE,
    valuation_year: int | None = None,
) -> DataFrame:
    """Build triangles from a staged ledger using :func:`triangle_from_cells`.

    The ledger is scanned once, eagerly. Actions on the result do not rescan it.
    """
    return triangle_from_cells(
        materialize(development_cells(ledger, segments)), segments, valuation_year
    )


def pivot_triangle(
    triangle: DataFrame, ages: Sequence[int], segments: Sequence[str] = BY_LINE
) -> DataFrame:
    """Pivot to accident years as rows and ``ages`` as columns. Future cells are null, not 0."""
    conditions = {f"age_{age}": f"development_age = {age}" for age in ages}
    conditions["latest_amount"] = "is_latest_diagonal"
    return triangle.groupBy(*segments, "measure", "accident_year").agg(
        *exprs(
            *(
                f"max(IF({cond}, cumulative_amount, NULL)) AS {c}"
                for c, cond in conditions.items()
            )
        )
    )


def quarterly_triangle(
    ledger: DataFrame, claims: DataFrame, valuation: date
) -> DataFrame:
    """Build triangles by accident and development quarter, for reserving between year ends.

    The line and accident date come from each claim's latest header.
    """

    def quarter_index(date_expr: str) -> str:
        return f"CAST({month_index(date_expr)} DIV 3 AS INT)"

    headers = get_latest_records(claims, "claim_id").select(
        "claim_id", LINE, "accident_date"
    )
    cells = (
        ledger.filter(f"transaction_date <= {literal(valuation)}")
        .groupBy(*exprs("claim_id", f"{quarter_index('transaction_date')} AS booked"))
        .agg(*exprs(*_SUM_EXPRS))
        .join(headers, "claim_id")
        .groupBy(*exprs(LINE, f"{quarter_index('accident_date')} AS origin", "booked"))
        .agg(*exprs(*_SUM_EXPRS))
        .filter("origin <= booked")
    )
    # A cell contributes to its booking quarter and all later ones. Earlier quarters get a zero row.
    return (
        cells.selectExpr(
            "*",
            f"explode(sequence(origin, {quarter_index(literal(valuation))})) AS shown",
        )
        .groupBy(
            *exprs(
                LINE,
                f"{month_start('3 * origin')} AS accident_quarter",
                "shown - origin + 1 AS development_quarter",
            )
        )
        .agg(
            *exprs(
                f"{dollars(total('paid_cents', 'booked = shown'))} AS incremental_paid",
                f"{dollars(total('incurred_cents', 'booked = shown'))} AS incremental_incurred",
                f"{dollars(total('paid_cents', 'booked <= shown'))} AS cumulative_paid",
                f"{dollars(total('incurred_cents', 'booked <= shown'))} AS cumulative_incurred",
            )
        )
    )

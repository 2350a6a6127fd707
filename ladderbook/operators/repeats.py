"""Duplicate ID detection for large tables, in bounded memory.

Nearly all IDs are unique, so counting by ID needs about one group per row. Integer IDs are instead
tracked in bitmaps of 64 consecutive values, and only those with more rows than set bits are decoded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from ladderbook.functions import exprs
from ladderbook.operators.rows import dealt_by


def id_bitmap_exprs(rows: DataFrame, key: str) -> tuple[str, str]:
    """Return SQL expressions for the bitmap block of ``key`` and its bitmask within that block.

    Each non-integer ID gets its own block. Both expressions are null for a null ID.
    """
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return key, f"IF({key} IS NULL, NULL, 1L)"
    return f"shiftright(bigint({key}), 6)", f"shiftleft(1L, int({key} & 63))"


def max_groups_expr(rows: DataFrame, key: str) -> str:
    """Return a SQL aggregate for the maximum group count in :func:`find_duplicate_candidates`."""
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return f"count({key})"
    min_block, max_block = (
        f"shiftright(bigint({agg}({key})), 6)" for agg in ("min", "max")
    )
    return f"least(count({key}), {max_block} - {min_block} + 1)"


def find_duplicate_candidates(
    rows: DataFrame, key: str, groups: int | None = None
) -> DataFrame:
    """Return the distinct non-null values of ``key`` that may be duplicated.

    Every duplicate is included, but an exact check must follow: false positives are possible for
    IDs that share a block with an ID occurring more than twice. ``groups`` is the evaluated result
    of :func:`max_groups_expr`; pass it if already known to avoid a scan.
    """
    ids = rows.selectExpr(f"{key} AS id").filter("id IS NOT NULL")
    if groups is None:
        (groups,) = ids.selectExpr(max_groups_expr(ids, "id")).first()
    id_type = ids.schema["id"].dataType
    if not isinstance(id_type, IntegralType):
        id_counts = dealt_by(ids, "id", groups).groupBy("id").count()
        return id_counts.filter("count > 1").selectExpr(f"id AS {key}")

    block_expr, bitmask_expr = id_bitmap_exprs(ids, "id")
    bitmasks = ids.selectExpr(f"{block_expr} AS block", f"{bitmask_expr} AS mark")
    # If one extra row per even-count ID accounts for all rows, no other ID is duplicated.
    has_only_pairs = "row_count = bit_count(seen) + bit_count(seen ^ odd)"
    return (
        dealt_by(bitmasks, "block", groups)
        .groupBy("block")
        .agg(
            *exprs(
                "count(*) AS row_count", "bit_or(mark) AS seen", "bit_xor(mark) AS odd"
            )
        )
        .filter("row_count > bit_count(seen)")
        .selectExpr("block", f"IF({has_only_pairs}, seen ^ odd, seen) AS suspects")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("getbit(suspects, place) = 1")
        .selectExpr(
            f"CAST(shiftleft(block, 6) + place AS {id_type.simpleString()}) AS {key}"
        )
    )

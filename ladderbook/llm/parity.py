"""Bitmap filter that prunes candidate pairs in set similarity joins with no false negatives.

Each element flips one bit of its set's bitmap. Shared elements cancel when two bitmaps are XORed,
so each differing bit implies an element found in only one set (Sandes, Teodoro and Melo, 2020).
"""

from pyspark.sql import DataFrame

from ladderbook.functions import exprs, listed

_BITMAP_WORDS = 16


def parity_bitmaps(sets: DataFrame) -> DataFrame:
    """Compute ``set_size`` and ``bitmap`` per ``node`` from its distinct 64-bit ``shingles``."""
    word_exprs = (f"bit_xor(IF(word = {i}, bit, 0L))" for i in range(_BITMAP_WORDS))
    return (
        sets.selectExpr("node", "explode_outer(shingles) AS shingle")
        .selectExpr(
            "node",
            f"shingle & {_BITMAP_WORDS - 1} AS word",
            "shiftleft(1L, int(shiftrightunsigned(shingle, 58))) AS bit",
        )
        .groupBy("node")
        .agg(*exprs("count(bit) AS set_size", f"array({listed(word_exprs)}) AS bitmap"))
    )


def may_reach_similarity(threshold_percent: int) -> str:
    """Build a SQL predicate that prefilters pairs ``x`` and ``y`` by set size and bitmap.

    It holds for every pair that meets the Jaccard similarity threshold, with few false positives.
    """
    hamming_distance = " + ".join(
        f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    return " AND ".join(
        f"{100 + threshold_percent} * ({min_difference}) <= {100 - threshold_percent} * (x.set_size + y.set_size)"
        for min_difference in ("abs(x.set_size - y.set_size)", hamming_distance)
    )

"""Bloom filters for selective key lookups in a large table without shuffling it.

The filter is stored as a small DataFrame of 64-bit words. It is capped at ``MAX_WORDS`` rows, so it
can be broadcast for any number of keys. The false positive rate is about 1% at 20 million keys and
rises beyond that, so matches must be confirmed by an exact check. When ``key_count`` is given, the
filter uses only as many words as that rate requires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs

MAX_WORDS = 1 << 22

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 5


def build_bloom_filter(
    rows: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Build a Bloom filter on ``key``, which may be several comma-separated expressions."""
    word_index, mask = _bloom_position(key, key_count)
    return rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        *exprs(f"bit_or({mask}) AS _bits")
    )


def flag_matches(
    rows: DataFrame, key: str, keys: DataFrame, name: str, key_count: int | None = None
) -> DataFrame:
    """Add a boolean column ``name`` that is true where ``key`` matches the Bloom filter ``keys``.

    Occasional false positives are possible.
    """
    word_index, mask = _bloom_position(key, key_count)
    return rows.join(
        F.broadcast(keys), F.expr(f"{word_index} = _word"), "left"
    ).selectExpr(
        "* EXCEPT (_word, _bits)", f"({mask}) & ~coalesce(_bits, 0L) = 0 AS {name}"
    )


def likely_matches(
    rows: DataFrame, wanted: DataFrame, key: str, key_count: int | None = None
) -> DataFrame:
    """Return all ``rows`` whose ``key`` occurs in ``wanted``, plus any false positives."""
    flagged = flag_matches(
        rows, key, build_bloom_filter(wanted, key, key_count), "_matches", key_count
    )
    return flagged.filter("_matches").drop("_matches")


def bloom_semi_join(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Semi join ``rows`` to ``wanted`` on the integer join key ``column`` using Bloom filters.

    A second filter holds the false positives of the first, and only rows that match both are
    shuffled in full. The inputs are scanned several times and must not change between scans.
    """
    key = f"bigint({column})"
    ids = wanted.select(column).distinct()
    candidates = likely_matches(rows, ids, key)
    false_positives = (
        candidates.select(column).distinct().join(ids, column, "left_anti")
    )
    flagged = flag_matches(
        candidates, key, build_bloom_filter(false_positives, key), "_doubtful"
    )
    confirmed = flagged.filter("_doubtful").join(ids, column, "left_semi")
    return flagged.filter("NOT _doubtful").unionByName(confirmed).drop("_doubtful")


def _bloom_position(key: str, key_count: int | None) -> tuple[str, str]:
    """Return SQL for a key's word index (from the low hash bits) and bit mask (from the high)."""
    word_count = (
        MAX_WORDS
        if key_count is None
        else min(key_count // _KEYS_PER_WORD + 1, MAX_WORDS)
    )
    key_hash = f"xxhash64({key})"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({key_hash}, {58 - 6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return f"pmod({key_hash}, {word_count})", " | ".join(bit_masks)

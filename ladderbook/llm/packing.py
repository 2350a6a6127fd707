"""Pack documents into training sequences, placing similar documents next to each other.

Each document's hashed word counts are randomly projected to a few dimensions and mapped to a
Hilbert curve key. Documents are range-sorted by that key, concatenated, and split at sequence
boundaries, so only the last sequence needs padding.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ladderbook.functions import exprs
from ladderbook.llm.scratch import Scratch
from ladderbook.llm.texts import (
    binary_values,
    segment_ids,
    apply_text_udf,
    mix_bits,
    segment_sums,
    word_hashes,
)
from ladderbook.llm.tokens import SLICE_BYTES, SerializedTokenizer
from ladderbook.operators.skew import assign_surrogate_keys

_KEY_BITS = 62
_FEATURE_BITS = np.uint64(32)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and number of Hilbert curve dimensions.

    Rows with the same id and text, such as those produced by upsampling, are adjacent on the curve,
    so a model would see a document twice in one context. ``spread_copies`` sorts by copy index
    before curve key: all first copies, then all second copies, and so on.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    dimensions: int = 6
    spread_copies: bool = False

    def __post_init__(self):
        if self.sequence_tokens < 1 or not 2 <= self.dimensions <= 8:
            raise ValueError(
                "sequence_tokens must be positive, and dimensions from 2 to 8"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document chunk within a sequence.

    ``start`` and ``length`` locate the chunk within the ``doc_tokens`` of its ``doc_id``, and
    ``offset`` locates it within its ``sequence_id``. ``ids`` holds its tokens as little-endian
    32-bit integers, and ``curve_key`` is the document's position on the Hilbert curve.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only the end-of-document token, and a long text spans multiple sequences. Curve key ties are
    broken by id and then content, so the result does not depend on partitioning. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(SerializedTokenizer(spark, tokenizer_path))

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = tokenizer.value.encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], config.end_id)
        offsets = offsets + range(len(offsets))
        return {
            "curve_key": curve_keys(texts, config.dimensions),
            "doc_tokens": np.diff(offsets),
            "ids": binary_values(ids, offsets).cast(pa.binary()),
        }

    schema = "curve_key long, doc_tokens long, ids binary"
    scratch = Scratch(spark, "packing")
    encoded = scratch.store(
        docs.select(
            "doc_id",
            apply_text_udf(spark, encode_batch, schema, slice_bytes=SLICE_BYTES).alias(
                "e"
            ),
        )
        .select("doc_id", "e.*")
        .selectExpr(
            "*", "xxhash64(ids) AS content", "monotonically_increasing_id() AS row_id"
        )
    )
    doc_metadata = encoded.drop("ids")
    sort_cols = ["curve_key", "doc_id", "content", "row_id"]
    if config.spread_copies:
        doc_metadata = _with_copy_index(doc_metadata, sort_cols, scratch)
        sort_cols = ["lap", *sort_cols]
    doc_offsets = assign_surrogate_keys(
        doc_metadata, sort_cols, "place", id_offset=-1, width="doc_tokens"
    )
    seq_len = config.sequence_tokens
    sequence_ids = (
        f"sequence(place DIV {seq_len}, (place + doc_tokens - 1) DIV {seq_len})"
    )
    # Split within an array: exploding first would copy a long document's ids once per chunk.
    chunks = f"""transform({sequence_ids}, n -> struct(
        n AS sequence_id,
        greatest(n * {seq_len} - place, 0) AS start,
        substring(ids, int(4 * greatest(n * {seq_len} - place, 0) + 1),
                  int(4 * least((n + 1) * {seq_len} - place, {seq_len}))) AS ids))"""
    return (
        encoded.join(
            doc_offsets.select("row_id", "place").hint("shuffle_hash"), "row_id"
        )
        .selectExpr(
            "doc_id",
            "doc_tokens",
            "curve_key",
            "place",
            f"inline(transform(array(ids), ids -> {chunks})[0])",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length(ids) DIV 4 AS length",
            "doc_tokens",
            "sequence_id",
            f"(place + start) % {seq_len} AS offset",
            "curve_key",
            "ids",
        )
    )


def _with_copy_index(
    df: DataFrame, sort_cols: list[str], scratch: Scratch
) -> DataFrame:
    """Add ``lap``, the zero-based index of each copy of a document.

    Copies are adjacent when sorted by ``sort_cols``, so the index can be derived from a global
    rank. This avoids a window, which would put all copies of a document in one task.
    """
    doc_key = "xxhash64(curve_key, doc_id, content) AS document"
    ranked = scratch.store(
        assign_surrogate_keys(df, sort_cols, "rank").selectExpr("*", doc_key)
    )
    first_ranks = scratch.store(
        ranked.groupBy("document").agg(*exprs("min(rank) AS first_rank"))
    )
    return scratch.store(
        ranked.join(first_ranks, "document").selectExpr(
            *df.columns, "rank - first_rank AS lap"
        )
    )


def assemble_sequences(
    chunks: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Concatenate ``chunks`` into one row per ``sequence_id``.

    Each row has padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``. A sequence whose token
    count is a power of two is left unpadded.
    """
    padding = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    padded_length = f"IF(bit_count(n_tokens) = 1, n_tokens, {config.sequence_tokens})"
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            *exprs(
                "sum(length) AS n_tokens",
                "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces",
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concatenated_ids}, int(4 * {padded_length}), {padding}) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def curve_keys(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the Hilbert key of each text's normalised, randomly projected word count vector.

    A low-dimensional projection preserves only strong signals, so the counts are squared to make
    repeated words outweigh the noise from words that occur once.
    """
    hashes, offsets = word_hashes(texts, lower=True)
    feature_keys = (
        segment_ids(offsets).astype(np.uint64) << _FEATURE_BITS
        | hashes >> _FEATURE_BITS
    )
    feature_keys, counts = np.unique(feature_keys, return_counts=True)
    counts = counts.astype(float) ** 2
    offsets = np.searchsorted(
        feature_keys >> _FEATURE_BITS, np.arange(len(offsets), dtype=np.uint64)
    )
    # Each byte of a feature's hash is its weight in one dimension, uniform from -1 to 1.
    weights = mix_bits(feature_keys << _FEATURE_BITS).view(np.int8).reshape(-1, 8)
    norms = 128 * np.sqrt(np.maximum(segment_sums(counts**2, offsets), 1))
    points = np.array(
        [
            segment_sums(counts * weights[:, d], offsets) / norms
            for d in range(dimensions)
        ]
    )
    bits = _KEY_BITS // dimensions
    grid = ((np.tanh(points) + 1) / 2 * (2**bits - 1)).astype(np.int64)
    return hilbert_keys(grid, bits)


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve distance of each column of ``grid`` (Skilling, 2004)."""
    axes = grid.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(grid.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are a Gray code; each is decoded with the key's previous bit.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys

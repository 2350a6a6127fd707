"""Fast token counting and encoding that exactly match the results of a ``tokenizers`` file.

Texts are split into *segments*, each a word with its leading whitespace, at boundaries that no
token can span. A task then processes each distinct segment once rather than once per occurrence.

Counting also has a fast path. Each vocabulary string is encoded up front to find those that
produce a single token. A pre-token in that set counts as one token, and only the rest go through
the BPE merges.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ladderbook.llm.corpus import with_struct_fields
from ladderbook.llm.texts import (
    binary_values,
    flat_bytes,
    is_space,
    apply_text_udf,
    segment_sums,
)
from ladderbook.sources.filesystem import FileSystem

_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 48
_MAX_WHITESPACE_CODE_POINT = 0x3000

SLICE_BYTES = 2 << 20
"""Target size in bytes of each slice of text within which segments are deduplicated."""

# Tokenizer steps that process the two sides of a word-to-whitespace boundary independently.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Pre-tokenizers that do the same and also always split at that boundary.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, defaulting to the local ``TOKENIZER_DIR``."""
    return (
        f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, replacing any such columns.

    No special tokens are added, and there is no padding or truncation. A special token's string in
    a text counts as that token. Null text is treated as empty. Each row is counted independently,
    regardless of its other columns.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter(read_tokenizer(spark, tokenizer_path))
    )

    def count_slice(texts: pa.Array) -> dict:
        return {
            "n_bytes": np.diff(flat_bytes(texts)[1]),
            "n_tokens": counter.value.count(texts),
        }

    schema_ddl = "n_bytes long, n_tokens long"
    return with_struct_fields(
        docs, apply_text_udf(spark, count_slice, schema_ddl, slice_bytes=SLICE_BYTES)
    )


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from any file system, disabling truncation and padding."""
    return _parse_tokenizer(FileSystem(spark, path).read_text(path))


def _parse_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as a single token.

    Vocabulary membership is not sufficient, as the merges may split a string differently.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    vocab = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    tokenize = tokenizer.model.tokenize
    return frozenset(string for string in vocab if len(tokenize(string)) == 1)


class _Segmenter:
    """Splits texts into segments and keeps per-segment results in a bounded LRU cache."""

    def __init__(self, tokenizer: Tokenizer, result_type: pa.DataType):
        self.tokenizer = tokenizer
        self._wordwise = _is_wordwise(json.loads(tokenizer.to_str()))
        self._segments = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def _by_segment(
        self, texts: pa.Array, compute: Callable[[list[str]], list]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each segment of a slice, and each text's offset into the results."""
        data, offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._wordwise:
            is_boundary[_word_ends(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_values(data, boundaries).dictionary_encode()
        results = self._recall(encoded.dictionary, compute)
        return results.take(encoded.indices), np.searchsorted(boundaries, offsets)

    def _recall(
        self, segments: pa.Array, compute: Callable[[list[str]], list]
    ) -> pa.Array:
        """Look up or compute the results for distinct ``segments``, and update the LRU cache."""
        indices = pc.index_in(self._segments, segments)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        computed = compute(
            [s.decode(errors="replace") for s in segments.take(misses).to_pylist()]
        )
        arrays = [
            self._results.filter(indices.is_valid()),
            pa.array(computed, self._results.type),
        ]
        results = pa.concat_arrays(arrays).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        is_cacheable = pc.less_equal(
            pc.binary_length(segments), _MAX_CACHED_SEGMENT_BYTES
        )

        def merge_cache_entries(recent: pa.Array, cached: pa.Array) -> pa.Array:
            parts = [recent.filter(is_cacheable), cached.filter(indices.is_null())]
            return pa.concat_arrays(parts)[:_REMEMBERED_SEGMENTS]

        self._segments = merge_cache_entries(segments, self._segments)
        self._results = merge_cache_entries(results, self._results)
        return results


class TokenEncoder(_Segmenter):
    """Encodes texts as token ids."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a slice as little-endian uint32 values, and their offsets."""
        segments, offsets = self._by_segment(texts, self._encode_segments)
        ids, id_offsets = flat_bytes(segments)
        return ids.view("<u4"), id_offsets[offsets] // 4

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        encode = self.tokenizer.encode
        return [
            np.array(encode(s, add_special_tokens=False).ids, "<u4").tobytes()
            for s in segments
        ]


class SerializedTokenizer:
    """The JSON of a ``tokenizers`` file, parsed lazily and only in the processes that encode.

    A parsed vocabulary is many times larger than its file, and the process retains that memory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._definition = FileSystem(spark, path).read_text(path)

    @cached_property
    def encoder(self) -> TokenEncoder:
        return TokenEncoder(_parse_tokenizer(self._definition))


class TokenCounter(_Segmenter):
    """Counts tokens, skipping the merges for pre-tokens known to encode as a single token."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer, pa.int64())
        self._whole = whole_tokens(tokenizer)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text in a slice."""
        counts, offsets = self._by_segment(texts, self._count_segments)
        return segment_sums(counts.to_numpy(), offsets)

    def _count_segments(self, segments: list[str]) -> list[int]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        tokenize = self.tokenizer.model.tokenize
        single_tokens = self._whole
        has_added_token = self._added_tokens.search

        def count_segment_tokens(segment: str) -> int:
            normalized = (
                normalizer.normalize_str(segment) if normalizer is not None else segment
            )
            if (
                pre_tokenizer is None
                or has_added_token(segment)
                or has_added_token(normalized)
            ):
                return len(self.tokenizer.encode(segment, add_special_tokens=False))
            pre_tokens = pre_tokenizer.pre_tokenize_str(normalized)
            return sum(
                [
                    1 if piece in single_tokens else len(tokenize(piece))
                    for piece, _ in pre_tokens
                ]
            )

        return [count_segment_tokens(segment) for segment in segments]

    @cached_property
    def _added_tokens(self) -> re.Pattern:
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return re.compile(
            "|".join(re.escape(token.content) for token in added_tokens) or "(?!)"
        )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions where ASCII whitespace follows a non-whitespace character."""
    space_mask = is_space(data)
    ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    suffix_bytes = data[np.maximum(ends - 2, 0)], data[ends - 1]
    return ends[~_whitespace_suffix_table()[suffix_bytes]]


@cache
def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a Unicode whitespace character.

    A token may span such a character and the space after it.
    """
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *leading, last = space.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


def _is_wordwise(config: dict) -> bool:
    """Check conservatively whether tokenizing by segment matches tokenizing the full text."""

    def flatten_steps(step: dict | None) -> list[dict]:
        if step is None or step["type"] != "Sequence":
            return [step] if step else []
        return [
            s
            for child in step.get("normalizers", step.get("pretokenizers"))
            for s in flatten_steps(child)
        ]

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pipeline = flatten_steps(config["normalizer"]) + flatten_steps(
        config["pre_tokenizer"]
    )
    return (
        all(matches_any(step, _WORDWISE_STEPS + _WORD_SPLITTERS) for step in pipeline)
        and any(matches_any(step, _WORD_SPLITTERS) for step in pipeline)
        and not any(
            t["rstrip"] or re.search(r"\s", t["content"])
            for t in config["added_tokens"]
        )
    )

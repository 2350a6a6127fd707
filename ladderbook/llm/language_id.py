"""Word-level language identification for multilingual text.

A word is a run of letters in one script. Its candidate languages are those that used the script in
the training data, and each scores the word using hashed character n-grams. Viterbi decoding then
finds the label sequence with the highest total score, minus a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.llm.corpus import with_struct_fields
from ladderbook.llm.texts import (
    binary_values,
    code_points,
    flat_bytes,
    sizes_to_offsets,
    segment_ids,
    apply_text_udf,
    configure_executors,
    concat_ranges,
    find_runs,
    mix_bits,
    iter_slices,
    segment_sums,
)

UNDETERMINED = "und"

# Unicode blocks of the major scripts. All other letters are grouped into one catch-all script.
_SCRIPT_RANGES = {
    "Latin": [(0x0000, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(_SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1
_COMBINING_MARK = 255

_MAX_NGRAM_ORDER = 4
_NUM_FEATURES = 1 << 18
_MAX_LANGUAGES = 256
_MIN_SCRIPT_SHARE = 0.01
_POOLED_SHARE = 0.1
_EXCLUDED_SCORE = -1e4
_SLICE_BYTES_TIMES_LANGUAGES = 16 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram weights and a mask of allowed scripts for each of the ``languages``."""

    languages: list[str]
    weights: np.ndarray
    uses_script: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    The model has a fixed size of 1 MB per language and supports up to 256 languages. Languages
    whose texts contain no letters are omitted.
    """
    configure_executors(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang)", "string(text)"
    )
    if labelled.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    feature_counts = (
        labelled.mapInArrow(_count_features, "lang string, feature long, uses long")
        .groupBy("lang", "feature")
        .agg(F.expr("sum(uses) AS uses"))
        .toArrow()
    )
    # Sort by training data size, so ties go to the language with the most text.
    totals = feature_counts.group_by("lang").aggregate([("uses", "sum")])
    languages = totals.sort_by([("uses_sum", "descending"), ("lang", "ascending")])[
        "lang"
    ]
    counts = np.zeros((len(languages), _NUM_FEATURES + _NUM_SCRIPTS), np.float32)
    lang_indices = pc.index_in(feature_counts["lang"], languages).to_numpy()
    counts[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "uses"
    ].to_numpy()

    ngram_freqs, script_freqs = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [_NUM_FEATURES])
    )
    pooled = ngram_freqs.sum(axis=0) / max(len(languages), 1)
    # Smoothing with the pooled frequencies bounds the penalty for n-grams unseen in a language.
    lift = np.divide(
        ngram_freqs, pooled, out=np.ones_like(ngram_freqs), where=pooled > 0
    )
    weights = np.log(_POOLED_SHARE + (1 - _POOLED_SHARE) * lift) / _MAX_NGRAM_ORDER
    uses_script = script_freqs >= _MIN_SCRIPT_SHARE
    return LanguageModel(
        languages.to_pylist(), weights, uses_script | ~uses_script.any(axis=0)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns, based only on ``text``.

    Each span has ``start`` and ``end`` character offsets and a ``lang``. ``lang_pred`` is the
    language with the most letters, with ties going to the one with more training text. ``score`` is
    its fraction of the letters multiplied by the probability that those letters are in that
    language. ``switch_penalty`` is in natural log units; a typical word contributes about three.

    If the text is null or has no letters, or the model has no languages, the result is ``und`` with
    score 0 and no spans. Rows are labelled independently, regardless of their other columns.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predictions = apply_text_udf(
        spark,
        lambda texts: _predict_languages(texts, broadcast_model.value, switch_penalty),
        "lang_pred string, score double, spans array<struct<start:long, end:long, lang:string>>",
        slice_bytes=_SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4),
    )
    return with_struct_fields(docs, predictions)


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Decode the best label for each word from ``scores[label, word]`` and the texts' ``offsets``.

    Decoding is vectorized across texts. Words are laid out in time-major order with the longest
    text first, so the texts still active at any word position form a leading slice.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[by_length], -np.arange(lengths.max(initial=0)))
    steps = sizes_to_offsets(n_active)
    layout = offsets[by_length][
        concat_ranges(np.zeros_like(n_active), n_active)
    ] + segment_ids(steps)
    bounds = list(zip(steps.tolist(), steps[1:].tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores[:, layout]
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in bounds:
        current = path_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    best_labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    path = best_labels.copy()
    columns = np.arange(len(layout))
    for (start, _), (next_start, end) in zip(bounds[-2::-1], bounds[:0:-1]):
        step_slice = slice(start, start + end - next_start)
        next_labels = path[next_start:end]
        np.copyto(
            path[step_slice],
            next_labels,
            where=keeps_label[next_labels, columns[step_slice]],
        )
    labels = np.empty_like(path)
    labels[layout] = path
    return labels


class _WordFeatures:
    """Tokenizes a batch of texts and extracts n-gram features for each distinct word."""

    def __init__(self, texts: pa.Array):
        script_table, lowercase_table = _character_tables()
        characters, self.text_starts = code_points(texts)
        scripts = script_table.take(characters)
        # A combining mark inherits the script of the preceding letter in the same text, if any.
        marks, mark_ends = find_runs(scripts == _COMBINING_MARK, self.text_starts)
        inherited = np.where(np.isin(marks, self.text_starts), 0, scripts[marks - 1])
        scripts[concat_ranges(marks, mark_ends - marks)] = np.repeat(
            inherited, mark_ends - marks
        )

        self.starts, self.ends = find_runs(scripts, self.text_starts)
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.scripts, self.sizes = scripts[self.starts], self.ends - self.starts
        letters = lowercase_table.take(characters[scripts > 0])
        encoded = binary_values(
            letters, sizes_to_offsets(self.sizes)
        ).dictionary_encode()
        self.distinct = encoded.indices.to_numpy()
        vocab_bytes, byte_offsets = flat_bytes(encoded.dictionary)
        self._letters = vocab_bytes.view("<u4")
        self._letter_offsets = byte_offsets // 4

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature ids and offsets of the boundary-padded distinct words, per n-gram order."""
        sizes = np.diff(self._letter_offsets) + 2
        starts = sizes_to_offsets(sizes)
        padded = np.ones(starts[-1] + _MAX_NGRAM_ORDER, np.uint64)
        padded[concat_ranges(starts[:-1] + 1, sizes - 2)] = self._letters
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(_MAX_NGRAM_ORDER):
            hashes = mix_bits(hashes + padded[shift : shift + starts[-1]])
            ngrams = hashes[concat_ranges(starts[:-1], sizes - shift)] & np.uint64(
                _NUM_FEATURES - 1
            )
            yield ngrams.view(np.int64), sizes_to_offsets(sizes - shift)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to script id (0 for non-letters) and to lowercase."""
    lowercase = np.arange(0x110000, dtype="<u4")
    all_chars = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    blocks = np.full(len(all_chars), _OTHER_SCRIPT, np.uint8)
    for script, script_ranges in enumerate(_SCRIPT_RANGES.values(), start=1):
        for first, last in script_ranges:
            blocks[first : last + 1] = script
    scripts = np.zeros_like(blocks)
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
        span = slice(*match.span())
        scripts[span] = blocks[span] if match[1] else _COMBINING_MARK
    for upper_char in regex.findall(r"\p{Lu}", all_chars):
        lowercase[ord(upper_char)] = ord(upper_char.lower()[0])
    return scripts, lowercase


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, with per-script letter counts appended."""
    counts = defaultdict(lambda: np.zeros(_NUM_FEATURES + _NUM_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_counts = counts[lang.as_py()]
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), 4 << 20
            ):
                words = _WordFeatures(texts)
                word_counts = np.bincount(words.distinct)
                for ngrams, offsets in words.features():
                    weights = np.repeat(word_counts, np.diff(offsets))
                    lang_counts[:_NUM_FEATURES] += np.bincount(
                        ngrams, weights, _NUM_FEATURES
                    )
                lang_counts[_NUM_FEATURES:] += np.bincount(
                    words.scripts, words.sizes, _NUM_SCRIPTS
                )
    for lang, lang_counts in counts.items():
        nonzero = np.flatnonzero(lang_counts)
        columns = [
            pa.repeat(lang, len(nonzero)),
            nonzero,
            lang_counts[nonzero].astype(np.int64),
        ]
        yield pa.record_batch(columns, ["lang", "feature", "uses"])


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict:
    n_texts = len(texts)
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": [0.0] * n_texts,
            "spans": [[]] * n_texts,
        }
    words = _WordFeatures(texts)
    vocab_scores = sum(
        np.array(
            [segment_sums(weights[ngrams], offsets) for weights in model.weights],
            np.float32,
        )
        for ngrams, offsets in words.features()
    )
    scores = vocab_scores.take(words.distinct, axis=1)
    scores[~model.uses_script.take(words.scripts, axis=1)] = _EXCLUDED_SCORE
    labels = viterbi(scores, words.offsets, switch_penalty)

    text_ids = segment_ids(words.offsets)
    n_languages = len(model.languages)
    letter_counts = np.bincount(
        text_ids * n_languages + labels, words.sizes, n_texts * n_languages
    )
    letter_counts = letter_counts.reshape(n_texts, n_languages)
    dominant = letter_counts.argmax(axis=1)
    is_dominant = labels == dominant[text_ids]
    logits = np.array(
        [
            segment_sums(lang_scores * is_dominant, words.offsets)
            for lang_scores in scores
        ]
    )
    confidence = np.exp(
        logits[dominant, range(n_texts)] - np.logaddexp.reduce(logits, axis=0)
    )

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    run_starts, run_ends = find_runs(labels + 1, words.offsets)
    text_starts = words.text_starts[text_ids[run_starts]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[run_starts] - text_starts,
            words.ends[run_ends - 1] - text_starts,
            lang_codes.take(labels[run_starts]),
        ],
        ["start", "end", "lang"],
    )
    return {
        "lang_pred": lang_codes.take(
            np.where(letter_counts.any(axis=1), dominant, n_languages)
        ),
        "score": confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(run_starts, words.offsets), spans
        ),
    }

"""Document quality classification by weak supervision, combining noisy rules without labels.

Each rule votes good or bad, or abstains. Expectation-maximisation uses the agreement between rules
to estimate each rule's accuracy on good and bad documents (Dawid and Skene, 1979). A document is
then classified by its posterior probability of being good, so one bad vote need not reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import listed
from ladderbook.llm.corpus import with_struct_fields
from ladderbook.llm.texts import (
    code_points,
    is_space,
    apply_text_udf,
    find_runs,
    segment_sums,
    window_hashes,
    word_hashes,
)
from ladderbook.session import materialize

METRICS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_ended_lines": "lines that end in closing punctuation",
    "n_letters": "letters",
    "n_capitals": "capital letters",
    "n_digits": "digits",
    "n_letter_words": "words with a letter",
    "n_short_words": "words of up to three letters, as most function words are",
    "n_top_word": "uses of the most frequent word",
}
"""Names and descriptions of the count columns added by :func:`with_quality_metrics`."""

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
"""SQL predicate for documents too short or repetitive to keep, regardless of the rule votes."""


@dataclass(frozen=True)
class QualityRule:
    """Labelling function that votes bad or good by SQL predicates on ``METRICS``, or abstains."""

    name: str
    bad: str
    good: str


RULES = (
    QualityRule("length", "n_words < 15", "n_words >= 50"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "letter_words",
        "n_letter_words < 0.7 * n_words",
        "n_letter_words > 0.9 * n_words",
    ),
    QualityRule(
        "function_words",
        "n_words >= 25 AND n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "top_word",
        "n_words >= 25 AND n_top_word > 0.25 * n_words",
        "n_top_word < 0.12 * n_words",
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.35 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "line_endings", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.9 * n_lines"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.1 * n_letters"
    ),
    QualityRule(
        "digits", "n_digits > 0.4 * word_chars", "n_digits < 0.05 * word_chars"
    ),
)

_MAX_RULES = 13
_WINDOW_WORDS = 5
_SYMBOLS = "#*$%&|<>"
_LINE_ENDINGS = tuple(mark.encode() for mark in ".!?:\"')”»。！？؟।")
_LETTER, _CAPITAL, _DIGIT, _SYMBOL = 1, 2, 4, 8

# Smooth each accuracy with a pseudo-count of two, so it is defined even if a rule never fires.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 2.0
_TOLERANCE, _MAX_STEPS = 1e-6, 100_000


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[QualityRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and the log-likelihood ratios of good and bad votes."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def classify_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Fit a label model to all rows and return each row's ``doc_id``, ``METRICS`` and prediction.

    Null text is treated as empty and matches ``BASE_FAILED``. Predictions depend only on the text,
    so null or duplicate ids are safe and equal texts get equal results. Other columns are ignored.
    """
    metrics_df = materialize(
        with_quality_metrics(docs.select("doc_id", "text")).drop("text")
    )
    return apply_label_model(metrics_df, fit_label_model(metrics_df, rules), threshold)


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`classify_documents` keeps, with their original columns.

    Metrics are computed twice, to fit and to filter, which is cheaper than shuffling the texts.
    """
    metrics_df = with_quality_metrics(docs.selectExpr("struct(*) AS document", "text"))
    classified_df = apply_label_model(
        metrics_df, fit_label_model(metrics_df, rules), threshold
    )
    return classified_df.filter("kept").select("document.*")


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` of each full ``text``, replacing any columns with the same names."""
    schema_ddl = listed(f"{name} long" for name in METRICS)
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, _compute_metrics, schema_ddl)
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all rows of ``metrics_df``.

    Spark counts the rows per vote pattern. There are at most ``3 ** len(rules)`` patterns
    regardless of corpus size, so the EM iterations run on the driver without rescanning the corpus.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules are needed")
    patterns = metrics_df.groupBy(F.expr(f"{_votes(rules)} AS votes")).count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    votes = votes[order]
    counts = patterns["count"].to_numpy()[order]
    good_votes = (votes > 0).astype(float)
    bad_votes = (votes < 0).astype(float)

    p_good = 0.5 ** bad_votes.sum(axis=1) ** 2
    for _ in range(_MAX_STEPS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        acc_on_good = _accuracy(n_good @ good_votes, n_good @ bad_votes)
        # Constrain each rule to be no worse than chance, to prevent label switching.
        acc_on_bad = np.maximum(
            _accuracy(n_bad @ bad_votes, n_bad @ good_votes), 1 - acc_on_good
        )
        model = LabelModel(
            rules, (n_good.sum() + 1) / (counts.sum() + 2), acc_on_good, acc_on_bad
        )
        prior, good_llr, bad_llr = model.evidence()
        p_prev = p_good
        p_good = 1 / (1 + np.exp(-prior - good_votes @ good_llr - bad_votes @ bad_llr))
        if np.abs(p_good - p_prev).max(initial=0) < _TOLERANCE:
            return model
    raise ArithmeticError("the rule accuracies did not converge")


def apply_label_model(
    metrics_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``kept``, the posterior ``quality`` and the ``votes`` (1, -1 or 0).

    A row is kept if it passes the base check and its quality is at least ``threshold``.
    """
    prior, good_llr, bad_llr = model.evidence()
    log_odds = " + ".join(
        f"CASE votes[{i}] WHEN 1 THEN {good:.17e} WHEN -1 THEN {bad:.17e} ELSE 0 END"
        for i, (good, bad) in enumerate(zip(good_llr, bad_llr))
    )
    return (
        metrics_df.withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("votes", F.expr(_votes(model.rules)))
        .withColumn("quality", F.expr(f"1 / (1 + exp(-({prior:.17e} + {log_odds})))"))
        .withColumn("kept", F.expr(f"NOT base_failed AND quality >= {threshold}"))
    )


def _votes(rules: Sequence[QualityRule]) -> str:
    cases = (
        f"CASE WHEN {r.bad} THEN -1Y WHEN {r.good} THEN 1Y ELSE 0Y END" for r in rules
    )
    return f"array({listed(cases)})"


def _accuracy(n_correct: np.ndarray, n_incorrect: np.ndarray) -> np.ndarray:
    return (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
        n_correct + n_incorrect + _PRIOR_VOTES
    )


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(0x110000, dtype="<u4").view("<U1")
    classes = (
        _LETTER * np.char.isalpha(characters)
        + _CAPITAL * np.char.isupper(characters)
        + _DIGIT * np.char.isdigit(characters)
    ).astype(np.uint8)
    classes[[ord(symbol) for symbol in _SYMBOLS]] = _SYMBOL
    return classes


def _compute_metrics(texts: pa.Array) -> dict:
    return (
        _compute_character_metrics(texts)
        | _compute_repetition_metrics(texts)
        | _compute_line_metrics(texts)
    )


def _compute_character_metrics(texts: pa.Array) -> dict:
    characters, offsets = code_points(texts)
    classes = _character_classes().take(characters)
    starts, ends = find_runs(~is_space(characters), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    lengths = ends - starts
    letter_counts = segment_sums(classes & _LETTER, np.append(starts, len(classes)))
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(lengths, word_offsets),
        "n_symbols": segment_sums(classes & _SYMBOL > 0, offsets),
        "n_letters": segment_sums(letter_counts, word_offsets),
        "n_capitals": segment_sums(classes & _CAPITAL > 0, offsets),
        "n_digits": segment_sums(classes & _DIGIT > 0, offsets),
        "n_letter_words": segment_sums(letter_counts > 0, word_offsets),
        "n_short_words": segment_sums(
            (letter_counts == lengths) & (lengths <= 3), word_offsets
        ),
    }


def _compute_repetition_metrics(texts: pa.Array) -> dict:
    words, word_offsets = word_hashes(texts)
    windows, window_offsets = window_hashes(words, word_offsets, _WINDOW_WORDS)
    return {
        "n_repeat_words": [
            _count_words_in_repeats(w) for w in np.split(windows, window_offsets[1:-1])
        ],
        "n_top_word": [
            np.unique(doc_words, return_counts=True)[1].max(initial=0)
            for doc_words in np.split(words, word_offsets[1:-1])
        ],
    }


def _count_words_in_repeats(windows: np.ndarray) -> int:
    sorted_windows = np.sort(windows)
    duplicates = sorted_windows[1:][sorted_windows[1:] == sorted_windows[:-1]]
    if not len(duplicates):
        return 0
    return np.count_nonzero(
        np.convolve(np.isin(windows, duplicates), np.ones(_WINDOW_WORDS, bool))
    )


def _compute_line_metrics(texts: pa.Array) -> dict:
    doc_lines = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in doc_lines],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in doc_lines],
        "n_ended_lines": [
            sum(line.rstrip().endswith(_LINE_ENDINGS) for line in lines)
            for lines in doc_lines
        ],
    }

"""Test Viterbi decoding against brute force, mixed-language spans, and held-out accuracy."""

import itertools
import zlib

import numpy as np
import pytest

from ladderbook.llm import queries
from ladderbook.llm.language_id import identify_languages, train_language_model, viterbi
from ladderbook.llm.texts import sizes_to_offsets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_sentence
from tests.support import collect_sorted

# Synthetic languages: two in Latin script, and one each in Cyrillic and Devanagari.
SYLLABLES = {
    "aa": "ta ko mi nu se ra".split(),
    "bb": "brö sch ung ein ta ver".split(),
    "cc": "пр ив ет ми да".split(),
    "dd": "कि ता मु ने".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(n, 200, SYLLABLES[lang]), lang, None)
        for lang in SYLLABLES
        for n in range(5)
    ]
    return train_language_model(documents(spark, rows))


def test_viterbi_finds_optimal_path_for_each_text():
    sizes, penalty = [4, 0, 7, 1, 7, 3, 0], 1.2
    offsets = sizes_to_offsets(sizes)
    scores = np.random.default_rng(0).normal(size=(3, offsets[-1]))
    actual = viterbi(scores, offsets, penalty)
    for start, size in zip(offsets, sizes):
        path_scores = {
            path: scores[list(path), start + np.arange(size)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in itertools.product(range(3), repeat=size)
        }
        assert tuple(actual[start : start + size]) == max(
            path_scores, key=path_scores.get
        )


def test_splits_mixed_text_into_spans_but_ignores_single_loanword(spark, model):
    parts = {
        lang: make_sentence(77, n, SYLLABLES[lang])
        for lang, n in zip(SYLLABLES, (60, 15, 1, 4))
    }
    mixed_text = "😀 12 " + " ".join(parts.values())
    loanword_text = f"{parts['aa']} ver {parts['aa']}".upper()
    mixed_row, loanword_row = (
        identify_languages(documents(spark, [mixed_text, loanword_text]), model)
        .sort("doc_id")
        .collect()
    )
    assert [
        (s.lang, mixed_text[s.start : s.end] + ".") for s in mixed_row.spans
    ] == list(parts.items())
    assert mixed_row.lang_pred == "aa" and 0.5 < mixed_row.score < 0.9
    assert [span.lang for span in loanword_row.spans] == [
        "aa"
    ] and loanword_row.score > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", "12 ?! ́ Ⅷ", "ξένο", "жж"]
    actual = collect_sorted(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in actual[:3]] == [("und", 0)] * 3
    assert actual[3][1] in SYLLABLES and actual[3][2] < 0.9
    assert actual[4][1:] == ("cc", 1)


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(sample_docs, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, model):
    predictions_df = identify_languages(odd_docs, train_language_model(odd_docs))
    assert collect_sorted(predictions_df.groupBy("lang_pred").count()) == [
        ("en", 6),
        ("und", 4),
        ("zh", 1),
    ]
    untrained_df = identify_languages(odd_docs, train_language_model(no_docs))
    assert collect_sorted(untrained_df, "lang_pred", "given") == [
        ("und", "mine")
    ] * len(EDGE_CASE_ROWS)
    assert identify_languages(no_docs, model).isEmpty()

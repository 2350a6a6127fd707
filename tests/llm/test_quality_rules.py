"""Test quality metrics against SQL, and the label model against known accuracies and labels."""

import numpy as np
import pandas as pd
import pytest

from ladderbook.llm import queries
from ladderbook.llm.quality_rules import (
    QualityRule,
    fit_label_model,
    classify_documents,
    filter_by_quality,
    with_quality_metrics,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_paragraphs, run_sql
from tests.support import assert_same_rows, collect_sorted

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_metrics_match_reference_sql(spark, sample_docs):
    long_word = "x" * 70
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        f"{long_word}a b c d e {long_word}b b c d e",
        "a " * 6,
    ]
    docs = sample_docs.union(
        documents(spark, [(-i - 1, t, None, None) for i, t in enumerate(texts)])
    )
    expected = run_sql(
        queries.read_reference_sql("base_quality_measures"), documents=docs
    )
    assert_same_rows(classify_documents(docs).select(*BASE_COLUMNS), expected)


def test_repeat_count_includes_first_occurrence_and_lines_use_exact_match(spark):
    docs = documents(spark, ["a b c d e f X a b c d e f", "one\n\n\none\none \n <é>"])
    assert collect_sorted(with_quality_metrics(docs), *BASE_COLUMNS[:-1]) == [
        (0, 13, 13, 0, 0, 12),
        (1, 4, 12, 2, 1, 0),
    ]


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(3)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.7])
    accuracy_on_bad = np.array([0.8, 0.9, 0.6, 0.3, 0.85])
    is_good = rng.random((40_000, 1)) < 0.75
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    rules = [QualityRule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"]
    model = fit_label_model(
        spark.createDataFrame(pd.DataFrame(votes, columns=list("abcde"))), rules
    )
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_tolerates_one_negative_vote_but_rejects_several(spark):
    clean_texts = [make_paragraphs(seed, 4) for seed in range(60)]
    # Synthetic texts, deliberately corrupted.
    corrupted_texts = [text.replace(" ", "### ") for text in clean_texts[:10]]
    classified_df = classify_documents(
        documents(
            spark, [clean_texts[0].replace(".", ""), *corrupted_texts, *clean_texts]
        )
    )
    assert collect_sorted(classified_df.where("NOT kept"), "doc_id") == [
        (n,) for n in range(1, 11)
    ]
    assert classified_df.where("doc_id = 0").first().votes.count(-1) == 1


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    classified_df = queries.quality_verdicts(spark, sample_dir).join(
        labels_df, "doc_id"
    )
    keep_rates = dict(
        classified_df.selectExpr("label", "int(kept) AS kept")
        .groupBy("label")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.05


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    filtered_df = filter_by_quality(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_sorted(filtered_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, 1, 1, 1, 2, 6)
    ]
    assert classify_documents(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert (
        classify_documents(no_docs).isEmpty() and filter_by_quality(no_docs).isEmpty()
    )

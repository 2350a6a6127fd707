"""Test the sharded trigram model against an in-memory Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ladderbook.llm import perplexity, queries
from ladderbook.llm.perplexity import (
    score_documents,
    threshold_by_language,
    train_trigram_model,
)
from ladderbook.llm.scratch import Scratch
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_sentence, table
from tests.support import SimulatedCrash, measured, collect_sorted, settings


class ReferenceKneserNey:
    """Unvectorized reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str]):
        self.known = {word for text in texts for word in text.lower().split()}
        counts = Counter(trigram for text in texts for trigram in self.trigrams(text))
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for n_gram, count in counts.items():
                self.followers[n_gram[:-1]][n_gram[-1]] = count
            counts = Counter(n_gram[1:] for n_gram in counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            "<S>",
            "<S>",
            *(w if w in self.known else "<U>" for w in text.lower().split()),
            "<E>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, n_gram: tuple) -> float:
        if not n_gram:
            return 1 / (len(self.known) + 2)
        backoff_prob = self.probability(n_gram[1:])
        next_word_counts = self.followers[n_gram[:-1]]
        if not next_word_counts:
            return backoff_prob
        discounts = self.discounts[len(n_gram)]
        count = next_word_counts[n_gram[-1]]
        discount_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * backoff_prob
        ) / next_word_counts.total()

    def perplexity(self, text: str) -> float:
        log_probs = [
            math.log(self.probability(trigram)) for trigram in self.trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.45))}" for _ in range(rng.randint(1, 90))
    )


@pytest.mark.parametrize(
    "short_ids, shards, passes", [(10**6, 23, 3), (500, 1, 4), (3, 23, 2)]
)
def test_perplexities_match_reference_model(
    spark, monkeypatch, short_ids, shards, passes
):
    monkeypatch.setattr(perplexity, "_SHORT_IDS", short_ids)
    monkeypatch.setattr(perplexity, "_LOAD_SAMPLE", 1.0)
    train_texts = [zipf_text(n) for n in range(900)]
    texts = [zipf_text(n) for n in range(885, 915)]
    reference = ReferenceKneserNey(train_texts)
    assert min(min(discounts[1:]) for discounts in reference.discounts.values()) > 0
    model = train_trigram_model(documents(spark, train_texts), shards=shards)
    actual = collect_sorted(
        score_documents(documents(spark, texts), model, passes), "doc_id", "perplexity"
    )
    assert [value for _, value in actual] == pytest.approx(
        [reference.perplexity(t) for t in texts]
    )


def test_storage_and_lookup_use_same_shard():
    layout = perplexity.ShardLayout(
        np.zeros(0, np.uint64), np.array([0, 2 << 32 | 9, 3 << 32])
    )
    trigrams = [(v, u, 0) for v in (2**40, 2**41, 2**42, 2**50) for u in (2**40, 2**63)]
    keys = np.array(trigrams, np.uint64).T
    storage_shards = [
        shard for shard, part in layout.by_shard(keys) for _ in trigrams[part]
    ]
    assert storage_shards == layout.shard_of(keys).tolist()


def test_passes_are_balanced_by_size_and_cover_each_shard_once():
    sizes = np.array([1.0] * 12 + [6.0] * 6)
    assert [
        sizes[part].sum() for part in perplexity._plan_balanced_passes(sizes, 4)
    ] == [12] * 4
    for skewed_sizes in (
        sizes,
        np.zeros(3),
        np.array([9.0]),
        np.array([0.0, 99.0, 1.0]),
    ):
        shards = np.concatenate(perplexity._plan_balanced_passes(skewed_sizes, 4))
        assert shards.tolist() == list(range(len(skewed_sizes)))


def test_rows_stored_per_pass_do_not_grow_with_shard_count(spark, monkeypatch):
    train_df = documents(spark, [zipf_text(n) for n in range(200)])
    model = train_trigram_model(train_df, shards=23)
    original_store = Scratch.store
    row_counts = []

    def store_and_count(scratch, df):
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    score_documents(
        documents(spark, [" ".join(map(zipf_text, range(20)))]), model, passes=2
    )
    assert row_counts == [1, 1]


def test_thresholds_are_per_language_and_include_ties(spark):
    rows = (
        [("en", 10.0 * n) for n in range(1, 11)]
        + [("fr", 999.0)] * 10
        + [(None, 5.0), ("en", None)]
    )
    scored_df = table(spark, rows, "lang string, perplexity double").selectExpr(
        "*", "1 AS kept", "2 AS level"
    )
    classified_df = threshold_by_language(scored_df, quantile=0.8)
    assert collect_sorted(classified_df.filter("NOT kept"), "perplexity") == [
        (None,),
        (90,),
        (100,),
    ]
    thresholds = dict(classified_df.select("lang", "threshold").distinct().collect())
    assert thresholds == pytest.approx({"en": 80, "fr": 999, None: 5}, rel=1e-3)


def test_drops_garbled_documents_and_keeps_unlabelled_clean_ones(
    spark, sample_dir, sample_docs
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    unlabelled_df = sample_docs.join(labels_df, "doc_id", "left_anti").select(
        "doc_id", "text"
    )
    classified_df = queries.perplexity_verdicts(spark, sample_dir).join(
        unlabelled_df, "doc_id"
    )
    flags_df = classified_df.selectExpr(
        "regexp_count(text, '[#|!]') > 3 AS garbled", "int(kept) AS kept"
    )
    keep_rates = dict(flags_df.groupBy("garbled").avg("kept").collect())
    # An eighth of the sample is garbled, so dropping a tenth cannot remove every garbled document.
    assert keep_rates[True] < 0.2 and keep_rates[False] > 0.97


def test_selects_training_documents_without_shuffling_text(
    spark, tmp_path, monkeypatch
):
    # Build the texts from hashes so that shuffle compression cannot hide their size.
    text_expr = "array_join(transform(sequence(1, 300), n -> sha(concat(id, '-', n))), ' ') AS text"
    spark.range(400).selectExpr("id AS doc_id", text_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 2 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    def check_input_and_abort(train_df):
        assert [row[0] for row in collect_sorted(train_df, "doc_id", "text")] == list(
            range(1, 400, 2)
        )
        raise SimulatedCrash

    monkeypatch.setattr(queries, "train_trigram_model", check_input_and_abort)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        with pytest.raises(SimulatedCrash):
            queries.perplexity_verdicts(spark, str(tmp_path))
    assert metrics["shuffled_bytes"] < 200_000


def test_rejects_garbled_text_with_vocabulary_over_one_million_words(spark):
    # The rare words and garbled texts are synthetic.
    rare_texts = [" ".join(f"rare{n}x{i}" for i in range(1000)) for n in range(1050)]
    garbled_texts = [" ".join(f"#{n}|{i}!" for i in range(60)) for n in range(10)]
    model = train_trigram_model(
        documents(spark, rare_texts + [make_sentence(n, 60) for n in range(2000)])
    )
    docs = documents(
        spark, garbled_texts + [make_sentence(n, 60) for n in range(2000, 2090)]
    )
    classified_df = threshold_by_language(score_documents(docs, model, passes=1))
    assert collect_sorted(classified_df.filter("NOT kept"), "doc_id") == [
        (n,) for n in range(10)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scored_df = score_documents(odd_docs, train_trigram_model(odd_docs), passes=1)
    assert collect_sorted(scored_df, "count(*)", "count_if(perplexity > 1)") == [
        (len(EDGE_CASE_ROWS), 7)
    ]
    uniform_model = train_trigram_model(no_docs)
    actual = collect_sorted(
        score_documents(odd_docs, uniform_model, passes=1), "round(perplexity, 6)"
    )
    assert set(actual) == {(None,), (2,)}
    assert threshold_by_language(
        score_documents(no_docs, uniform_model, passes=1)
    ).isEmpty()

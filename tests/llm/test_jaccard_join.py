"""Test the filtered Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from ladderbook.llm import queries
from ladderbook.llm.jaccard_join import (
    SimilarityConfig,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    reference_components,
    documents,
    replace_words,
    make_sentence,
    run_sql,
)
from tests.support import assert_same_rows, collect_sorted


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(
    texts: list[str], config: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, config.width) for text in texts]
    return [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    ]


def make_near_duplicates() -> list[str]:
    """Generate variants above and below the similarity threshold that share a common passage."""
    rng = random.Random(5)
    passage = make_sentence(0, 25)
    texts = [
        replace_words(
            f"{make_sentence(seed, 70)} {passage}",
            *rng.sample(range(95), n % 4),
            word=f"new{n % 5}",
        )
        + " more" * (n % 3)
        for seed in range(1, 7)
        for n in range(22)
    ]
    numbers = " ".join(map(str, range(104)))
    texts += [numbers, " ".join(numbers.split()[:84]), " ".join(numbers.split()[21:])]
    return list(dict.fromkeys(rng.sample(texts, len(texts))))


def test_clusters_match_brute_force_connected_components(spark):
    texts = make_near_duplicates() + [
        "A b",
        "a\tB",
        "a b c",
        "É b",
        "é b",
        "a b",
        "",
        "",
        "x " * 9,
        "x " * 5,
    ]
    roots = reference_components(
        range(len(texts)),
        (pair[:2] for pair in brute_force_similar_pairs(texts, SimilarityConfig())),
    )
    expected = [(n, len(shingles(text, 5)), roots[n]) for n, text in enumerate(texts)]
    assert 20 < len(set(roots.values())) < len(texts) - 40
    assert (
        collect_sorted(find_near_duplicate_components(documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=3, percent=60, orders=5)]
)
def test_candidate_filtering_has_no_false_negatives(spark, similarity):
    texts = make_near_duplicates()
    assert_same_rows(
        find_similar_pairs(documents(spark, texts), similarity),
        brute_force_similar_pairs(texts, similarity),
    )


def test_sample_matches_reference_sql(spark, sample_dir, sample_docs):
    expected = run_sql(
        queries.read_reference_sql("near_duplicates"), documents=sample_docs
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = collect_sorted(
        find_near_duplicate_components(odd_docs), "doc_id", "component_id"
    )
    assert actual == [(None, None)] * 2 + [
        (-7, -7),
        *[(1, 1)] * 3,
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
    ]
    assert find_near_duplicate_components(no_docs).isEmpty()

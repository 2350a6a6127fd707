"""Test the output of each pipeline stage, including on edge cases and empty input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_paragraphs,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted

FOOTER = "All rights are reserved by the makers of this made-up site."
GARBLED, COPY, REWRAPPED = 200, 201, 202


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and each stage's output for a corpus with a test case for every stage."""
    texts = {n: f"{make_paragraphs(n, 4)}\n{FOOTER}" for n in range(100, 190)}
    texts[GARBLED] = make_paragraphs(GARBLED, 4).replace(" ", "### | ")
    texts[COPY] = texts[101]
    texts[REWRAPPED] = make_paragraphs(102, 4).replace("\n", " ")
    rows = [(n, text, "en", f"site{n % 3}") for n, text in texts.items()]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    data_dir = tmp_path_factory.mktemp("stages")
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(data_dir)).write.parquet(str(data_dir / name))
        docs = results[name] = spark.read.parquet(str(data_dir / name))
    return results


def ids(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))


def test_each_filter_drops_only_expected_documents(stages):
    raw, filtered, line_deduped, doc_deduped = (
        ids(docs) for docs in list(stages.values())[:4]
    )
    assert raw - filtered == Counter([GARBLED, 3, 4, 5, -7, None])
    assert filtered - line_deduped == Counter([COPY, 2])
    assert line_deduped - doc_deduped == Counter([REWRAPPED, 1])
    assert collect_sorted(
        stages["line_dedup"].filter(f"contains(text, '{FOOTER}')"), "doc_id"
    ) == [(100,)]


def test_all_stages_except_last_preserve_columns(stages):
    for docs in list(stages.values())[1:-1]:
        assert docs.dtypes == stages["input"].dtypes
        assert collect_sorted(
            docs, "every(n_chars = length(text) AND document = 'mine')"
        ) == [(True,)]


def test_mixing_preserves_corpus_size_and_every_copy_is_packed(stages):
    words_before, words_after = (
        sum(len(words_of(text)) for (text,) in collect_sorted(stages[name], "text"))
        for name in ("near_duplicates", "source_mixing")
    )
    copies = ids(stages["source_mixing"])
    assert (
        copies[101] == 3
        and abs(words_after - words_before) < len(words_of(EDGE_CASE_ROWS[7][1])) / 2
    )
    assert ids(stages["packing"].filter("start = 0")) == copies


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.remove_repeated_lines, [2]),
        (corpus_pipeline.remove_near_duplicates, [1, 2]),
    ],
)
def test_dedup_stages_preserve_null_and_blank_texts(spark, odd_docs, stage, dropped):
    assert ids(stage(spark, odd_docs, "")) + Counter(dropped) == ids(odd_docs)


def test_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

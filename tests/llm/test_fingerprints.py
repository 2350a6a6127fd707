"""Test sketch decoding (peeling) against exact set differences."""

import pytest

from ladderbook.llm.fingerprints import (
    DEFAULT_SKETCH_WIDTH,
    format_sketch,
    compare_versions,
    paragraph_digests,
    with_difference,
    with_sketch,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_paragraphs,
    table,
    words_of,
)
from tests.support import get_query_plan, collect_sorted

PAIRS = [
    ("a\nb\nc", "c\n\n \nb\na\na"),
    ("a\nb\nc", "a\nb\nd"),
    (None, ""),
    (None, "😀"),
    (LONG_TEXT, LONG_TEXT + "\nOne more."),
    (LONG_TEXT, make_paragraphs(5, 900, 4)),
    *(
        (
            make_paragraphs(n, 2 * n, 4),
            make_paragraphs(n, n, 4) + "\n" + make_paragraphs(-n, n, 5),
        )
        for n in range(1, 50)
    ),
]


def build_sketches(spark, pairs):
    df = table(spark, pairs, "old string, new string")
    return with_sketch(with_sketch(df, "old", "of_old"), "new", "of_new")


def test_decoding_recovers_exact_paragraph_diff(spark):
    diff_df = with_difference(
        build_sketches(spark, PAIRS), ("of_old", "of_new"), "change", ("old", "new")
    )
    digest_exprs = (
        f"{paragraph_digests(column)} AS in_{column}" for column in ("old", "new")
    )
    rows = diff_df.selectExpr("old", "new", "change.*", *digest_exprs).collect()
    for row in rows:
        assert row.removed == sorted(set(row.in_old) - set(row.in_new))
        assert row.added == sorted(set(row.in_new) - set(row.in_old))
        old, new = (set(filter(words_of, (text or "").split("\n"))) for text in row[:2])
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    widths = {(row.old, row.new): row.width for row in rows}
    assert (
        widths[PAIRS[4]]
        == DEFAULT_SKETCH_WIDTH
        < 16 * DEFAULT_SKETCH_WIDTH
        <= widths[PAIRS[5]]
    )
    assert "Python" not in get_query_plan(diff_df)


def test_sketches_without_text_decode_small_diffs_and_return_null_for_large(spark):
    sketches_df = build_sketches(spark, PAIRS[4:6]).drop("old", "new")
    diff_df = with_difference(sketches_df, ("of_old", "of_new"), "change")
    actual = collect_sorted(diff_df, "size(of_old)", "array_size(change.added)")
    assert actual == [(3 * DEFAULT_SKETCH_WIDTH, None), (3 * DEFAULT_SKETCH_WIDTH, 1)]


def test_equal_texts_have_equal_fingerprints_and_other_columns_are_preserved(odd_docs):
    df = with_sketch(odd_docs, "text", "digest").selectExpr(
        "text", format_sketch("digest"), "line"
    )
    fingerprints = {
        (text if words_of(text) else "", formatted)
        for text, formatted, _ in df.collect()
    }
    assert (
        len(fingerprints)
        == len(dict(fingerprints))
        == len(set(dict(fingerprints).values()))
        == 6
    )
    assert dict(fingerprints)[""] == "[]"
    assert collect_sorted(df, "line") == [("mine",)] * len(EDGE_CASE_ROWS)


def test_compare_versions_joins_on_doc_id(spark, odd_docs, no_docs):
    old_df = documents(spark, ["a\nb", "gone", None])
    new_df = documents(
        spark, [(0, "a\nb\nc\nd", None, None)] * 2 + [(9, "new", None, None)]
    )
    actual = collect_sorted(
        compare_versions(old_df, new_df),
        "doc_id",
        "size(removed)",
        "size(added)",
        "likeness",
    )
    assert actual == [(0, 0, 2, 0.5), (1, 1, 0, 0), (2, 0, 0, 1), (9, 0, 1, 0)]
    unchanged_df = compare_versions(odd_docs, odd_docs).filter("doc_id IS NOT NULL")
    assert set(collect_sorted(unchanged_df, "likeness")) == {(1,)}
    assert compare_versions(no_docs, no_docs).isEmpty()

"""Test line deduplication against a brute-force all-pairs comparison."""

import itertools
import random
import string

from ladderbook.llm import line_dedup
from ladderbook.llm.corpus import with_document_key
from ladderbook.llm.line_dedup import (
    LineMatchConfig,
    _compute_minhash_buckets,
    dedup_lines,
)
from ladderbook.llm.scratch import Scratch
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    reference_components,
    documents,
    replace_words,
    make_sentence,
    words_of,
)
from tests.support import measured, collect_sorted, settings


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def is_near_duplicate(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 80 * len(a | b)


def brute_force_dedup(texts: list[str]) -> list[str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = {
        index: shingles(line) for index, (_, line) in enumerate(lines) if words_of(line)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    ]
    roots = reference_components(range(len(lines)), edges)
    unique_lines = [lines[index] for index, root in roots.items() if index == root]
    return [
        "\n".join(line for doc_id, line in unique_lines if doc_id == n)
        for n in range(len(texts))
    ]


def test_keeps_first_line_of_each_component(spark):
    original = make_sentence(1, 70)
    edit_chain = [
        replace_words(original, *range(0, 7 * num_edits, 7)) for num_edits in range(10)
    ]
    assert not is_near_duplicate(shingles(edit_chain[0]), shingles(edit_chain[-1]))
    other_lines = [
        replace_words(make_sentence(2, 12), n, word="entirely-different")
        for n in range(12)
    ]
    texts = [
        f"Menu\n{edit_chain[7 * n % 10]}\n\n{other_lines[n]}\n{make_sentence(n + 9, 25)}\n"
        for n in range(12)
    ]
    texts += [
        "=" * 40 + "\n" + "=" * 90 + "\nmenu\nMenu",
        "héllo wörld ünïcode " * 5 + "a",
    ] * 2
    expected = brute_force_dedup(texts)
    assert sum(line in text for line in edit_chain for text in expected) == 1
    actual = collect_sorted(
        dedup_lines(documents(spark, texts)), "doc_id", "text", "n_chars"
    )
    assert actual == [(n, text, len(text)) for n, text in enumerate(expected)]


def test_deduplicates_borderline_pairs_only_when_threshold_is_met(spark):
    lines = [make_sentence(seed, 40) for seed in range(600)]
    pairs = [
        (line, replace_words(line, 9, 29, word="q" * (1 + n % 5)))
        for n, line in enumerate(lines)
    ]
    expected_ids = {
        n for n, pair in enumerate(pairs) if is_near_duplicate(*map(shingles, pair))
    }
    assert 150 < len(expected_ids) < 550
    deduped_df = dedup_lines(documents(spark, map("\n".join, pairs))).filter(
        "n_lines_removed = 1"
    )
    actual_ids = {doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")}
    assert actual_ids <= expected_ids and len(actual_ids) >= 0.98 * len(expected_ids)
    assert LineMatchConfig().recall(0.8) > 0.99


def test_short_lines_meet_expected_recall(spark):
    # Synthetic lines of 12 to 30 characters, each paired with its shortest near-duplicate prefix.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices(string.ascii_letters, k=12 + n % 19))
        for n in range(19 * 500)
    ]
    pairs = [(line, line[: -((len(line) - 7) // 5)]) for line in lines]
    assert all(is_near_duplicate(*map(shingles, pair)) for pair in pairs)
    unchanged_df = dedup_lines(documents(spark, map("\n".join, pairs))).filter(
        "n_lines_removed = 0"
    )
    missed_lengths = [
        len(lines[doc_id]) for (doc_id,) in collect_sorted(unchanged_df, "doc_id")
    ]
    assert len(missed_lengths) <= (1 - LineMatchConfig().recall(0.8)) * len(pairs)
    assert all(missed_lengths.count(length) <= 0.01 * 500 for length in range(12, 31))


def test_minhash_bounds_codegen_size_and_preserves_ansi_mode(spark, capsys):
    lines_df = spark.range(3).selectExpr(
        "id AS line_hash", "id AS line_check", "string(id) AS line"
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.ansi.enabled": "true"}
    ):
        buckets_df = _compute_minhash_buckets(lines_df, LineMatchConfig())
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"
        assert (
            len({bucket for row in buckets_df.collect() for bucket in row.buckets})
            == 3 * 12
        )
        buckets_df.explain("codegen")
    assert len(capsys.readouterr().out) < 800_000


def test_minhash_values_are_not_shuffled(spark):
    # Synthetic lines with no near-duplicates. The 48 MinHash values would add about 250 bytes per line.
    rng = random.Random(0)
    lines = ["".join(rng.choices(string.ascii_letters, k=16)) for _ in range(20_000)]
    docs = documents(spark, ("\n".join(lines[n::100]) for n in range(100)))
    with measured(spark) as metrics:
        assert dedup_lines(docs).filter("n_lines_removed > 0").isEmpty()
    assert metrics["shuffled_bytes"] < 400 * len(lines)


def test_hash_cutoff_preserves_buckets_even_for_repetitive_lines(spark):
    lines = [make_sentence(seed, 1 + seed) for seed in range(200)]
    lines += [
        make_sentence(seed, 3) * repeats
        for seed in range(20)
        for repeats in (2, 9, 300)
    ]
    docs = with_document_key(documents(spark, lines * 2))
    config = LineMatchConfig()
    distinct_df = line_dedup._explode_lines(docs).select("line_hash", "line").distinct()
    expected_df = _compute_minhash_buckets(distinct_df, config).selectExpr(
        "line_hash", "explode(buckets)"
    )
    with Scratch(spark, "signatures") as scratch:
        signatures_df, members_df = line_dedup._build_lsh_index(docs, config, scratch)
        assert collect_sorted(
            members_df.join(signatures_df, "node"), "line_hash", "bucket"
        ) == collect_sorted(expected_df)
        assert collect_sorted(signatures_df, "copies") == [(2,)] * len(lines)
        assert 40 <= signatures_df.filter("NOT is_exact").count() <= 65


def test_deduplicates_repetitive_and_invalid_utf8_lines(spark):
    # Synthetic lines; the last two deliberately end in invalid UTF-8 bytes.
    line = make_sentence(1, 30).encode()
    texts = [b"tick tock " * 2, b"tick tock " * 500, b"ding dong " * 500]
    texts += [line + b"\xff", line + b"\xed\xa0\x80!"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text binary")
    deduped_df = dedup_lines(docs.selectExpr("doc_id", "string(text) AS text"))
    assert collect_sorted(deduped_df.filter("n_lines_removed = 1"), "doc_id") == [
        (1,),
        (4,),
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduped_df = dedup_lines(odd_docs)
    assert deduped_df.columns == [*odd_docs.columns, "n_lines", "n_lines_removed"]
    expected = [
        (doc_id, "" if doc_id == 2 else text, "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_sorted(deduped_df, "doc_id", "text", "cut"), key=repr
    ) == sorted(expected, key=repr)
    assert deduped_df.filter("doc_id = 6").first().n_lines == LONG_TEXT.count("\n") + 1
    assert dedup_lines(no_docs).isEmpty()

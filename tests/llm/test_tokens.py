"""Verify token counts and IDs against the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ladderbook.llm import queries, tokens
from ladderbook.llm.texts import iter_slices
from ladderbook.llm.tokens import (
    TokenCounter,
    TokenEncoder,
    count_tokens,
    read_tokenizer,
    resolve_tokenizer_path,
    whole_tokens,
)
from tests.llm.corpora import EDGE_CASE_ROWS

# Fragments that trigger tokenizer edge cases at their boundaries.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ᠎ ​ 　",
    *"aZ9.'Σİé́à…中😀\x00",
    *("the", " the", "'s", "'LL", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_segmented_tokenization_matches_full_text_ids_and_counts(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokens, "_REMEMBERED_SEGMENTS", 50)
    tokenizer = read_tokenizer(spark, resolve_tokenizer_path(name))
    counter = TokenCounter(tokenizer)
    encoder = TokenEncoder(tokenizer)

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            min_size=1,
        )
    )
    def assert_matches_library(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        (batch,) = iter_slices(pa.array(texts))
        ids, offsets = encoder.encode(batch)
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert counter.count(batch).tolist() == [
            len(token_ids) for token_ids in expected
        ]

    assert_matches_library()


def test_vocabulary_entry_split_by_bpe_merges_skips_fast_path():
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert whole_tokens(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer).count(
        next(iter_slices(pa.array(["abc bc"])))
    ).tolist() == [3]


def test_text_is_not_segmented_when_tokenizer_merges_across_spaces():
    vocabulary = {token: n for n, token in enumerate(["a", " ", "a ", "a a"])}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")]))
    assert TokenCounter(tokenizer).count(
        next(iter_slices(pa.array(["a a"])))
    ).tolist() == [1]


def test_sample_token_counts_match_library(spark, sample_dir, sample_docs):
    tokenizer = read_tokenizer(
        spark, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    rows = queries.token_counts(spark, sample_dir).join(sample_docs, "doc_id").collect()
    encoded = tokenizer.encode_batch(
        [row.text for row in rows], add_special_tokens=False
    )
    expected = [
        (len(r.text.encode()), len(e), len(e) > 2048) for r, e in zip(rows, encoded)
    ]
    assert [row[1:4] for row in rows] == expected and len(rows) == sample_docs.count()


def test_count_tokens_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    tokenizer = read_tokenizer(spark, path)
    rows = count_tokens(odd_docs, path).collect()
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(row.text or "")) for row in rows
    ]
    assert [row["odd.name"] for row in rows] == ["mine"] * len(EDGE_CASE_ROWS)
    assert count_tokens(no_docs, path).isEmpty()

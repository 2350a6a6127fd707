"""Test packed pieces against the tokenizer output, and check their Hilbert curve ordering."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from ladderbook.llm import queries, tokens
from ladderbook.llm.packing import (
    PackingConfig,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from ladderbook.llm.tokens import read_tokenizer, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_sentence
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def pieces(spark, sample_dir, sample_docs):
    packed_df = queries.packed_pieces(spark, sample_dir).join(sample_docs, "doc_id")
    return packed_df.orderBy("sequence_id", "offset").collect()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    grid = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(grid.T, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packs_every_token_exactly_once_without_gaps(spark, path, pieces, sample_docs):
    tokenizer = read_tokenizer(spark, path)
    global_offset = 0
    doc_offsets = Counter()
    encodings = tokenizer.encode_batch(
        [piece.text for piece in pieces], add_special_tokens=False
    )
    for piece, encoding in zip(pieces, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert 0 < piece.length <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        global_offset += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert len(doc_offsets) == sample_docs.count()


def test_adjacent_documents_are_similar(pieces):
    first_pieces = [piece for piece in pieces if piece.start == 0]
    same_lang_rate = np.mean(
        [a.lang == b.lang for a, b in zip(first_pieces, first_pieces[1:])]
    )
    baseline_rate = sum(
        (n / len(first_pieces)) ** 2
        for n in Counter(p.lang for p in first_pieces).values()
    )
    assert same_lang_rate > 0.8 and baseline_rate < 0.45
    texts = [piece.text for piece in first_pieces]
    assert len(list(itertools.groupby(texts))) == len(set(texts))


@pytest.mark.parametrize("empty_texts, last", [(12, [1] * 4), (11, [1] * 3 + [7] * 5)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, path, empty_texts, last
):
    config = PackingConfig(sequence_tokens=8)
    packed_df = pack_documents(documents(spark, [""] * empty_texts), path, config)
    sequences = collect_sorted(
        assemble_sequences(packed_df, config, pad_id=7), "sequence_id", "ids", "doc_ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids, _ in sequences] == [
        [1] * 8,
        last,
    ]
    assert sequences[0][2] == list(range(8))


def test_spread_copies_orders_by_copy_index_then_curve_key(spark, path, no_docs):
    config = PackingConfig(sequence_tokens=64, spread_copies=True)
    copies = {n: 1 + n % 3 for n in range(30)} | {None: 3}
    rows = [
        (n, make_sentence(99 if n is None else n, 40))
        for n in copies
        for _ in range(copies[n])
    ]
    packed_df = pack_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), path, config
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    seen, sort_keys, global_offset = Counter(), [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 64)
        global_offset += piece.length
        if piece.start == 0:
            sort_keys.append((seen[piece.doc_id], piece.curve_key))
            seen[piece.doc_id] += 1
    assert seen == copies and sort_keys == sorted(sort_keys)
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)
    assert pack_documents(no_docs, path, config).isEmpty()


def test_handles_edge_cases_repartitioning_and_empty_input(
    spark, path, odd_docs, no_docs
):
    packed_df = pack_documents(odd_docs, path)
    tokenizer = read_tokenizer(spark, path)
    total_tokens = sum(
        len(tokenizer.encode(row[1] or "")) + 1 for row in EDGE_CASE_ROWS
    )
    assert collect_sorted(packed_df, "count_if(start = 0)", "sum(length)") == [
        (len(EDGE_CASE_ROWS), total_tokens)
    ]
    assert collect_sorted(packed_df) == collect_sorted(
        pack_documents(odd_docs.coalesce(1), path)
    )
    assert pack_documents(no_docs, path).isEmpty()


def test_vocabulary_is_parsed_only_on_executors(spark, path, monkeypatch):
    text = make_sentence(1, 20)
    ids = read_tokenizer(spark, path).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(tokens, "Tokenizer", None)
    packed_df = pack_documents(documents(spark, [text]), path)
    assert np.frombuffer(packed_df.first().ids, "<u4").tolist() == [*ids, 1]

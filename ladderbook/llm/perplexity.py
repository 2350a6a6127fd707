"""Score documents by perplexity under a trigram model trained on a trusted corpus.

The model is interpolated Kneser-Ney with three discounts per order (Chen and Goodman, 1998). Its
counts grow with the corpus, so they stay in Spark, sharded so that each trigram can be scored by a
single shard (Brants et al., 2007). Document trigrams are shuffled to their shards and joined with
the counts to produce partial sums. All three orders are sharded, so every training word keeps its
own counts regardless of vocabulary size.

A word's id is its 64-bit hash, and the key of a trigram ``u v w`` is a column of the ids
``v, u, w``. Keys are range-partitioned into shards and shuffled in sorted, compressed blocks. To
keep blocks small, frequent words are dictionary-encoded as short ids; this does not affect results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.llm.scratch import Scratch
from ladderbook.llm.texts import (
    sizes_to_offsets,
    segment_ids,
    configure_executors,
    concat_ranges,
    iter_slices,
    word_hashes,
)
from ladderbook.operators.rows import union_all
from ladderbook.session import materialize, get_shuffle_partitions

# The start marker is only used as context and the end marker is only predicted, so they share an id.
_BORDER, _HASH_FOLLOWS, _FIRST_WORD = 0, 1, 2
_SHORT_IDS = 1_000_000
_HASH_RANGE_BITS = 16
_PAIR_BITS = 32
_SLICE_BYTES = 4 << 20
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])
_LOAD_SAMPLE = 0.02
_PACKED_REQUEST_BYTES = 4
# Fixed-point unit for shuffled sums; finer than the nine decimal places kept in scores.
_LOG_UNIT = 2.0**-32
_BINS_PER_NAT = 1000

_COUNT_BLOCK_SCHEMA = "shard long, keys binary, counts binary"
_TEXT_KEY = "xxhash64(doc_id, text) AS text_key"


@dataclass(frozen=True)
class ShardLayout:
    """Shard boundaries and the hashes of ``frequent`` words, ordered by short id."""

    frequent: np.ndarray
    shard_starts: np.ndarray

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram key and text index for every word and end-of-text marker."""
        hashes, offsets = word_hashes(texts, lower=True)
        sizes = np.diff(offsets)
        starts = sizes_to_offsets(sizes + 3)
        short_ids = (self._index.get_indexer(hashes) + _FIRST_WORD).astype(np.uint64)
        ids = np.full(starts[-1], _BORDER, np.uint64)
        ids[concat_ranges(starts[:-1] + 2, sizes)] = np.where(
            short_ids >= _FIRST_WORD, short_ids, hashes
        )
        num_trigrams = np.where(sizes > 0, sizes + 1, 0)
        indices = concat_ranges(starts[:-1], num_trigrams)
        return _keys(ids[1:][indices], ids[indices], ids[2:][indices]), segment_ids(
            sizes_to_offsets(num_trigrams)
        )

    def by_shard(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield ``(shard, slice)`` for each shard that contains any of ``sorted_keys``."""
        positions = self.places(sorted_keys)
        bounds = np.append(
            np.searchsorted(positions, self.shard_starts), len(positions)
        )
        return (
            (s, slice(bounds[s], bounds[s + 1]))
            for s in np.flatnonzero(np.diff(bounds)).tolist()
        )

    def by_middle_word(self, sorted_ids: np.ndarray) -> Iterator[slice]:
        """Yield, per shard, the slice of ``sorted_ids`` that can be its trigrams' middle words."""
        slots = self._slots(sorted_ids)
        first_slots = self.shard_starts >> _PAIR_BITS
        ends = np.append(
            np.searchsorted(slots, first_slots[1:], side="right"), len(slots)
        )
        return map(slice, np.searchsorted(slots, first_slots), ends)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return np.searchsorted(self.shard_starts, self.places(keys), side="right") - 1

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Map keys to range-partitioning positions comparable with ``shard_starts``.

        Middle words that share a slot are not split across shards, which preserves key order.
        """
        middle_slots, prev_slots = self._slots(keys[:2])
        return _pair_keys(
            middle_slots, prev_slots * (middle_slots < _FIRST_WORD + len(self.frequent))
        )

    def _slots(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to slots: one per short id, followed by one per equal-width hash range."""
        first_hash_slot = np.uint64(_FIRST_WORD + len(self.frequent))
        hash_range = ids >> np.uint64(64 - _HASH_RANGE_BITS)
        return (np.minimum(ids, first_hash_slot) + hash_range).view(np.int64)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.frequent)


@dataclass(frozen=True)
class TrigramModel:
    """Sharded ``counts`` of orders 1 to 3, with each order's count-of-counts in ``spectra``."""

    layout: ShardLayout
    counts: DataFrame
    spectra: dict[int, np.ndarray]


def train_trigram_model(
    trusted_docs: DataFrame, *, shards: int | None = None
) -> TrigramModel:
    """Train a trigram model on the full ``text`` of every row, including duplicate rows.

    Words are split on ASCII whitespace, A to Z are lowercased, and the vocabulary is not pruned.
    Each shard must fit in a task's memory; the default is one shard per shuffle partition. If the
    corpus has no words, the model is uniform.
    """
    spark = trusted_docs.sparkSession
    configure_executors(spark)
    model_storage = Scratch(spark, "trigram-model")
    with Scratch(spark, "trigram-training") as scratch:
        texts = scratch.store(trusted_docs.selectExpr("string(text)"))
        layout = _build_shard_layout(
            texts, shards or get_shuffle_partitions(texts), scratch
        )
        broadcast_layout = spark.sparkContext.broadcast(layout)

        def count_ngrams(rows: DataFrame, extract_keys: Callable) -> DataFrame:
            def build_blocks(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for keys in (
                    keys
                    for batch in batches
                    for keys in extract_keys(batch)
                    if keys.size
                ):
                    yield _count_blocks(keys, broadcast_layout.value)

            blocks_by_shard = rows.mapInArrow(
                build_blocks, _COUNT_BLOCK_SCHEMA
            ).groupBy("shard")
            return blocks_by_shard.applyInArrow(
                _sum_blocks, f"{_COUNT_BLOCK_SCHEMA}, spectrum array<long>"
            )

        # Lower orders use continuation counts: the number of distinct contexts of each n-gram.
        def extract_trigrams(batch):
            return (
                broadcast_layout.value.trigrams(text_slice)[0]
                for text_slice in iter_slices(batch["text"], _SLICE_BYTES)
            )

        def extract_bigrams(batch):
            return (_keys(w, 0, v) for v, _, w in map(_unpack_keys, batch["keys"]))

        def extract_unigrams(batch):
            return (_keys(w, 0, 0) for w, _, _ in map(_unpack_keys, batch["keys"]))

        trigrams = model_storage.store(count_ngrams(texts, extract_trigrams))
        bigrams = scratch.store(count_ngrams(trigrams, extract_bigrams))
        lower_orders = bigrams.mapInArrow(
            lambda rows: _replicate_lower_orders(rows, broadcast_layout.value),
            f"{_COUNT_BLOCK_SCHEMA}, n long",
        )
        counts = trigrams.selectExpr("shard", "keys", "counts", "3L AS n").union(
            model_storage.store(lower_orders)
        )
        counts_by_order = {
            3: trigrams,
            2: bigrams,
            1: count_ngrams(bigrams, extract_unigrams),
        }
        return TrigramModel(
            layout,
            counts,
            {n: _count_of_counts(rows) for n, rows in counts_by_order.items()},
        )


def score_documents(docs: DataFrame, model: TrigramModel, passes: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``perplexity`` over its words and end marker.

    Perplexity is null if the text is null or has no words. Rows with null or duplicate ids are
    scored normally, and other columns are ignored. Shards are joined in several ``passes`` over the
    texts, which reduces peak shuffle space without affecting the result.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    texts = docs.selectExpr(_TEXT_KEY, "string(text)")
    # Sort so that a retried task splits its texts into the same slices.
    sorted_texts = texts.sortWithinPartitions("text_key")
    broadcast_metadata = spark.sparkContext.broadcast((model.layout, model.spectra))
    num_shards = len(model.layout.shard_starts)
    with Scratch(spark, "perplexity") as scratch:
        tokens, request_bytes = _estimate_shard_loads(
            texts, broadcast_metadata, num_shards
        )
        salt_counts = _tasks_per_shard(tokens, get_shuffle_partitions(texts))
        shuffle_bytes = request_bytes + salt_counts * _stored_bytes(
            model.counts, num_shards
        )
        partial_sums = union_all(
            scratch.store(
                _query_shards(
                    sorted_texts,
                    model.counts,
                    broadcast_metadata,
                    salt_counts,
                    shard_ids[0],
                    shard_ids[-1],
                )
            )
            for shard_ids in _plan_balanced_passes(shuffle_bytes, passes)
        )
        # Round to remove floating-point differences caused by summation order.
        perplexity = "exp(-rint(sum(log_sum) / sum(tokens) * 1e9) / 1e9) AS perplexity"
        scores = partial_sums.groupBy("text_key").agg(F.expr(perplexity))
        keyed_docs = docs.selectExpr("doc_id", "lang", _TEXT_KEY)
        return materialize(keyed_docs.join(scores, "text_key", "left").drop("text_key"))


def threshold_by_language(scored_docs: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-language ``threshold`` and a ``kept`` flag for perplexities at or below it.

    The threshold is the ``quantile`` of the perplexities for each ``lang``, rounded up by at most
    0.1%, so ties are kept together. A null language forms its own group, and rows with a null
    perplexity are not kept. Existing columns with these two names are overwritten.
    """
    bin_expr = f"ceil(ln(perplexity) * {_BINS_PER_NAT})"
    max_bin_expr = f"bigint(percentile_disc({quantile}) WITHIN GROUP (ORDER BY {bin_expr})) AS highest"
    # Binning keeps the number of distinct values held by this aggregate small at any scale.
    thresholds = materialize(
        scored_docs.groupBy(F.expr("struct(lang) AS language")).agg(
            F.expr(max_bin_expr)
        )
    )
    binned_docs = scored_docs.selectExpr(
        "struct(*) AS row", "struct(lang) AS language", f"{bin_expr} AS level"
    )
    flagged_row = (
        F.col("row")
        .withField("threshold", F.expr(f"exp(highest / {_BINS_PER_NAT})"))
        .withField("kept", F.expr("coalesce(level <= highest, false)"))
    )
    return (
        binned_docs.join(thresholds, "language", "left")
        .select(flagged_row.alias("row"))
        .select("row.*")
    )


def _build_shard_layout(texts: DataFrame, shards: int, scratch: Scratch) -> ShardLayout:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            words, counts = np.unique(
                word_hashes(text_slice, lower=True)[0], return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "uses": counts})

    partial_counts = texts.mapInArrow(count_words, "word long, uses long")
    word_counts = scratch.store(
        partial_counts.groupBy("word").agg(F.expr("sum(uses) AS uses"))
    )
    # Safe to collect: there are fewer than sqrt(2 * total words) distinct frequencies.
    histogram = sorted(word_counts.groupBy("uses").count().collect(), reverse=True)
    frequencies, num_types = np.array(histogram, np.int64).reshape(-1, 2).T
    is_rare = np.cumsum(num_types) > _SHORT_IDS
    frequent = word_counts.where(
        f"uses > {frequencies[is_rare].max(initial=0)}"
    ).toArrow()
    frequent = frequent.sort_by([("uses", "descending"), ("word", "ascending")])

    # Balance shards by token count, splitting a frequent middle word by its preceding word.
    num_hash_ranges = 1 << _HASH_RANGE_BITS
    hash_range_loads = np.full(
        num_hash_ranges, frequencies[is_rare] @ num_types[is_rare] / num_hash_ranges
    )
    slot_loads = np.concatenate(
        [[texts.count() + 1, 0], frequent["uses"], hash_range_loads]
    )
    load_cdf = np.append(0, np.cumsum(slot_loads)) / slot_loads.sum()
    quantiles = np.arange(shards) / shards
    middle_slots = np.searchsorted(load_cdf, quantiles, side="right") - 1
    slot_fractions = (quantiles - load_cdf[middle_slots]) / np.diff(load_cdf)[
        middle_slots
    ]
    prev_slots = np.searchsorted(load_cdf, slot_fractions, side="right") - 1
    return ShardLayout(
        frequent["word"].to_numpy().view(np.uint64),
        np.unique(_pair_keys(middle_slots, prev_slots)),
    )


def _count_blocks(keys: np.ndarray, layout: ShardLayout) -> pa.RecordBatch:
    keys, counts = _sum_by_key(keys, np.ones(keys.shape[1], np.int64))
    blocks = [
        _encode_block(shard, keys[:, key_slice], counts[key_slice])
        for shard, key_slice in layout.by_shard(keys)
    ]
    return pa.RecordBatch.from_pylist(blocks)


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    """Merge a shard's blocks into one and add its partial :func:`_count_of_counts`."""
    keys, counts = _merge_blocks(blocks)
    spectrum = [
        *(np.count_nonzero(counts == n) for n in (1, 2, 3, 4)),
        len(counts),
        counts.sum(),
    ]
    block = _encode_block(blocks["shard"][0].as_py(), keys, counts)
    return pa.Table.from_pylist([block | {"spectrum": spectrum}])


def _replicate_lower_orders(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Replicate the counts of ``v w``, ``v`` and ``w`` to all shards with trigrams ``u v w``.

    All bigrams ending in a word are in the same block, and their number is its continuation count.
    """
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        (w, _, v), counts = _merge_blocks(block)
        words, word_indices, word_counts = np.unique(
            w, return_inverse=True, return_counts=True
        )
        order = np.argsort(v, kind="stable")
        shard_slices = zip(
            layout.by_middle_word(v[order]), layout.by_middle_word(words)
        )
        for shard, (bigram_slice, word_slice) in enumerate(shard_slices):
            bigram_indices = order[bigram_slice]
            unigram_indices = np.union1d(
                word_indices[bigram_indices],
                np.arange(word_slice.start, word_slice.stop),
            )
            if len(unigram_indices):
                blocks = [
                    _encode_block(
                        shard,
                        _keys(words[unigram_indices], 0, 0),
                        word_counts[unigram_indices],
                    )
                    | {"n": 1},
                    _encode_block(
                        shard,
                        _keys(v[bigram_indices], 0, w[bigram_indices]),
                        counts[bigram_indices],
                    )
                    | {"n": 2},
                ]
                yield pa.RecordBatch.from_pylist(blocks)


def _count_of_counts(shards: DataFrame) -> np.ndarray:
    """Return how many n-grams have counts 1, 2, 3 and 4, then the distinct and total counts."""
    sum_exprs = (f"coalesce(sum(spectrum[{i}]), 0)" for i in range(6))
    return np.array(shards.selectExpr(*sum_exprs).first(), float)


def _discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using defaults if the corpus is too small."""
    n = spectrum[:4]
    if not n.all():
        return _FALLBACK_DISCOUNTS
    counts = np.arange(1, 4)
    discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


def _unigram_probabilities(counts: np.ndarray, spectrum: np.ndarray) -> np.ndarray:
    """Return unigram probabilities interpolated with a uniform distribution.

    The uniform distribution covers the vocabulary, the end marker and the unknown word.
    """
    n1, n2, _, _, num_types, total = spectrum
    if not total:
        return np.full(len(counts), 1 / 2)
    discounts = _discounts(spectrum)
    backoff_mass = discounts[1:] @ [n1, n2, num_types - n1 - n2]
    return (
        counts - discounts[np.minimum(counts, 3)] + backoff_mass / (num_types + 1)
    ) / total


class _NgramCounts:
    """Discounted counts for one n-gram order, keyed by context and predicted word."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        applied_discounts = discounts[np.minimum(counts, 3)]
        self._keys = keys
        self._kept = counts - applied_discounts
        self._contexts, self._totals = _sum_by_sorted_key(keys >> _PAIR_BITS, counts)
        self._freed = _sum_by_sorted_key(keys >> _PAIR_BITS, applied_discounts)[1]

    def interpolate(self, keys: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return the probabilities of ``keys``, interpolated with those of the ``lower`` order."""
        if not len(self._keys):
            return lower
        context_indices, has_context = _look_up(self._contexts, keys >> _PAIR_BITS)
        ngram_indices, has_ngram = _look_up(self._keys, keys)
        interpolated = (
            self._kept[ngram_indices] * has_ngram + self._freed[context_indices] * lower
        ) / self._totals[context_indices]
        return np.where(has_context, interpolated, lower)


class _Shard:
    """One shard's n-gram counts. Local word and context ids start at 1; 0 means unknown."""

    def __init__(self, count_blocks: pa.Table, spectra: dict[int, np.ndarray]):
        (words, word_counts), (bigrams, bigram_counts), (trigrams, trigram_counts) = (
            _merge_blocks(count_blocks.filter(count_blocks["n"].to_numpy() == n))
            for n in (1, 2, 3)
        )
        self._words = pd.Index(
            np.sort(pd.unique(np.concatenate([words[0], trigrams[1]])))
        )
        counts = np.zeros(len(self._words) + 1, np.int64)
        counts[self._numbers(words[0])] = word_counts
        self._unigrams = _unigram_probabilities(counts, spectra[1])
        keys = _pair_keys(self._numbers(bigrams[0]), self._numbers(bigrams[2]))
        self._bigrams = _NgramCounts(keys, bigram_counts, _discounts(spectra[2]))
        v, u, w = map(self._numbers, trigrams)
        self._contexts, context_ids = np.unique(
            np.append(0, _pair_keys(v, u)), return_inverse=True
        )
        self._trigrams = _NgramCounts(
            _pair_keys(context_ids[1:], w), trigram_counts, _discounts(spectra[3])
        )

    def log_terms(self, keys: np.ndarray) -> np.ndarray:
        """Return one term per trigram, such that a text's terms sum to its log probability.

        The shard may lack the count of a ``w`` that never followed ``v``, but the probability is
        then a multiple of the unigram probability of ``w``. Each term therefore defers that factor
        to the next trigram, whose middle word is ``w``. The end marker's factor is included in the
        text's first trigram.
        """
        v, u, w = map(self._numbers, keys)
        context_ids, has_context = _look_up(self._contexts, _pair_keys(v, u))
        unigram_probs = self._unigrams[w]
        bigram_probs = self._bigrams.interpolate(_pair_keys(v, w), unigram_probs)
        trigram_probs = self._trigrams.interpolate(
            _pair_keys(context_ids * has_context, w), bigram_probs
        )
        return np.log(trigram_probs / unigram_probs * self._unigrams[v])

    def _numbers(self, ids: np.ndarray) -> np.ndarray:
        return self._words.get_indexer(ids) + 1


def _estimate_shard_loads(
    texts: DataFrame, broadcast_metadata, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each shard's trigram lookup count and request bytes from a sample."""

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = broadcast_metadata.value[0]
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            keys = layout.trigrams(text_slice)[0]
            key_shards = layout.shard_of(keys)
            hash_shards = key_shards.repeat(_is_hash(keys).sum(axis=0))
            counts = [
                np.bincount(shard_ids, minlength=shards)
                for shard_ids in (key_shards, hash_shards)
            ]
            yield pa.record_batch(
                [np.arange(shards), *counts], ["shard", "tokens", "hashes"]
            )

    sample = texts.select("text").sample(_LOAD_SAMPLE, seed=0)
    partial_counts = sample.mapInArrow(
        count_lookups, "shard long, tokens long, hashes long"
    )
    token_counts, hash_counts = (
        _shard_sums(partial_counts, shards, "tokens", "hashes") / _LOAD_SAMPLE
    )
    return token_counts, _PACKED_REQUEST_BYTES * token_counts + 8 * hash_counts


def _stored_bytes(counts: DataFrame, shards: int) -> np.ndarray:
    return _shard_sums(counts, shards, "length(keys) + length(counts)")[0]


def _shard_sums(rows: DataFrame, shards: int, *value_exprs: str) -> np.ndarray:
    sums = np.zeros((len(value_exprs), shards))
    for shard, *totals in (
        rows.groupBy("shard").agg(*map(F.sum, map(F.expr, value_exprs))).collect()
    ):
        sums[:, shard] = totals
    return sums


def _tasks_per_shard(tokens: np.ndarray, num_tasks: int) -> np.ndarray:
    """Return the number of tasks (salt buckets) to spread each shard's lookups across."""
    max_tokens_per_task = 2 * max(tokens.sum(), 1) / max(len(tokens), num_tasks)
    return np.maximum(1, np.ceil(tokens / max_tokens_per_task)).astype(np.int64)


def _plan_balanced_passes(sizes: np.ndarray, passes: int) -> list[np.ndarray]:
    """Split shards into contiguous ranges of roughly equal total size, one per pass.

    Splitting by shard count would be skewed: the last shards hold rare words and are much larger.
    """
    midpoints = np.cumsum(sizes) - sizes / 2
    split_points = np.searchsorted(
        midpoints, sizes.sum() * np.arange(1, passes) / passes
    )
    return [
        shard_ids
        for shard_ids in np.split(np.arange(len(sizes)), split_points)
        if len(shard_ids)
    ]


def _query_shards(
    texts: DataFrame,
    counts: DataFrame,
    broadcast_metadata,
    salt_counts: np.ndarray,
    first_shard: int,
    last_shard: int,
) -> DataFrame:
    """Compute each text's ``tokens`` and ``log_sum`` over an inclusive range of shards.

    Texts are identified by their index within a slice, and one block per slice carries the text
    keys in ``roster``. Responses are aggregated immediately, so the stored output of a pass does
    not grow with its number of shards.
    """

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        layout = broadcast_metadata.value[0]
        low, high = np.append(layout.shard_starts, np.iinfo(np.int64).max)[
            [first_shard, last_shard + 1]
        ]
        for batch in batches:
            remaining_keys = batch["text_key"].to_numpy()
            for text_slice in iter_slices(batch["text"], _SLICE_BYTES):
                text_keys, remaining_keys = np.split(remaining_keys, [len(text_slice)])
                keys, text_of = layout.trigrams(text_slice)
                positions = layout.places(keys)
                indices = np.flatnonzero((positions >= low) & (positions < high))
                indices = indices[np.lexsort((keys[2][indices], positions[indices]))]
                blocks = list(
                    _build_requests(
                        keys[:, indices],
                        text_of[indices],
                        text_keys,
                        layout,
                        salt_counts,
                    )
                )
                if blocks:
                    yield pa.RecordBatch.from_pylist(blocks)

    def score_group(requests: pa.Table, count_blocks: pa.Table) -> pa.Table:
        return _score_requests(requests, count_blocks, broadcast_metadata.value[1])

    request_schema = (
        "shard long, lane long, slice long, roster binary, keys binary, text_of binary"
    )
    salt_counts_col = F.from_json(F.lit(str(salt_counts.tolist())), "array<long>")
    salt = F.explode(
        F.sequence(
            F.lit(0).cast("long"), salt_counts_col[F.col("shard").cast("int")] - 1
        )
    )
    replicated_counts = counts.where(
        f"shard BETWEEN {first_shard} AND {last_shard}"
    ).withColumn("lane", salt)
    return (
        texts.mapInArrow(generate_requests, request_schema)
        .groupBy("shard", "lane")
        .cogroup(replicated_counts.groupBy("shard", "lane"))
        .applyInArrow(
            score_group, "slice long, roster binary, tokens binary, log_sums binary"
        )
        .groupBy("slice")
        .applyInArrow(_sum_responses, "text_key long, tokens double, log_sum double")
    )


def _build_requests(
    keys: np.ndarray,
    text_of: np.ndarray,
    text_keys: np.ndarray,
    layout: ShardLayout,
    salt_counts: np.ndarray,
) -> Iterator[dict]:
    text_key_bytes = text_keys.tobytes()
    slice_id = xxhash.xxh64_intdigest(text_key_bytes) >> 1
    for i, (shard, key_slice) in enumerate(layout.by_shard(keys)):
        yield {
            "shard": shard,
            "lane": slice_id % salt_counts[shard],
            "slice": slice_id,
            "roster": b"" if i else text_key_bytes,
            "keys": _pack_keys(keys[:, key_slice]),
            "text_of": _pack(text_of[key_slice].astype("<u4")),
        }


def _score_requests(
    requests: pa.Table, count_blocks: pa.Table, spectra: dict[int, np.ndarray]
) -> pa.Table:
    shard = _Shard(count_blocks, spectra)
    tokens, log_sums = [], []
    for keys, text_of in zip(requests["keys"], requests["text_of"]):
        log_terms = shard.log_terms(_unpack_keys(keys))
        text_of = _unpack(text_of, "<u4")
        token_counts = np.bincount(text_of)
        tokens.append(_pack(token_counts.astype("<u4")))
        fixed_point_sums = np.rint(
            np.bincount(text_of, log_terms)[token_counts > 0] / _LOG_UNIT
        )
        log_sums.append(_pack(fixed_point_sums.astype("<i8")))
    response_cols = {
        "tokens": pa.array(tokens, pa.binary()),
        "log_sums": pa.array(log_sums, pa.binary()),
    }
    return pa.table(
        {"slice": requests["slice"], "roster": requests["roster"]} | response_cols
    )


def _sum_responses(answers: pa.Table) -> pa.Table:
    """Aggregate all shard responses for one slice into per-text totals."""
    text_keys = np.frombuffer(max(answers["roster"].to_pylist()), np.int64)
    tokens, log_sums = np.zeros((2, len(text_keys)))
    for packed_counts, packed_sums in zip(answers["tokens"], answers["log_sums"]):
        token_counts = _unpack(packed_counts, "<u4")
        tokens[: len(token_counts)] += token_counts
        log_sums[np.flatnonzero(token_counts)] += (
            _unpack(packed_sums, "<i8") * _LOG_UNIT
        )
    sums = pa.table({"text_key": text_keys, "tokens": tokens, "log_sum": log_sums})
    return sums.filter(tokens > 0)


def _keys(*ids) -> np.ndarray:
    return np.stack(np.broadcast_arrays(*(np.asarray(row, np.uint64) for row in ids)))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << _PAIR_BITS | second


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys


def _sum_by_sorted_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return sorted_keys[starts], np.add.reduceat(values, starts)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts."""
    order = np.lexsort(keys[::-1])
    keys = keys.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    starts = np.flatnonzero(is_first)
    return keys.take(starts, axis=1), np.add.reduceat(counts[order], starts)


def _merge_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode pre-aggregated blocks and merge them with :func:`_sum_by_key`."""
    keys = np.hstack([np.zeros((3, 0), np.uint64), *map(_unpack_keys, blocks["keys"])])
    counts = np.hstack(
        [np.zeros(0, np.int64), *(_unpack(b, "<i8") for b in blocks["counts"])]
    )
    return _sum_by_key(keys, counts) if len(blocks) > 1 else (keys, counts)


def _encode_block(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {
        "shard": shard,
        "keys": _pack_keys(keys),
        "counts": _pack(counts.astype("<i8")),
    }


def _is_hash(ids: np.ndarray) -> np.ndarray:
    return ids > np.iinfo(np.uint32).max


def _pack_keys(keys: np.ndarray) -> bytes:
    """Serialize keys as length-prefixed packed short ids, followed by the compressed hashes.

    ``_HASH_FOLLOWS`` marks the position of each hash among the short ids.
    """
    ids = keys.ravel()
    short_ids = np.where(_is_hash(ids), _HASH_FOLLOWS, ids).astype("<u4")
    packed = _pack(short_ids)
    hashes = ids[short_ids == _HASH_FOLLOWS].astype("<u8")
    return (
        len(packed).to_bytes(8, "little")
        + packed
        + zstandard.compress(hashes.tobytes(), 1)
    )


def _unpack_keys(block: pa.BinaryScalar) -> np.ndarray:
    data = block.as_py()
    end = 8 + int.from_bytes(data[:8], "little")
    ids = _unpack(pa.scalar(data[8:end], pa.binary()), "<u4").astype(np.uint64)
    ids[ids == _HASH_FOLLOWS] = np.frombuffer(zstandard.decompress(data[end:]), "<u8")
    return ids.reshape(3, -1)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress ``values``; shuffling groups the mostly zero high bytes together."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unpack(block: pa.BinaryScalar, kind: str) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block.as_py()), np.uint8)
    return byte_planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()

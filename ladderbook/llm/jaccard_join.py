"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple token orderings.

Under any global token ordering, two sets with enough overlap share a token in their prefixes.
Candidate pairs are generated from the ascending-frequency ordering, and are verified only if they
also share a prefix token under every additional ordering.

A document's shingle set holds the 64-bit hashes of its distinct ``width``-word sequences, after
ASCII lowercasing. A shorter text yields one shingle. A null text or one without words yields the
empty set and matches nothing. Two documents match if ``100 * intersection >= percent * union``.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs, listed
from ladderbook.llm.components import (
    cluster_buckets,
    find_roots,
    find_multi_root_buckets,
    node_id,
    generate_candidate_pairs,
    find_shared_buckets,
)
from ladderbook.llm.corpus import DOCUMENT_KEY, has_word, with_document_key
from ladderbook.llm.parity import may_reach_similarity, parity_bitmaps
from ladderbook.llm.scratch import Scratch
from ladderbook.llm.texts import apply_text_udf, window_hashes, word_hashes
from ladderbook.operators.membership import likely_matches
from ladderbook.session import materialize

_PREFILTER_MARGIN = 1.5
_MIN_SLACK = "least(x.room, y.room)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, Jaccard threshold in ``percent``, and number of token orderings."""

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if self.width < 1 or self.orders < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and orders must be positive, and percent from 1 to 100"
            )

    def reached(self, overlap: str) -> str:
        """Return a SQL predicate: sets ``x`` and ``y`` meet the threshold with this ``overlap``."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * (x.n_shingles + y.n_shingles)"


def find_near_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all
    ids in the component are null. Rows are compared by text, so those with a null or duplicate id
    are treated like any other. Other columns are ignored.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    are deduplicated, unless they have no words: such rows match nothing and are all kept.
    """
    canonical_keys = (
        _assign_components(docs, config)
        .filter("is_first")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    has_words = has_word("coalesce(text, '')")
    distinct_rows = with_document_key(docs.filter(has_words)).dropDuplicates(
        DOCUMENT_KEY
    )
    deduplicated = distinct_rows.join(canonical_keys, DOCUMENT_KEY).select("document.*")
    return deduplicated.union(docs.filter(f"NOT {has_words}"))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for each matching pair of distinct sets.

    A shingle set is identified by the minimum id of its documents. The output is quadratic in the
    size of a near-duplicate group, so prefer :func:`find_near_duplicate_components` when only the
    components are needed.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        _, sets, _, profiles = _index(docs, config, scratch)
        members = _prefix_members(profiles).selectExpr("*", "node AS root")
        members = members.join(
            scratch.store(find_multi_root_buckets(members)), "bucket"
        )
        candidates = generate_candidate_pairs(members, config.reached(_MIN_SLACK))
        return materialize(
            _verify_pairs(candidates, profiles, config)
            .join(sets.selectExpr("node AS a", "least_id AS id_a"), "a")
            .join(sets.selectExpr("node AS b", "least_id AS id_b"), "b")
            .selectExpr("array_sort(array(id_a, id_b)) AS ids", "jaccard")
            .selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "jaccard")
        )


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        rows, sets, full_sets, profiles = _index(docs, config, scratch)
        forest = cluster_buckets(
            find_shared_buckets(_prefix_members(profiles), scratch),
            lambda pairs: _verify_pairs(pairs, profiles, config).select("a", "b"),
            scratch,
            compatible=f"{config.reached(_MIN_SLACK)} AND {may_reach_similarity(config.percent)}",
            describe=lambda nodes: parity_bitmaps(full_sets.join(nodes, "node")),
        )
        rooted_sets = find_roots(sets, "node", forest)
        components = rooted_sets.groupBy("node").agg(
            *exprs("min(least_id) AS component_id", "min(first_key) AS component_key")
        )
        assignments = rooted_sets.join(scratch.store(components), "node")
        is_first = f"component_key = struct({listed(DOCUMENT_KEY)}) AS is_first"
        return materialize(
            rows.join(
                assignments.select("digest", "component_id", "component_key"),
                "digest",
                "left",
            )
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .selectExpr(*DOCUMENT_KEY, "doc_id", "n_shingles", "component_id", is_first)
        )


def _index(
    docs: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return per-row digests, distinct sets, and the candidate sets' full shingles and profiles."""
    documents = with_document_key(docs)

    def compute_shingles(df: DataFrame, share: float, *columns: str) -> DataFrame:
        shingle_fn = partial(_shingle_sets, width=config.width, share=share)
        schema = "n_shingles long, digest binary, shingles array<long>"
        set_col = apply_text_udf(docs.sparkSession, shingle_fn, schema, "document.text")
        return (
            df.select(*exprs(*columns), set_col.alias("set"))
            .select("*", "set.*")
            .drop("set")
        )

    prefilter_share = min(1.0, _PREFILTER_MARGIN * (100 - config.percent) / 100)
    rows = compute_shingles(
        documents, prefilter_share, *DOCUMENT_KEY, "document.doc_id AS doc_id"
    )
    rows = scratch.store(
        rows.selectExpr("*", "monotonically_increasing_id() AS row_id")
    )
    node_expr = f"{node_id('min(row_id)', 'count(*)')} AS node"
    grouped_by_digest = rows.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    sets = scratch.store(
        grouped_by_digest.agg(
            *exprs(
                node_expr,
                "min(doc_id) AS least_id",
                f"min(struct({listed(DOCUMENT_KEY)})) AS first_key",
            )
        )
    )
    hash_prefixes = grouped_by_digest.agg(
        *exprs(node_expr, "first(shingles) AS shingles")
    )
    candidates = scratch.store(_prefilter_sets(sets, hash_prefixes, config))
    texts = documents.select(*DOCUMENT_KEY, F.expr("struct(document.text) AS document"))
    texts = likely_matches(texts, candidates, "doc_hash").dropDuplicates(DOCUMENT_KEY)
    full_sets = scratch.store(
        compute_shingles(texts.join(candidates, DOCUMENT_KEY), 1.0, "node")
    )
    return (
        rows,
        sets,
        full_sets,
        scratch.store(_build_profiles(full_sets, config, scratch)),
    )


def _shingle_sets(texts: pa.Array, width: int, share: float) -> dict:
    """Return each text's set size, digest, and shingles in the lowest ``share`` of the hash range."""
    hashes, offsets = window_hashes(*word_hashes(texts, lower=True), width)
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    sets = []
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "shingles": [
            shingles[shingles <= max_hash].view(np.int64) for shingles in sets
        ],
    }


def _prefilter_sets(
    sets: DataFrame, hash_prefixes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune sets that cannot match any other, based on a long prefix in hash order.

    A shingle unique to one set cannot be in any intersection. Most documents have enough unique
    shingles in the prefix alone to be ruled out, which avoids shuffling their remaining shingles.
    """
    unique_counts = (
        hash_prefixes.selectExpr("node", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(*exprs("min(node) AS node", "count(*) AS frequency"))
        .filter("frequency = 1")
        .groupBy("node")
        .agg(F.expr("count(*) AS unshared"))
    )
    return (
        sets.join(unique_counts, "node", "left")
        .filter(
            f"100 * (n_shingles - coalesce(unshared, 0)) >= {config.percent} * n_shingles"
        )
        .select("node", "first_key.*")
    )


def _build_profiles(
    sets: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Build each set's shared ``tokens`` and its ``prefixes`` under every ordering.

    Shingles that occur in exactly the same sets, such as those of a copied passage, are merged into
    one token weighted by their count. A token's ``room`` is the suffix sum of the weights from that
    token onward: an upper bound on the overlap with a set that has none of the earlier tokens.
    """
    shingles = sets.selectExpr("node", "n_shingles", "explode(shingles) AS shingle")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(*exprs("bit_xor(xxhash64(node)) AS token", "count(*) AS frequency"))
        .filter("frequency > 1")
    )
    sort_keys = [
        "frequency",
        *(f"xxhash64({seed}, token)" for seed in range(1, config.orders)),
    ]
    suffix_sum_exprs = (
        f"sum(weight) OVER (PARTITION BY node ORDER BY {sort_key} DESC, token DESC) AS room_{i}"
        for i, sort_key in enumerate(sort_keys)
    )
    prefix_exprs = (
        f"collect_list(struct(token, room_{i} AS room)) "
        f"FILTER (WHERE 100 * room_{i} >= {config.percent} * n_shingles)"
        for i in range(config.orders)
    )
    return (
        shingles.join(scratch.store(shared_shingles), "shingle")
        .groupBy("node", "n_shingles", "token", "frequency")
        .agg(F.expr("count(*) AS weight"))
        .selectExpr("*", *suffix_sum_exprs)
        .groupBy("node", "n_shingles")
        .agg(
            F.expr("collect_list(struct(token, weight)) AS tokens"),
            F.expr(f"array({listed(prefix_exprs)}) AS prefixes"),
        )
        .filter("size(prefixes[0]) > 0")
    )


def _prefix_members(profiles: DataFrame) -> DataFrame:
    return profiles.selectExpr(
        "node", "n_shingles", "inline(prefixes[0]) AS (bucket, room)"
    )


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``pairs`` that pass the size filter, prefix filters and exact overlap check."""
    filters = [config.reached("least(x.n_shingles, y.n_shingles)")] + [
        f"arrays_overlap(x.prefixes[{i}].token, y.prefixes[{i}].token)"
        for i in range(1, config.orders)
    ]
    weights = "map_values(map_zip_with(x.weights, y.weights, (token, p, q) -> IF(p = q, p, 0)))"
    overlap = (
        f"IF({' AND '.join(filters)}, aggregate({weights}, 0L, (sum, w) -> sum + w), 0)"
    )
    profile_structs = profiles.selectExpr(
        "node", "struct(n_shingles, prefixes, map_from_entries(tokens) AS weights)"
    )
    return (
        pairs.join(profile_structs.toDF("a", "x"), "a")
        .join(profile_structs.toDF("b", "y"), "b")
        .selectExpr("*", f"{overlap} AS common")
        .filter(config.reached("common"))
        .selectExpr(
            "a", "b", "common / (x.n_shingles + y.n_shingles - common) AS jaccard"
        )
    )

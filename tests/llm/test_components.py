"""Test union-find and bucket clustering against a local reference, and scratch directory cleanup."""

import itertools
import random

import pytest

from ladderbook.llm.components import cluster_buckets, find_shared_buckets, union_find
from ladderbook.llm.scratch import Scratch
from ladderbook.sources.filesystem import FileSystem
from tests.llm.corpora import reference_components, table
from tests.support import collect_sorted


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as scratch_dir:
        yield scratch_dir


def expected_forest(nodes, edges) -> list[tuple]:
    return sorted(
        item
        for item in reference_components(nodes, edges).items()
        if item[0] != item[1]
    )


def test_union_find_roots_shuffled_chain_and_star_at_min_node(spark, scratch):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 140)),
        (7, 7),
        (500, 500),
    ]
    result_df = union_find(table(spark, edges, "a long, b long"), scratch)
    assert collect_sorted(result_df, "node", "root") == expected_forest(
        range(1000), edges
    )


def test_finds_all_edges_when_bucket_leader_is_isolated(spark, scratch):
    members = [(node % 2, node) for node in range(30)] + [(5, 77)]
    edge_condition = "a > 1 AND b > 1 AND abs(a - b) = 6"
    shared_df = find_shared_buckets(
        table(spark, members, "bucket long, node long"), scratch
    )
    result_df = cluster_buckets(
        shared_df, lambda pairs_df: pairs_df.filter(edge_condition), scratch
    )
    edges = [(a, b) for a, b in itertools.combinations(range(2, 30), 2) if b - a == 6]
    assert collect_sorted(result_df, "node", "root") == expected_forest(
        range(30), edges
    )


def test_large_cluster_needs_linear_comparisons_with_isolated_leader(spark, scratch):
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("a > 0 AND b > 0")

    members_df = spark.range(5001).selectExpr("0L AS bucket", "id AS node")
    result_df = cluster_buckets(
        find_shared_buckets(members_df, scratch), verify, scratch
    )
    assert collect_sorted(result_df, "count(*)", "max(root)") == [(4999, 1)]
    assert sum(pair_counts) <= 3 * 5000


def test_nodes_not_matching_leader_are_not_compared_after_merging(spark, scratch):
    # Every tenth node matches all nodes except the leader and the other tenth nodes.
    pair_counts = []

    def verify(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("NOT (a % 10 = 9 AND (b = 0 OR b % 10 = 9))")

    members_df = spark.range(5000).selectExpr("0L AS bucket", "id AS node")
    result_df = cluster_buckets(
        find_shared_buckets(members_df, scratch), verify, scratch
    )
    assert collect_sorted(result_df, "count(*)", "max(root)") == [(4999, 0)]
    assert sum(pair_counts) <= 35 * 5000


def test_finds_sparse_edges_in_every_block_of_large_bucket(spark, scratch):
    rng = random.Random(2)
    edges = {(node, 0) for node in range(1, 2200)}
    edges |= {(node, rng.randrange(1, node)) for node in range(2200, 2600, 3)}
    edges |= {(node, rng.randrange(2200, node)) for node in range(2201, 2600, 2)}
    edges_df = scratch.store(table(spark, sorted(edges), "a long, b long"))
    members_df = spark.range(9000).selectExpr(
        "IF(id < 2600, 0L, id) AS bucket", "id AS node"
    )
    shared_df = find_shared_buckets(members_df, scratch, mostly_alone=True)
    result_df = cluster_buckets(
        shared_df, lambda pairs_df: pairs_df.join(edges_df, ["a", "b"]), scratch
    )
    assert collect_sorted(shared_df, "count(*)", "max(node)") == [(2600, 2599)]
    assert collect_sorted(result_df, "node", "root") == expected_forest(
        range(2600), edges
    )


def test_scratch_tables_are_deleted_only_on_context_exit(spark):
    with Scratch(spark, "test") as scratch:
        (temp_path,) = scratch.store(spark.range(1, numPartitions=1)).inputFiles()
    (retained_path,) = (
        Scratch(spark, "test").store(spark.range(1, numPartitions=1)).inputFiles()
    )
    fs = FileSystem(spark, retained_path)
    assert (fs.exists(temp_path), fs.exists(retained_path)) == (False, True)

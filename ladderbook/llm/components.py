"""Distributed union-find, and clustering of candidate buckets without enumerating all pairs.

Nodes are ``bigint`` ids. A *forest* has a ``(node, root)`` row for every node connected to a
smaller one, where ``root`` is the smallest node in its connected component.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs
from ladderbook.llm.scratch import Scratch, limit_partitions
from ladderbook.operators.membership import likely_matches

_PAIRS_PER_MEMBER = 4
_MEMBERS_PER_BLOCK = 256
_SEARCH_GROWTH = 8


def union_find(
    input_edges: DataFrame, scratch: Scratch, forest: DataFrame | None = None
) -> DataFrame:
    """Build the forest for ``input_edges`` ``(a, b)``, extending an existing ``forest`` if given.

    Each iteration attaches every root to its smallest neighbour, compresses paths, and drops edges
    within a component. The number of roots with remaining edges halves at least every two iterations.
    """
    edges, edge_count = scratch.store_and_measure(
        _to_root_edges(input_edges, forest), "count(*)"
    )
    node_count = 0 if forest is None else forest.count()
    while edge_count:
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.expr("min(b) AS root"))
        parents = _compress_paths(parents, edge_count, scratch)
        if forest is None:
            forest, node_count = parents, edge_count
        else:
            merged = limit_partitions(
                find_roots(forest, "root", parents), node_count
            ).unionByName(parents)
            forest, node_count = scratch.store_and_measure(merged, "count(*)")
        remaining_edges = limit_partitions(_to_root_edges(edges, parents), edge_count)
        edges, edge_count = scratch.store_and_measure(remaining_edges, "count(*)")
    return edges.toDF("node", "root") if forest is None else forest


def find_roots(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    roots = forest.selectExpr(f"node AS {column}", "root AS found")
    resolved = df.join(roots, column, "left").withColumn(
        column, F.coalesce("found", column)
    )
    return resolved.selectExpr(*df.columns)


def node_id(row_id: str, copy_count: str) -> str:
    """Build SQL for a unique node id that is lower for texts with a higher ``copy_count``.

    The most duplicated text in a cluster is usually the original, which makes it the best leader.
    """
    return f"{row_id} - shiftleft(bigint(log2({copy_count})), 56)"


def find_shared_buckets(
    members: DataFrame, scratch: Scratch, mostly_alone: bool = False
) -> DataFrame:
    """Return ``members`` ``(bucket, node, ...)`` of non-singleton buckets; ``leader`` is the min node.

    Set ``mostly_alone`` when most are singletons, so a Bloom filter drops them before the join shuffle.
    """
    leaders, leader_count = scratch.store_and_measure(
        members.groupBy("bucket")
        .agg(*exprs("min(node) AS leader", "count(*) AS members"))
        .filter("members > 1")
        .drop("members"),
        "count(*)",
    )
    if mostly_alone:
        members = likely_matches(members, leaders, "bucket", leader_count)
    return scratch.store(members.join(leaders.hint("shuffle_hash"), "bucket"))


def cluster_buckets(
    shared_buckets: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    compatible: str = "true",
    describe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Cluster the output of :func:`find_shared_buckets` into a forest without verifying all pairs.

    ``verify`` filters candidate pairs ``(a, b)`` to true matches. Each node is first verified
    against its smallest bucket leader, which merges a cluster of near duplicates in linear time.
    While many pairs are unresolved and each round keeps reducing them, new leaders are chosen from
    outside each bucket's largest component. The remaining cross-component pairs are then verified
    if they satisfy ``compatible`` (a SQL predicate on members ``x`` and ``y``), so the result is the
    same as verifying every pair. ``describe`` can add the predicate's columns to the nodes that
    need them. A node stops probing once it has joined the largest component.
    """
    forest = None
    with_leaders = shared_buckets
    prev_unresolved_pairs = float("inf")
    while True:
        leader_pairs = with_leaders.groupBy(F.col("node").alias("a")).agg(
            F.expr("min(leader) AS b")
        )
        forest = union_find(verify(leader_pairs.filter("a != b")), scratch, forest)
        members = find_roots(
            shared_buckets.drop("leader").selectExpr("*", "node AS root"),
            "root",
            forest,
        )
        members, member_count = scratch.store_and_measure(members, "count(*)")
        multi_root_buckets, unresolved_pairs = scratch.store_and_measure(
            limit_partitions(find_multi_root_buckets(members), member_count),
            "coalesce(sum(open_pairs), 0)",
        )
        if not unresolved_pairs:
            return forest
        if (
            unresolved_pairs <= _PAIRS_PER_MEMBER * member_count
            or unresolved_pairs > prev_unresolved_pairs / 2
        ):
            break
        unmerged_members = members.join(multi_root_buckets, "bucket").filter(
            "root != main_root"
        )
        with_leaders = find_shared_buckets(
            unmerged_members.select("bucket", "node"), scratch
        )
        prev_unresolved_pairs = unresolved_pairs

    unresolved_members, max_blocks = scratch.store_and_measure(
        members.join(multi_root_buckets.drop("open_pairs"), "bucket"), "max(blocks)"
    )
    if describe is not None:
        nodes = unresolved_members.select("node").distinct()
        unresolved_members = unresolved_members.join(
            scratch.store(describe(nodes)), "node"
        )

    # A high-degree node finds a match in the first blocks, so its other pairs are never generated.
    block_range = range(1)
    while True:
        forest = union_find(
            verify(
                generate_candidate_pairs(unresolved_members, compatible, block_range)
            ),
            scratch,
            forest,
        )
        if block_range.stop >= max_blocks:
            return forest
        remaining_members = unresolved_members.filter(f"blocks > {block_range.stop}")
        unresolved_members = scratch.store(
            find_roots(
                find_roots(remaining_members, "root", forest), "main_root", forest
            )
        )
        block_range = range(block_range.stop, _SEARCH_GROWTH * block_range.stop)


def find_multi_root_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-root bucket's block count, largest component and unresolved pair count."""
    return (
        members.groupBy("bucket", "root")
        .agg(F.expr("count(*) AS tree"))
        .groupBy("bucket")
        .agg(
            *exprs(
                f"ceil(sum(tree) / {_MEMBERS_PER_BLOCK}) AS blocks",
                "min_by(root, struct(-tree, root)) AS main_root",
                "(pow(sum(tree), 2) - sum(pow(tree, 2))) / 2 AS open_pairs",
                "count(*) AS trees",
            )
        )
        .filter("trees > 1")
        .drop("trees")
    )


def generate_candidate_pairs(
    members: DataFrame, compatible: str, block_range: range | None = None
) -> DataFrame:
    """Return the distinct ``compatible`` pairs ``(a, b)`` that share a bucket but not a root.

    ``members`` must have the columns from :func:`find_multi_root_buckets`. Only members outside a
    bucket's largest component probe for matches, and large buckets are split into blocks searched
    by separate tasks. Candidates come from ``block_range``, or from all blocks by default. Two
    probing nodes are paired in the earlier of their blocks, so components can be merged between
    searches of successive ranges.
    """
    with_blocks = members.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
    candidates, start, stop = with_blocks, 0, "blocks"
    if block_range is not None:
        start = block_range.start
        stop = f"least(blocks, {block_range.stop})"
        candidates = with_blocks.filter(f"block >= {start} AND block < {stop}")
    probes = with_blocks.filter(f"root != main_root AND blocks > {start}").selectExpr(
        "bucket", "struct(*) AS x", f"explode(sequence({start}L, {stop} - 1)) AS block"
    )
    is_earlier = "y.block < x.block OR y.block = x.block AND y.node < x.node"
    return (
        probes.join(
            candidates.selectExpr("bucket", "struct(*) AS y", "block"),
            ["bucket", "block"],
        )
        .filter(
            f"y.root != x.root AND (y.root = y.main_root OR {is_earlier}) AND ({compatible})"
        )
        .selectExpr("greatest(x.node, y.node) AS a", "least(x.node, y.node) AS b")
        .distinct()
    )


def _to_root_edges(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    """Rewrite edges to run from the larger root ``a`` to the smaller root ``b``; drop self-loops."""
    if forest is not None:
        edges = find_roots(find_roots(edges, "a", forest), "b", forest)
    return edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")


def _compress_paths(parents: DataFrame, row_count: int, scratch: Scratch) -> DataFrame:
    """Point every node at its root by pointer jumping; each pass halves the tree depth."""
    parents = scratch.store(limit_partitions(parents, row_count))
    changed = True
    while changed:
        grandparents = parents.selectExpr("node AS root", "root AS grandparent")
        compressed = parents.join(grandparents, "root", "left").selectExpr(
            "node",
            "coalesce(grandparent, root) AS root",
            "grandparent IS NOT NULL AS moved",
        )
        compressed, changed = scratch.store_and_measure(
            limit_partitions(compressed, row_count), "count_if(moved)"
        )
        parents = compressed.drop("moved")
    return parents

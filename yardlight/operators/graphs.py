"""Graph traversals of arbitrary depth, implemented as iterative joins.

Each iteration is materialized to shared storage, so query plans stay short and a lost executor costs at most one
iteration. There is no iteration limit: each traversal runs until it converges.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from yardlight.operators.joins import lookup_join
from yardlight.session import bucketed_store, materialize

# Number of hops a breadth-first iteration traverses before materializing its result.
HOPS_PER_PASS = 6

# Target maximum ratio of candidate paths to known paths in one shortest-paths iteration.
JOIN_GROWTH = 4


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Rename the two columns of ``edges`` to ``source`` and ``target``, and drop nulls and self-loops."""
    return edges.toDF("source", "target").filter(col("source") != col("target"))


def _choose_stride(path_counts: Sequence[int], num_sources: int) -> int:
    """Return how many hops (at least 1) the longest paths can be extended by without exceeding ``JOIN_GROWTH``."""
    join_sizes = (
        path_counts[-1] * num_paths / num_sources
        for num_paths in accumulate(path_counts)
    )
    return max(1, sum(size <= JOIN_GROWTH * sum(path_counts) for size in join_sizes))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for every pair of distinct nodes connected by a path.

    Once all distances up to n are known, longer shortest paths are found by extending the n-hop paths with known
    ones. On chains, this doubles the depth in each iteration. On dense graphs it would generate many redundant
    candidates per pair, so a shorter stride is used. Only the current candidates are aggregated; known pairs
    are bucketed, so the anti-join against them needs no shuffle.
    """
    hops = col("hops")
    pair_cols = ["source", "target"]
    with bucketed_store(edges.sparkSession, pair_cols) as append_paths:
        paths = append_paths(
            _normalize_edges(edges).distinct().withColumn("hops", lit(1))
        )
        num_edges, num_sources = paths.agg(
            F.count("*"), approx_count_distinct("source")
        ).first()
        path_counts, depth = [num_edges] if num_edges else [], 1
        while len(path_counts) == depth:
            stride, frontier = _choose_stride(path_counts, num_sources), paths.filter(
                hops == depth
            )
            candidates = (
                frontier.select("source", col("target").alias("via"))
                .join(
                    paths.filter(hops <= stride).withColumnRenamed("source", "via"),
                    "via",
                )
                .filter(col("source") != col("target"))
                .groupBy(*pair_cols)
                .agg((F.min(hops) + depth).alias("hops"))
            )
            paths = append_paths(candidates.join(paths, pair_cols, "left_anti"))
            path_counts += [
                count
                for _, count in sorted(
                    paths.filter(hops > depth).groupBy(hops).count().collect()
                )
            ]
            depth += stride
    return paths


def reachable_from(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the ``(origin, node)`` rows of ``seeds``, plus every node reachable from each origin's seed nodes."""
    distinct_edges = materialize(_normalize_edges(edges).distinct())
    visited = materialize(
        seeds.toDF("origin", "node").dropna().distinct().withColumn("is_new", lit(True))
    )
    while not (frontier := visited.filter("is_new")).isEmpty():
        candidates = visited.withColumn("is_new", lit(False))
        current_level = frontier
        for hop in range(1, HOPS_PER_PASS + 1):
            out_edges = distinct_edges.join(
                current_level.select("origin", col("node").alias("source")), "source"
            )
            current_level = out_edges.select(
                "origin", col("target").alias("node")
            ).distinct()
            candidates = candidates.union(
                current_level.withColumn("is_new", lit(hop == HOPS_PER_PASS))
            )
        visited = materialize(
            candidates.groupBy("origin", "node").agg(bool_and("is_new").alias("is_new"))
        )
    return visited.drop("is_new")


def find_chain_ends(successors: DataFrame) -> DataFrame:
    """Find the ``last`` node of each node's chain, given one ``(node, successor)`` row per node.

    ``steps`` is the distance to that node, and ``dangling`` is true if it references a nonexistent successor. All
    three are null if the chain leads into a cycle. Pointer jumping doubles the distance covered in each iteration;
    once an iteration resolves no chains, only cycles remain.
    """
    # Nodes without a successor use their own id as the join key, to avoid skew on the null key.
    nodes = successors.toDF("node", "successor").withColumn(
        "sought", coalesce("successor", "node")
    )
    node_lookup = nodes.select(col("node").alias("sought"), lit(True).alias("found"))
    has_valid_successor = isnotnull("successor") & isnotnull("found")
    pointers = materialize(
        lookup_join(nodes, node_lookup, ["sought"]).select(
            "node",
            when(has_valid_successor, col("successor"))
            .otherwise(col("node"))
            .alias("last"),
            has_valid_successor.cast("long").alias("steps"),
            when(~has_valid_successor, isnotnull("successor")).alias("dangling"),
        )
    )
    is_resolved = isnotnull("dangling")
    resolved = []
    while not pointers.filter(is_resolved).isEmpty():
        targets = reduce(DataFrame.union, resolved, pointers).toDF(
            "last", "further", "more_steps", "ends_dangling"
        )
        resolved.append(pointers.filter(is_resolved))
        joined = pointers.filter(~is_resolved).join(targets, "last")
        pointers = materialize(
            joined.select(
                "node",
                col("further").alias("last"),
                (col("steps") + col("more_steps")).alias("steps"),
                col("ends_dangling").alias("dangling"),
            )
        )
    result = reduce(DataFrame.union, resolved, pointers)
    return result.withColumns(
        {name: when(is_resolved, col(name)) for name in ("last", "steps")}
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots themselves have no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), using a min aggregation and a join instead of adjacency lists.
    """
    node = col("node")
    root = col("root")
    min_neighbour = col("least")

    def get_min_neighbours(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("root").alias("least"))

    oriented_edges = _normalize_edges(edges).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    links = materialize(oriented_edges.distinct().withColumn("moved", lit(True)))
    while not links.filter("moved").isEmpty():
        large_star = lookup_join(
            links, get_min_neighbours(links).withColumnRenamed("node", "root"), ["root"]
        ).select(
            node,
            coalesce(min_neighbour, root).alias("root"),
            min_neighbour.isNotNull().alias("moved"),
        )
        small_star = lookup_join(
            large_star, get_min_neighbours(large_star), ["node"], "inner"
        ).select(
            when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
            (col("moved") | (root != min_neighbour)).alias("moved"),
        )
        links = materialize(
            small_star.groupBy("node", "root").agg(bool_or("moved").alias("moved"))
        )
    return links.drop("moved")

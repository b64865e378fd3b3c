"""Exact top-k search by integer inner product, with a KD-tree per shard.

Each query first searches a single shard. Its kth best score there becomes the threshold for all other shards, which
prune every node that cannot reach the threshold and return no results below it.
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from yardlight.errors import ConfigError
from yardlight.llm.arrays import to_padded_matrix
from yardlight.session import materialize

# Sentinels that sort below every score and above every id, respectively.
NO_SCORE, NO_ID = -(2**63), 2**63 - 1


class KDTreeNode(NamedTuple):
    """A KD-tree node with the tight bounding box of its ``rows`` and, unless it is a leaf, two children in ``halves``."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple


def build_kd_tree(points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> KDTreeNode:
    """Recursively split the rows at the median of their widest dimension until they fit in a leaf."""
    node_points = points[rows]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(rows) <= leaf_rows:
        return KDTreeNode(low, high, rows, ())
    middle = len(rows) // 2
    rows = rows[np.argpartition(node_points[:, np.argmax(high - low)], middle)]
    return KDTreeNode(
        low,
        high,
        rows,
        tuple(
            build_kd_tree(points, child_rows, leaf_rows)
            for child_rows in (rows[:middle], rows[middle:])
        ),
    )


def search_kd_tree(
    tree: KDTreeNode,
    points: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k scores at or above its threshold, and their ids; unused slots hold ``NO_SCORE``.

    Nodes are visited best-first by their score upper bound. The queries traverse the tree as a batch, and each one
    prunes the nodes whose upper bound is below its current kth best score.
    """
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_ids = np.full((len(queries), k), NO_ID)
    thresholds = thresholds.copy()
    signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    tiebreaker = count()
    heap = [(0, next(tiebreaker), tree, np.arange(len(queries)), thresholds.copy())]
    while heap:
        _, _, node, active, upper_bounds = heapq.heappop(heap)
        active = active[upper_bounds >= thresholds[active]]
        if not len(active):
            continue
        for child in node.halves:
            upper_bounds = signed_parts[active] @ np.append(child.high, child.low)
            heapq.heappush(
                heap,
                (-upper_bounds.max(), next(tiebreaker), child, active, upper_bounds),
            )
        if not node.halves:
            scores = (queries[active] @ points[node.rows].T).astype(np.int64)
            query_idx, row_idx = np.nonzero(
                (scores >= thresholds[active, None])
                & (ids[node.rows] != query_ids[active, None])
            )
            updated = np.unique(active[query_idx])
            merged_queries = np.append(updated.repeat(k), active[query_idx])
            merged_scores = np.append(best_scores[updated], scores[query_idx, row_idx])
            merged_ids = np.append(best_ids[updated], ids[node.rows[row_idx]])
            order = np.lexsort((merged_ids, ~merged_scores, merged_queries))
            top = order[
                np.searchsorted(merged_queries[order], updated)[:, None] + np.arange(k)
            ]
            best_scores[updated], best_ids[updated] = (
                merged_scores[top],
                merged_ids[top],
            )
            thresholds[updated] = np.maximum(
                thresholds[updated], best_scores[updated, -1]
            )
    return best_scores, best_ids


def _search_shards(
    points: DataFrame, queries: DataFrame, k: int, leaf_rows: int
) -> DataFrame:
    """Return each query's top k points among those with the same ``shard`` and ``block``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(block):
            return pa.table([np.zeros(0, np.int64)] * 3, names)
        num_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (shard, block)
            ),
        )
        point_matrix, query_matrix = (
            to_padded_matrix(table["vector"], num_dims, np.int64)
            for table in (shard, block)
        )
        # Doubles multiply fastest, and are exact up to 2**53.
        dtype = (
            float
            if int(abs(point_matrix).max()) * int(abs(query_matrix).max()) * num_dims
            < 2**53
            else object
        )
        point_matrix = point_matrix.astype(dtype)
        query_matrix = query_matrix.astype(dtype)
        query_ids = block["query_id"].to_numpy()
        tree = build_kd_tree(point_matrix, np.arange(len(point_matrix)), leaf_rows)
        thresholds = block["floor"].to_numpy()
        scores, ids = search_kd_tree(
            tree,
            point_matrix,
            shard["vec_id"].to_numpy(),
            query_matrix,
            query_ids,
            thresholds,
            k,
        )
        is_match = scores != NO_SCORE
        return pa.table(
            [query_ids.repeat(is_match.sum(axis=1)), ids[is_match], scores[is_match]],
            names,
        )

    cogrouped = points.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )


def _quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_vectors = vectors.filter(isnotnull("vec_id") & (squared_norm_bound < 2.0**63))
    return valid_vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    shard_rows: int = 65_536,
    block_rows: int = 8192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return the top ``k`` ``vectors`` for each query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Each component x is quantized to ``floor(scale * x)``, and the score
    is the exact inner product. Ties go to the smaller id, and a query never matches its own id. Each task holds one
    shard of about ``shard_rows`` vectors and one block of about ``block_rows`` queries; nothing is broadcast.

    A row is skipped if its id or vector is null, if it contains a null or non-finite value, or if its inner product
    with itself would overflow a long. Shorter vectors are zero-padded. Duplicate vectors are returned once per
    occurrence; queries are deduplicated by id, keeping the greatest vector. Other columns are ignored, and an empty
    input returns no rows.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ConfigError("k and the numbers of rows must be at least 1")
    points = materialize(
        _quantize_vectors(vectors, scale).withColumn(
            "draw", xxhash64(monotonically_increasing_id())
        )
    )
    unique_queries = (
        _quantize_vectors(queries, scale)
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.max("vector").alias("vector"))
    )
    unique_queries = materialize(unique_queries)
    num_shards = max(
        math.ceil(points.count() / shard_rows),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    num_blocks = max(math.ceil(unique_queries.count() / block_rows), 1)

    def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
        return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    def run_search(routed_queries: DataFrame, num_blocks: int) -> DataFrame:
        sharded_points = points.select(
            "vec_id",
            "vector",
            hash_bucket(num_shards, "draw").alias("shard"),
            explode_buckets(num_blocks).alias("block"),
        )
        return _search_shards(
            sharded_points,
            routed_queries.withColumn(
                "block", hash_bucket(num_blocks, "query_id", lit(1))
            ),
            k,
            leaf_rows,
        )

    initial_shard = hash_bucket(num_shards, "query_id")
    initial_queries = unique_queries.withColumns(
        {"shard": initial_shard, "floor": lit(NO_SCORE)}
    )
    initial_matches = materialize(
        run_search(initial_queries, math.ceil(num_blocks / num_shards))
    )
    kth_scores = initial_matches.groupBy("query_id").agg(
        when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = unique_queries.join(kth_scores, "query_id", "left").withColumn(
        "floor", coalesce("floor", lit(NO_SCORE))
    )
    other_matches = run_search(
        bounded_queries.withColumn("shard", explode_buckets(num_shards)).filter(
            col("shard") != initial_shard
        ),
        num_blocks,
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        initial_matches.union(other_matches)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )

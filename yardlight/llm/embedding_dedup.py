"""Detect near-duplicate embeddings using Euclidean p-stable LSH with exact cosine similarity verification.

The hash family is from Datar et al., "Locality-sensitive Hashing Scheme Based on p-stable Distributions" (2004).
For unit vectors, a cosine similarity of at least c is equivalent to a distance of at most ``sqrt(2 - 2c)``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from yardlight.errors import ConfigError
from yardlight.llm.arrays import to_padded_matrix, runs
from yardlight.llm.components import connected_components, find_component_roots
from yardlight.operators.joins import lookup_join
from yardlight.session import materialize

# Bucket width of each projection, as a multiple of the maximum distance between matching vectors.
LSH_BUCKET_WIDTH = 4

# Each table uses enough projections to keep the expected false collisions per vector at or below this value.
TARGET_FALSE_COLLISIONS = 0.25

# Projection inputs are rounded to multiples of this step so dot products are exact and deterministic across tasks.
QUANTIZATION_STEP = 2.0**-20

HASH_BATCH_SIZE = 1024

# Sample size for dense cluster detection, large enough to find any cluster containing 1% of the vectors.
CROWD_SAMPLE = 1024


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart share a bucket under a single projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables built from quantized random projections. Each array's last two axes are (table, projection)."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    width: float

    @classmethod
    def sized(
        cls,
        dimensions: int,
        num_vectors: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "HashTables":
        """Build tables that limit false collisions among ``num_vectors`` and achieve ``recall`` at ``threshold``."""
        radius = math.sqrt(2 - 2 * threshold)
        width = LSH_BUCKET_WIDTH * radius
        num_projections = math.ceil(
            math.log(
                TARGET_FALSE_COLLISIONS / num_vectors,
                collision_probability(math.sqrt(2), width),
            )
        )
        num_tables = math.ceil(
            math.log(
                1 - recall, 1 - collision_probability(radius, width) ** num_projections
            )
        )
        rng = np.random.default_rng(seed)
        shape = (num_tables, num_projections)
        directions = (
            np.round(rng.standard_normal((dimensions, *shape)) / QUANTIZATION_STEP)
            * QUANTIZATION_STEP
        )
        return cls(
            directions,
            rng.uniform(0, width, shape),
            rng.integers(2**63, size=shape) | 1,
            width,
        )

    def keys(
        self, unit_vectors: np.ndarray, num_tables: int | None = None
    ) -> np.ndarray:
        """Return each unit vector's bucket key in every table, or only in the first ``num_tables``."""
        projected = np.tensordot(
            np.round(unit_vectors / QUANTIZATION_STEP) * QUANTIZATION_STEP,
            self.directions[:, :num_tables],
            axes=1,
        )
        bins = np.floor((projected + self.shifts[:num_tables]) / self.width).astype(
            np.int64
        )
        return (bins * self.multipliers[:num_tables]).sum(axis=2)

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """L2-normalize the vectors, rescaling them first to avoid overflow when squaring."""
        matrix = to_padded_matrix(vectors, len(self.directions))
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_dense_clusters(
    distinct_df: DataFrame, lsh: HashTables, threshold: float
) -> DataFrame:
    """Add ``crowd``, the ID of each vector's dense cluster (a very large group of near-duplicates), or null if none.

    Members lie within half the threshold angle of the cluster center, so they all match each other and need no
    pairwise comparison. Sampling is only used to find centers; any cluster it misses goes through regular comparison.
    """
    member_threshold = math.sqrt((1 + threshold) / 2) + 1e-12
    sample = (
        distinct_df.orderBy(xxhash64("node"))
        .limit(CROWD_SAMPLE)
        .select("label", "vector")
        .toArrow()
    )
    unit_vectors = lsh.units(sample["vector"])
    labels = sample["label"].to_numpy()
    center_indices = []
    similarities = unit_vectors @ unit_vectors.T * (labels[:, None] == labels)
    neighbor_counts = (similarities >= member_threshold).sum(axis=1)
    for index in np.argsort(-neighbor_counts, kind="stable"):
        if (
            neighbor_counts[index] > 2
            and not (similarities[index, center_indices] >= threshold).any()
        ):
            center_indices.append(index)
    if not center_indices:
        return distinct_df.withColumn("crowd", lit(None).cast("long"))
    centers = unit_vectors[center_indices]
    center_labels = labels[center_indices]

    @arrow_udf("long")
    def assign_cluster(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        is_member = (lsh.units(vectors) @ centers.T >= member_threshold) & (
            labels.to_numpy()[:, None] == center_labels
        )
        return pa.array(is_member.argmax(axis=1), mask=~is_member.any(axis=1))

    return materialize(
        distinct_df.withColumn("crowd", assign_cluster("label", "vector"))
    )


def _compute_cluster_edges(distinct_df: DataFrame) -> DataFrame:
    """Return each clustered ``node``, its in-cluster match count (``links``) and the smallest member (``peer``)."""
    members_df = distinct_df.filter(isnotnull("crowd"))
    clusters_df = members_df.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("peer")
    )
    return members_df.join(broadcast(clusters_df), "crowd").selectExpr(
        "node", "size - copies AS links", "peer"
    )


def _build_tiles(distinct_df: DataFrame, lsh: HashTables, block_rows: int) -> DataFrame:
    """Assign vectors to comparison tiles. A ``tile`` is a bucket, or two blocks (``side`` 0 and 1) of a large bucket.

    If a bucket has exactly one dense cluster, its members get separate blocks that are only paired with other blocks.
    """

    @arrow_udf("array<long>")
    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        chunks = (
            vectors[start : start + HASH_BATCH_SIZE]
            for start in range(0, len(vectors), HASH_BATCH_SIZE)
        )
        keys = np.concatenate([lsh.keys(lsh.units(chunk)) for chunk in chunks])
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    bucket_cols = ["label", "table", "key"]
    own_block = col("own")
    other_block = col("other")
    entries_df = distinct_df.select(
        "node",
        "label",
        "crowd",
        posexplode_outer(compute_bucket_keys("vector")).alias("table", "key"),
    )
    clustered_count = when(F.min("crowd") == F.max("crowd"), count("crowd")).otherwise(
        0
    )
    sizes_df = entries_df.groupBy(*bucket_cols).agg(
        (count("*") - clustered_count).alias("loose"), clustered_count.alias("crowded")
    )
    num_regular_blocks, num_cluster_blocks = (
        ceil(col(name) / block_rows) for name in ("loose", "crowded")
    )
    is_regular = isnull("crowd") | (col("crowded") == 0)
    node_hash = xxhash64("node")
    block = when(is_regular, pmod(node_hash, num_regular_blocks)).otherwise(
        num_regular_blocks + pmod(node_hash, num_cluster_blocks)
    )
    num_paired_blocks = num_regular_blocks + when(
        is_regular, num_cluster_blocks
    ).otherwise(0)
    assignments_df = (
        lookup_join(
            entries_df,
            sizes_df.filter("loose > 0 AND loose + crowded > 1"),
            bucket_cols,
            "inner",
            nulls_match=True,
        )
        .withColumn("own", block)
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            "node",
            struct(
                *bucket_cols,
                least(own_block, other_block).alias("low"),
                greatest(own_block, other_block).alias("high")
            ).alias("tile"),
            (own_block > other_block).cast("byte").alias("side"),
        )
    )
    return assignments_df.join(
        distinct_df.select("node", "copies", "crowd", "vector"), "node"
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Realign tile-sorted batches to tile boundaries, yielding each table with one slice per tile."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        fields = [field.to_numpy() for field in table["tile"].flatten()]
        is_boundary = np.logical_or.reduce(
            [field[1:] != field[:-1] for field in fields]
        )
        *complete_tiles, last_tile = runs(np.cumsum(np.append(0, is_boundary)))
        if complete_tiles:
            yield table[: last_tile.start], complete_tiles
        pending = table[last_tile].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), [slice(0, None)]


def _compute_tile_edges(
    tiles_df: DataFrame, lsh: HashTables, threshold: float
) -> DataFrame:
    """Return the match count (``links``) and local component root (``peer``) of each matched ``node`` in each tile.

    Each pair is counted once, in the first hash table where it collides. Individual pairs are never shuffled.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tile_slices in _rebatch_by_tile(batches):
            unit_vectors = lsh.units(rows["vector"])
            edges = []
            # Null cluster IDs become NaN, which compares unequal to every cluster ID and to itself.
            nodes, copies, sides, cluster_ids = (
                rows[name].to_numpy() for name in ("node", "copies", "side", "crowd")
            )
            _, table_ids, _, low, high = (
                field.to_numpy() for field in rows["tile"].flatten()
            )
            for tile in tile_slices:
                tile_vectors = unit_vectors[tile]
                order = (
                    np.arange(len(tile_vectors))
                    if low[tile.start] == high[tile.start]
                    else sides[tile]
                )
                is_candidate = (order[:, None] < order) & (
                    cluster_ids[tile, None] != cluster_ids[tile]
                )
                left, right = np.nonzero(
                    is_candidate & (tile_vectors @ tile_vectors.T >= threshold)
                )
                for prior_keys in (
                    lsh.keys(tile_vectors, table_ids[tile.start]).T if len(left) else ()
                ):
                    is_new = prior_keys[left] != prior_keys[right]
                    left, right = left[is_new], right[is_new]
                    if not len(left):
                        break
                if len(left):
                    src = np.append(left, right)
                    dst = np.append(right, left)
                    link_counts = np.bincount(
                        src, copies[tile][dst], len(tile_vectors)
                    ).astype(np.int64)
                    roots = nodes[tile][
                        find_component_roots(len(tile_vectors), left, right)
                    ]
                    edges.append(
                        np.stack([nodes[tile], link_counts, roots])[:, link_counts > 0]
                    )
            if edges:
                yield pa.record_batch(
                    list(np.ascontiguousarray(np.hstack(edges))),
                    ["node", "links", "peer"],
                )

    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "node")
    return sorted_df.mapInArrow(compare_tiles, "node long, links long, peer long")


def cluster_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    block_rows: int = 512,
    seed: int = 1,
) -> DataFrame:
    """Cluster (``vec_id``, ``embedding``, ``label``) rows with equal labels and cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (match count), ``component_id`` (smallest ID in its
    connected component) and ``kept`` (whether the two IDs are equal). There are no false positives. A pair exactly at
    the threshold is found with probability ``recall`` regardless of input size, and closer pairs with higher
    probability. Identical vectors are deduplicated before comparison, dense clusters are matched via their centers,
    and other large buckets are split into tiles of two blocks of about ``block_rows`` rows each.

    A row has no matches if its ID or label is null, or its vector is null, all zeros or contains a null or non-finite
    value. Shorter vectors are zero-padded. Duplicate rows match each other. Other columns are ignored,
    and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ConfigError("the threshold and the recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & is_finite
        & exists("embedding", lambda x: x != 0)
    )
    content_hash = when(
        is_valid,
        struct(
            *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
        ),
    )
    hashed_df = embeddings_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        content_hash.alias("content"),
        xxhash64("label").alias("label"),
        col("embedding").alias("vector"),
    )
    distinct_df = materialize(
        hashed_df.filter(isnotnull("content"))
        .groupBy("content", "label")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
    )
    label_stats_df = distinct_df.groupBy("label").agg(
        count("*").alias("vectors"), F.max(size("vector")).alias("dimensions")
    )
    dimensions, num_vectors = label_stats_df.agg(
        F.max("dimensions"), F.max("vectors")
    ).first()
    lsh = HashTables.sized(dimensions or 1, num_vectors or 1, threshold, recall, seed)

    distinct_df = _assign_dense_clusters(distinct_df, lsh, threshold)
    tile_edges_df = _compute_tile_edges(
        _build_tiles(distinct_df, lsh, block_rows), lsh, threshold
    )
    edges_df = materialize(tile_edges_df.union(_compute_cluster_edges(distinct_df)))
    components_df = (
        distinct_df.select("content", "node", "copies")
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges_df.select("node", "peer")), "node", "left")
    )
    component_id = coalesce("root", "node", "vec_id")
    return lookup_join(
        hashed_df.select("vec_id", "content"), components_df, ["content"]
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )

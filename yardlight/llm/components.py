"""Connected components of a graph with integer node ids, using two shuffles per iteration.

Implements the star operations of Kiveris et al. (2014) in the partition-aware form of Park et al., "PACC: Large Scale
Connected Component Computation on Hadoop and Spark" (2020). Nodes are hash-partitioned (``home`` in column names), and
each task contracts all the edges it receives. A node is attached to the smallest node of its component in the same
partition, and only that node is attached to the root. This limits skew: even the root of a component containing a
third of all nodes has only a few edges per partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, stack

from yardlight.session import materialize

FOREST_SCHEMA = "node long, parent long, root long, at_home boolean, moved boolean"


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each task's edges into a forest with the same connectivity, setting ``moved`` if any ``root`` changed.

    A ``witness`` edge is retained by another task. Here it only propagates a smaller root to its node's partition.
    """
    id_cols = ("node", "parent", "root")
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        is_witness, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        ids, first_idx, inverse = np.unique(
            np.concatenate(columns[:3]), return_index=True, return_inverse=True
        )
        (node, parent, root), partition, idx = (
            np.split(inverse, 3),
            np.concatenate(columns[3:])[first_idx],
            np.arange(len(ids)),
        )
        roots = find_component_roots(
            len(ids), np.append(node, node), np.append(parent, root)
        )
        _, local_roots, group = np.unique(
            roots * num_partitions + partition, return_index=True, return_inverse=True
        )
        parents = np.where(local_roots[group] == idx, roots, local_roots[group])
        forest = {
            "node": ids,
            "parent": ids[parents],
            "root": ids[roots],
            "at_home": np.isin(idx, node[is_witness]),
            "moved": np.full(len(ids), (roots[node] != root).any()),
        }
        required = np.append(node, parent[~is_witness])
        yield pa.record_batch(forest).filter(
            np.isin(idx, np.append(required, parents[required])) & (roots != idx)
        )

    with_partition_ids = edges.select(
        "witness",
        *id_cols,
        *(
            pmod(F.hash(name), lit(num_partitions)).alias(f"{name}_home")
            for name in id_cols
        ),
    )
    return with_partition_ids.mapInArrow(contract_partition, FOREST_SCHEMA)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. ``edges`` must have two non-null columns.

    Root nodes have no output row. Each task holds its partition's edges in memory as arrays. The algorithm converges
    when all edges of every node, gathered in that node's partition, agree on the root.
    """
    initial_edges = edges.toDF("node", "parent").selectExpr(
        "bigint(node)", "bigint(parent)", "bigint(parent) AS root"
    )
    forest = _contract_edges(initial_edges.withColumn("witness", lit(False)))
    endpoints = stack(lit(2), "parent", lit(False), "node", lit(True)).alias(
        "end", "witness"
    )
    while True:
        single_parent_edges = _contract_edges(
            forest.repartition("node").withColumn("witness", lit(False))
        )
        forest = materialize(
            _contract_edges(
                single_parent_edges.select("*", endpoints).repartition("end")
            )
        )
        if forest.filter("moved").isEmpty():
            return forest.filter("at_home").select("node", "root")

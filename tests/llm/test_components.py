"""Tests that connected components are exact regardless of how the edges are partitioned."""

import random
from itertools import pairwise

import pytest

from tests.llm.corpus import reference_connected_components
from tests.support import make_df, collect_sorted_rows, session_settings
from yardlight.llm.components import connected_components


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_labels_components_with_min_node_in_path_star_and_random_graphs(
    spark, coalescing
):
    rng = random.Random(4)
    edges = [
        *pairwise(range(-300, 0)),
        *pairwise(rng.sample(range(300), 300)),
        (7000, 7000),
        (2**63 - 1, -(2**63)),
    ]
    edges += [(1999, leaf) for leaf in range(1000, 1500)] * 2
    edges += [
        (rng.randrange(2000, 3000), rng.randrange(2000, 3000)) for _ in range(600)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalescing}
    ):
        actual = collect_sorted_rows(
            connected_components(
                make_df(spark, "a bigint, b bigint", edges).repartition(8)
            )
        )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )

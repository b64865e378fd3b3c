"""Tests that locality-sensitive hashing (LSH) finds exactly the same near-duplicate pairs as brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    make_embeddings_df,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_settings
from yardlight.llm import embedding_dedup
from yardlight.llm.embedding_dedup import HashTables, cluster_embeddings
from yardlight.llm.queries import near_duplicate_embeddings


def reference_embedding_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def generate_vector_pairs(cosine, count, rng):
    """Generate two arrays of unit vectors whose corresponding rows have the given cosine similarity."""
    bases = np.linalg.qr(rng.standard_normal((count, 32, 2)))[0]
    return bases[..., 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


@pytest.mark.parametrize("vectors", [10, 10**4, 10**7])
def test_recall_at_threshold_holds_across_dataset_sizes(vectors):
    lsh = HashTables.sized(32, vectors, 0.93, 0.999, seed=1)
    rng = np.random.default_rng(2)
    similar_keys, orthogonal_keys = (
        [lsh.keys(side) for side in generate_vector_pairs(cosine, 500, rng)]
        for cosine in (0.93, 0)
    )
    assert (similar_keys[0] == similar_keys[1]).any(axis=1).mean() >= 0.99
    assert (orthogonal_keys[0] == orthogonal_keys[1]).mean() < 1 / vectors + 1e-4


@pytest.mark.parametrize(
    "crowd_sample", [0, 60], ids=["no crowd found", "a crowd with a fringe"]
)
def test_edge_counts_and_clusters_match_brute_force(spark, monkeypatch, crowd_sample):
    monkeypatch.setattr(embedding_dedup, "CROWD_SAMPLE", crowd_sample)
    rng = np.random.default_rng(1)
    dense_cluster = rng.standard_normal(32) + np.linspace(0.02, 0.18, 120)[
        :, None
    ] * rng.standard_normal((120, 32))
    arc = [[math.cos(step / 4), math.sin(step / 4), *[0] * 30] for step in range(12)]
    vectors = np.vstack(
        [
            dense_cluster,
            dense_cluster[:9],
            3 * dense_cluster[:4],
            arc,
            *generate_vector_pairs(0.95, 40, rng),
            *generate_vector_pairs(0.929, 40, rng),
        ]
    )
    rows = [
        (1000 - i, vector.tolist(), int(i % 10 == 0))
        for i, vector in enumerate(vectors)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        assert collect_sorted_rows(
            cluster_embeddings(make_embeddings_df(spark, rows), block_rows=25)
        ) == reference_embedding_groups(rows)


def test_edge_counts_are_exact_for_cluster_too_large_for_pairwise_comparison(spark):
    vectors = 1 + 0.01 * np.random.default_rng(3).standard_normal((20_000, 8))
    clusters_df = cluster_embeddings(
        make_embeddings_df(
            spark,
            [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        )
    )
    assert collect_sorted_rows(
        clusters_df.groupBy("n_links", "component_id").count()
    ) == [(19_999, 0, 20_000)]


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 0.0], None),
        (13, [1.0, 0.0], None),
        (14, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (20, [3e38, 0.0], 1),
        (21, [1e-40], 1),
        (22, [1.0, 0.0], 1),
        (22, [1.0, 0.0], 1),
    ]
    assert collect_sorted_rows(
        cluster_embeddings(add_conflicting_columns(make_embeddings_df(spark, rows)))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, 22)),
        (None, 0, None, True),
    ]


def test_sample_embedding_clusters_match_brute_force(spark, sample_tables):
    sf_dir = sample_tables / "sf0.001"
    rows = collect_sorted_rows(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    assert collect_sorted_rows(
        near_duplicate_embeddings(spark, str(sf_dir))
    ) == reference_embedding_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).count() == 0

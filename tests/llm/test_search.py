"""Tests that k-d tree search returns exactly the same results as brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import make_embeddings_df, add_conflicting_columns
from tests.support import collect_sorted_rows
from yardlight.llm.queries import nearest_embeddings
from yardlight.llm.search import NO_SCORE, build_kd_tree, search_kd_tree, top_k_search


def reference_top_k_search(rows, is_query):
    vectors = [
        (vec_id, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector, *_ in rows
    ]
    results = []
    for query_id, query in sorted(dict(vectors).items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if is_query(query_id)
        ]
        top_k = sorted(score for score in scores if score[1] != query_id)[:5]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("dimensions", [2, 16])
def test_top_k_is_exact_with_ties_across_shards_and_blocks(spark, dimensions):
    vectors = np.random.default_rng(dimensions).integers(-3, 4, (900, dimensions)) / 3
    vectors[::3] = vectors[0]
    rows = [(i - 100, vector.tolist()) for i, vector in enumerate(vectors)]
    embeddings_df = make_embeddings_df(spark, rows)
    neighbors_df = top_k_search(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        shard_rows=80,
        block_rows=5,
        leaf_rows=4,
    )
    assert collect_sorted_rows(neighbors_df) == reference_top_k_search(
        rows, lambda vec_id: vec_id % 10 == 0
    )


def test_prunes_bounding_boxes_that_cannot_improve_top_k():
    accessed_indices = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, indices):
            accessed_indices.extend(indices)
            return np.asarray(self)[indices]

    points = np.random.default_rng(1).integers(-999, 999, (4096, 2)).astype(float)
    ids = np.arange(4096)
    query = np.array([[3.0, -2.0]])
    tree = build_kd_tree(points, ids, 16)
    scores, _ = search_kd_tree(
        tree,
        points.view(AccessTrackingArray),
        ids,
        query,
        np.array([-1]),
        np.array([NO_SCORE]),
        5,
    )
    assert scores[0].tolist() == sorted(points @ query[0], reverse=True)[:5]
    assert len(accessed_indices) <= 64


def test_excludes_invalid_vectors_and_keeps_large_scores_exact(spark):
    valid_rows = [
        (1, [4e6, 1 / 256]),
        (2, [4e6, 2 / 256]),
        (3, [4e6, 3 / 256]),
        (4, []),
        (5, [-0.001]),
        (5, [-0.001]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
        (None, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_embeddings_df(spark, valid_rows + invalid_rows)
    )
    assert collect_sorted_rows(
        top_k_search(embeddings_df, embeddings_df)
    ) == reference_top_k_search(valid_rows, lambda _: True)


def test_search_matches_brute_force_on_sample_embeddings(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    rows = collect_sorted_rows(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    assert collect_sorted_rows(
        nearest_embeddings(spark, str(data_dir))
    ) == reference_top_k_search(rows, lambda vec_id: vec_id % 50 == 0)


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0]), (2, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        top_k_search(embeddings_df, empty_df).count()
        == top_k_search(empty_df, embeddings_df).count()
        == 0
    )

"""Tests that SimHash fingerprints match the reference and masks cover all pairs within the Hamming distance."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    reference_connected_components,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows
from yardlight.llm.queries import near_duplicate_documents
from yardlight.llm.simhash import (
    find_near_duplicate_pairs,
    generate_covering_masks,
    drop_near_duplicates,
    cluster_by_simhash,
)
from yardlight.operators import joins


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[pos : pos + 3]) for pos in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    cluster_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_ids[doc_id])
        for doc_id, _ in texts
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, -(2**40) | 0xFF, -8])
def test_masks_cover_all_differences_within_hamming_distance(distance, fixed):
    masks = list(generate_covering_masks(distance, fixed))
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    assert all(mask & fixed == fixed for mask in masks)
    assert all(
        any(mask & sum(bits) == 0 for mask in masks)
        for bits in combinations(free_bits, distance)
    )


@pytest.mark.parametrize("bucket_size", [1, 20, 10_000])
def test_finds_all_pairs_in_oversized_buckets(spark, bucket_size):
    rng = random.Random(2)
    fingerprints = {
        -12345 ^ sum({1 << rng.randrange(0, 63, 3) for _ in range(rng.randint(0, 6))})
        for _ in range(400)
    }
    pairs_df = find_near_duplicate_pairs(
        make_df(spark, "node bigint, bits bigint", zip(fingerprints, fingerprints)),
        2,
        bucket_size,
    ).distinct()
    assert collect_sorted_rows(pairs_df) == sorted(
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    )


def test_clusters_match_brute_force(spark):
    tokens = words(1, 3000)
    texts = [" ".join(tokens[start : start + 2000]) for start in range(0, 120, 4)]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one two",
        "ONE\tTWO",
        "É a b",
        "é a b",
        "a\xa0b c",
        "a b " * 9,
        generate_text(2, 70_000),
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    expected = reference_simhash_groups(rows)
    assert len({cluster_id for *_, cluster_id in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )
    clusters_df = cluster_by_simhash(
        add_conflicting_columns(make_documents_df(spark, [*rows, (None, "")]))
    )
    assert collect_sorted_rows(clusters_df) == [*expected, (None, "0" * 16, None)]


def test_clusters_match_brute_force_on_sample_corpus(spark, sample_tables):
    data_dir = sample_tables / "sf0.001"
    texts = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicate_documents(spark, str(data_dir))
    ) == reference_simhash_groups(texts)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            [(2, "a b c"), (1, "A B C"), (1, "A B C"), (3, None), (4, ""), (None, "x")],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == [(1, "A B C"), (3, None), (None, "x")]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(make_documents_df(spark, [])).count() == 0

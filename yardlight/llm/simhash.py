"""Near-duplicate document detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two fingerprints within the
Hamming radius collide under at least one mask, so no near-duplicate pair is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    lpad,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from yardlight.errors import ConfigError
from yardlight.llm.arrays import iter_utf8_bytes
from yardlight.llm.components import connected_components
from yardlight.llm.frames import unnest_input_columns, nest_input_columns
from yardlight.operators.joins import broadcast_if_small, lookup_join
from yardlight.operators.ranking import top_per_key
from yardlight.session import materialize

HASH_SEED = 42

# The number of masks doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 6

# The largest batch that cannot overflow the 16-bit counters.
SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while (batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts without words return 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_simhash(text, shingle_words)
                    for text in iter_utf8_bytes(texts)
                ),
                "<i8",
            )
        )

    return simhash(text)


def generate_covering_masks(distance: int, fixed_bits: int = 0) -> Iterator[int]:
    """Yield signed 64-bit masks that include ``fixed_bits``. For any ``distance`` other bits, some mask excludes all.

    Each free bit is assigned a binary vector of length ``distance + 1``. Each non-zero vector defines a mask of the
    bits whose assigned vector is not orthogonal to it. For any ``distance`` vectors, some vector is orthogonal to all.
    """
    vectors = sorted(range(1, 2 ** (distance + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    for vector in vectors:
        mask = fixed_bits | sum(
            1 << bit
            for bit, bit_vector in zip(free_bits, cycle(vectors))
            if (bit_vector & vector).bit_count() % 2
        )
        yield (mask + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(
    fingerprints: DataFrame, distance: int, bucket_size: int
) -> DataFrame:
    """Given rows of ``node`` and distinct ``bits``, return all ``(node, other)`` pairs within the Hamming distance.

    Buckets with more than ``bucket_size`` fingerprints are not compared pairwise. Each task shuffles just enough rows
    to detect an oversized bucket, whose members are then rebucketed on the bits its mask left free. The free bits
    halve on each pass, so a few passes split any bucket without missing a pair.
    """

    def is_near_duplicate(other: Column) -> Column:
        return (other["bits"] < col("bits")) & (
            bit_count(other["bits"].bitwiseXOR(col("bits"))) <= distance
        )

    bucket_keys = ["key", "mask"]
    max_bucket_size = max(bucket_size, 2**distance)
    pair_dfs = []
    pending, masks = fingerprints.withColumn("fixed", lit(0).cast("long")), [0]
    while True:
        refined_masks = pa.table(
            {
                "fixed": masks,
                "finer": [
                    sorted({*generate_covering_masks(distance, mask)}) for mask in masks
                ],
            }
        )
        entries = (
            pending.join(
                broadcast(fingerprints.sparkSession.createDataFrame(refined_masks)),
                "fixed",
            )
            .select("node", "bits", explode("finer").alias("mask"))
            .withColumn("key", col("bits").bitwiseAND(col("mask")))
        )
        if pair_dfs:
            # Deduplicate, since two oversized buckets can assign a fingerprint the same refined mask.
            entries = materialize(entries.distinct())
        buckets = materialize(
            top_per_key(entries, bucket_keys, ["bits"], max_bucket_size + 1)
            .groupBy(*bucket_keys)
            .agg(collect_list(struct("node", "bits")).alias("members"))
            .filter(size("members") > 1)
        )
        members = buckets.filter(size("members") <= max_bucket_size).select(
            "members", inline("members")
        )
        pair_dfs.append(
            members.select(
                "node",
                explode(F.filter("members", is_near_duplicate)["node"]).alias("other"),
            )
        )
        if (
            oversized_buckets := buckets.filter(
                size("members") > max_bucket_size
            ).select(*bucket_keys)
        ).isEmpty():
            return reduce(DataFrame.union, pair_dfs)
        pending = lookup_join(
            entries, oversized_buckets, bucket_keys, "left_semi"
        ).withColumnRenamed("mask", "fixed")
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2, bucket_size: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, 16-digit hex ``fingerprint`` and ``component_id`` (its cluster's smallest id).

    Clusters are the connected components of fingerprints that are at most ``distance`` bits apart. Identical
    fingerprints are deduplicated before the search. Null and empty texts have fingerprint 0 and cluster normally.
    Duplicate rows each produce an output row. Rows with a null id are not clustered and get a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= distance <= MAX_DISTANCE:
        raise ConfigError(
            f"a shingle needs a word, and the distance must be 0 to {MAX_DISTANCE}"
        )
    doc_fingerprints = materialize(
        docs.select("doc_id", simhash_fingerprint("text", shingle_words).alias("bits"))
    )
    fingerprints = (
        doc_fingerprints.filter(isnotnull("doc_id"))
        .groupBy("bits")
        .agg(F.min("doc_id").alias("node"))
    )
    clusters = fingerprints.join(
        connected_components(
            find_near_duplicate_pairs(fingerprints, distance, bucket_size)
        ),
        "node",
        "left",
    )
    return lookup_join(doc_fingerprints, clusters, ["bits"]).select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        when(isnotnull("doc_id"), coalesce("root", "node")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_by_simhash` cluster, unchanged.

    If several rows share that id, a hash of the text breaks the tie. Rows with a null id are unclustered and kept.
    Only rows with duplicate ids are aggregated; other texts avoid a shuffle if the ids are small enough to broadcast.
    """
    retained_ids = materialize(
        cluster_by_simhash(docs, shingle_words, distance)
        .groupBy("doc_id")
        .agg(
            bool_or(expr("doc_id <=> component_id")).alias("stays"),
            (count("doc_id") > 1).alias("repeated"),
        )
        .filter("stays")
    )

    def filter_by_ids(ids: DataFrame) -> DataFrame:
        lookup_ids = broadcast_if_small(ids.select("doc_id"))
        return lookup_join(
            nest_input_columns(docs, "doc_id"),
            lookup_ids,
            ["doc_id"],
            "left_semi",
            nulls_match=True,
        )

    deduplicated = (
        filter_by_ids(retained_ids.filter("repeated"))
        .groupBy("doc_id")
        .agg(min_by("row", xxhash64("row.text")).alias("row"))
    )
    return unnest_input_columns(
        filter_by_ids(retained_ids.filter("NOT repeated")).unionByName(deduplicated)
    )

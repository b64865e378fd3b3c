"""Bucket excerpts of documents that may share a passage, so that only those candidates need to be compared.

Regardless of where its edits fall, a passage shares a gapped seed with its source: ``sure_words`` consecutive words
(the k-mer), then ``sure_followers`` follower words with at most one edit before or among them. Every document with
that seed contributes the surrounding words to the same bucket. The bucket is derived from the first such document, so
that the many seeds of a common line share a single excerpt.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_set, octet_length, struct

from yardlight.llm.arrays import runs, iter_text_slices
from yardlight.llm.chaining import HASH_MULTIPLIER, PassageConfig, compute_coverage_mask
from yardlight.llm.frames import written
from yardlight.llm.words import iter_word_hashes, pack_positions, unpacked_places

# Seed positions are quantized to cells of this many words.
CELL_WORDS = 16

# Seed key layout, from the most significant bit: k-mer hash, follower words, and a flag for uncovered words nearby.
KMER_BITS, FOLLOWER_BITS, TAIL_BITS = 27, 7, 29

# Working array sizes: text bytes per seed-matching shard, words per partitioning batch and words per hashing batch.
SHARD_BYTES = 8 * 2**20
DEALT_WORDS = 2**20
HASHED_WORDS = 2**15

EXCERPT_FIELDS = ("doc_id", "offset", "words", "covered", "at_home")

MaskedText = tuple[int, np.ndarray, np.ndarray]


def _iter_masked_texts(batch: pa.RecordBatch) -> Iterator[MaskedText]:
    """Yield each document's ID, word hashes and a mask of the words covered by its ``spans``."""
    rows = zip(
        batch["doc_id"].to_pylist(),
        iter_word_hashes(batch["words"]),
        batch["spans"],
        strict=True,
    )
    for doc_id, words, spans in rows:
        yield doc_id, words, compute_coverage_mask(words, spans.as_py() or ())


def _batch_texts(
    texts: Iterable[MaskedText], words_per_batch: int
) -> Iterator[list[MaskedText]]:
    """Yield batches of roughly ``words_per_batch`` words without splitting any text."""
    batch, count = [], 0
    for text in texts:
        batch.append(text)
        if (count := count + len(text[1]) + CELL_WORDS) >= words_per_batch:
            yield batch
            batch, count = [], 0
    if batch:
        yield batch


def _extract_gapped_seeds(
    texts: list[MaskedText], num_shards: int, config: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return the seeds' shard, key, ``doc_id`` and cell arrays, sorted by shard, without consecutive duplicates."""
    doc_ids, words, coverage_masks = zip(*texts, strict=True)
    lengths = np.array([*map(len, words)], np.int32)
    seed_length = config.sure_words + config.sure_followers
    total_words = lengths.sum()
    starts = lengths.cumsum(dtype=np.int32) - lengths
    words = np.pad(np.concatenate(words), (0, seed_length))
    kmers = np.zeros(total_words, np.uint64)
    tails = np.ones(total_words, np.uint32)
    for start, mask in zip(starts, coverage_masks, strict=True):
        if mask.any():
            uncovered_cumsum = np.pad(
                ~mask, (config.reach + seed_length + 1, config.reach + seed_length)
            ).cumsum()
            tails[start : start + len(mask)] = (
                uncovered_cumsum[-len(mask) :] > uncovered_cumsum[: len(mask)]
            )
    for offset in range(config.sure_words):
        kmers += words[offset : offset + total_words]
        kmers *= HASH_MULTIPLIER
    followers = words[config.sure_words :] & 2**FOLLOWER_BITS - 1
    for offset in range(config.sure_followers + 1):
        tails |= followers[offset : offset + total_words] << 1 + offset * FOLLOWER_BITS
    # A text's last seed has no extra follower, so mask out the bits read from the next text.
    tails[(starts + lengths - seed_length)[lengths >= seed_length]] &= (
        2 ** (1 + config.sure_followers * FOLLOWER_BITS) - 1
    )

    # Derive the shard from the k-mer bits not used in the key. Seeds that run past the end of their text sort last.
    shard_ids = ((kmers << KMER_BITS >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    positions = np.arange(total_words, dtype=np.int32) - starts.repeat(lengths)
    out_of_bounds = positions > (lengths - seed_length).repeat(lengths)
    shard_ids[out_of_bounds] = num_shards
    order = shard_ids.argsort(kind="stable")[
        : total_words - np.count_nonzero(out_of_bounds)
    ]
    keys = (kmers >> 64 - KMER_BITS << TAIL_BITS | tails).view(np.int64)
    columns = [
        column.take(order)
        for column in (
            shard_ids,
            keys,
            np.repeat(doc_ids, lengths),
            positions // CELL_WORDS,
        )
    ]
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return tuple(column[is_new] for column in columns)


def _serialize_seeds(keys: np.ndarray, doc_ids: np.ndarray, cells: np.ndarray) -> bytes:
    """Serialize seeds as seven bytes per key, followed by the packed positions."""
    key_parts = (
        keys.astype("<u4"),
        (keys >> 32).astype("<u2"),
        (keys >> 48).astype(np.uint8),
    )
    return b"".join([*key_parts, pack_positions(doc_ids, cells)])


def _deserialize_seeds(
    packed: bytes, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.frombuffer(packed, "<u4", count).astype("<i8")
    keys.view("<u2")[2::4] = np.frombuffer(packed, "<u2", count, count * 4)
    keys.view("<u2")[3::4] = np.frombuffer(packed, np.uint8, count, count * 6)
    return keys, *unpacked_places(packed[count * 7 :], count)


def _partition_seeds(
    texts: list[MaskedText], num_shards: int, config: PassageConfig
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each shard's ID, seed count and seeds, serialized as one binary value instead of one row per seed."""
    seed_batches = (
        _extract_gapped_seeds(batch, num_shards, config)
        for batch in _batch_texts(texts, HASHED_WORDS)
    )
    shard_ids, *columns = map(np.concatenate, zip(*seed_batches, strict=True))
    order = shard_ids.argsort(kind="stable")
    for indices in (order[shard_slice] for shard_slice in runs(shard_ids[order])):
        yield int(shard_ids[indices[0]]), len(indices), _serialize_seeds(
            *(column.take(indices) for column in columns)
        )


def _find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicated values, grouped by value, and the size of each group."""
    index_bits = len(values).bit_length()
    packed = np.sort(values << index_bits | np.arange(len(values)))
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = np.diff(packed >> index_bits) == 0
    is_duplicate = equals_previous[:-1] | equals_previous[1:]
    return packed[is_duplicate] & 2**index_bits - 1, np.diff(
        np.flatnonzero(~equals_previous[1:][is_duplicate]), prepend=-1
    )


def _find_shared_seeds(
    keys: np.ndarray, doc_ids: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of seeds recurring near uncovered words in a later document, and each k-mer's lowest doc ID."""
    indices, counts = _find_duplicates(keys >> TAIL_BITS)
    kmer_ids, keys, doc_ids = (
        np.arange(len(counts)).repeat(counts),
        keys[indices],
        doc_ids[indices],
    )

    def get_min_doc_ids(occurrences: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(
            doc_ids[occurrences], counts.cumsum() - counts
        ).repeat(counts)

    def filter_candidates(occurrences: np.ndarray, counts: np.ndarray) -> np.ndarray:
        needs_match = (doc_ids[occurrences] > get_min_doc_ids(occurrences, counts)) & (
            keys[occurrences] & 1 == 1
        )
        return occurrences[
            np.logical_or.reduceat(needs_match, counts.cumsum() - counts).repeat(counts)
        ]

    occurrences, is_shared = filter_candidates(
        np.arange(len(indices)), counts
    ), np.zeros(len(indices), bool)
    candidate_keys = (
        kmer_ids[occurrences] << TAIL_BITS - 1
        | (keys[occurrences] & 2**TAIL_BITS - 1) >> 1
    )
    # Drop each follower in turn. Match across all variants, since an insertion puts the two gaps at different offsets.
    gaps = range(0, (config.sure_followers + 1) * FOLLOWER_BITS, FOLLOWER_BITS)
    variants = [
        candidate_keys >> gap + FOLLOWER_BITS << gap | candidate_keys & 2**gap - 1
        for gap in gaps
    ]
    match_indices, counts = _find_duplicates(np.concatenate(variants))
    is_shared[
        filter_candidates(np.tile(occurrences, len(gaps))[match_indices], counts)
    ] = True
    occurrences = np.flatnonzero(is_shared)
    return indices[occurrences], get_min_doc_ids(
        occurrences, np.unique(kmer_ids[occurrences], return_counts=True)[1]
    )


def find_shared_seed_ranges(
    marked_df: DataFrame, num_shards: int, num_buckets: int, config: PassageConfig
) -> DataFrame:
    """Return the cell ranges (``first`` to ``last``) containing shared seeds for each ``doc_id`` and ``bucket``."""

    def emit_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _batch_texts(
            (text for batch in batches for text in _iter_masked_texts(batch)),
            DEALT_WORDS,
        ):
            if rows := list(_partition_seeds(texts, num_shards, config)):
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows, strict=True))],
                    ["shard", "count", "seeds"],
                )

    def match_seeds(shard: pa.Table) -> pa.Table:
        seed_batches = map(
            _deserialize_seeds, shard["seeds"].to_pylist(), shard["count"].to_pylist()
        )
        keys, doc_ids, cells = map(np.concatenate, zip(*seed_batches, strict=True))
        indices, min_doc_ids = _find_shared_seeds(keys, doc_ids, config)
        buckets = (min_doc_ids.view(np.uint64) * HASH_MULTIPLIER >> 32).view(
            np.int64
        ) % num_buckets
        positions = np.stack([cells[indices], buckets, doc_ids[indices]])
        cells, buckets, doc_ids = positions[:, np.lexsort(positions)]
        is_last = np.ones(len(indices), bool)
        is_last[:-1] = (
            (np.diff(doc_ids) != 0)
            | (np.diff(buckets) != 0)
            | (np.diff(cells) * CELL_WORDS > config.reach)
        )
        first_cells = cells[np.roll(is_last, 1)]
        return pa.table(
            {
                "doc_id": doc_ids[is_last],
                "bucket": buckets[is_last],
                "first": first_cells,
                "last": cells[is_last],
            }
        )

    seeds_df = marked_df.mapInArrow(emit_seeds, "shard long, count long, seeds binary")
    return seeds_df.groupBy("shard").applyInArrow(
        match_seeds, "doc_id long, bucket long, first long, last long"
    )


def _extract_excerpts(
    text: MaskedText, cell_ranges: list[list[int]], config: PassageConfig
) -> Iterator[tuple]:
    """Yield the excerpts around a text's cell ranges, merging overlapping excerpts in the same bucket."""
    (doc_id, words, coverage_mask), merged = text, []
    margin = config.reach + config.drift
    seed_length = config.sure_words + config.sure_followers
    for bucket, first_cell, last_cell in sorted(cell_ranges):
        start = first_cell * CELL_WORDS
        end = (last_cell + 1) * CELL_WORDS
        if (
            merged
            and merged[-1][0] == bucket
            and start <= merged[-1][1][-1][1] + seed_length + 2 * margin
        ):
            merged[-1][1].append((start, max(end, merged[-1][1][-1][1])))
        elif start < len(words):
            merged.append((bucket, [(start, end)]))
    word_bytes = words.tobytes()
    has_coverage = coverage_mask.any()
    for bucket, seed_ranges in merged:
        low = max(seed_ranges[0][0] - margin, 0)
        high = min(seed_ranges[-1][1] + seed_length + margin, len(words))
        num_bytes, seed_mask = (high - low + 7) // 8, 0
        for start, end in seed_ranges:
            seed_mask |= (1 << max(high - start, 0)) - (1 << max(high - end, 0))
        coverage_bytes = (
            np.packbits(coverage_mask[low:high]).tobytes()
            if has_coverage
            else bytes(num_bytes)
        )
        yield bucket, doc_id, low, word_bytes[low * 4 : high * 4], coverage_bytes, (
            seed_mask << (low - high) % 8
        ).to_bytes(num_bytes)


def unpack_word_flags(packed: Iterable[bytes], lengths: np.ndarray) -> np.ndarray:
    """Unpack the byte-padded bitmaps of excerpts with the given ``lengths`` into one boolean per word."""
    is_word = np.tile([True, False], len(lengths)).repeat(
        np.column_stack([lengths, -lengths % 8]).ravel()
    )
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).view(bool)[is_word]


def build_bucketed_excerpts(
    hashed_df: DataFrame,
    total_bytes: int,
    passages_df: DataFrame,
    config: PassageConfig,
    bucket_bytes: int,
) -> DataFrame:
    """Return excerpts with their ``doc_id``, starting ``offset``, ``words``, size in ``bytes`` and ``bucket``.

    Any passage with words not yet ``covered`` by ``passages_df`` shares at least one bucket with its source.
    ``at_home`` flags the seeds that assigned an excerpt to its bucket. There is one bucket per ``bucket_bytes`` of
    ``total_bytes``, but bucket size is unbounded because all documents containing a seed go to the same bucket.
    """

    def emit_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["words"])
        ):
            cell_ranges = (
                ranges.values.flatten().to_numpy().reshape(-1, 3).tolist()
                for ranges in batch["stretches"]
            )
            if rows := [
                row
                for pair in zip(_iter_masked_texts(batch), cell_ranges, strict=True)
                for row in _extract_excerpts(*pair, config)
            ]:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows, strict=True))],
                    ["bucket", *EXCERPT_FIELDS],
                )

    spans_df = passages_df.groupBy("doc_id").agg(
        collect_set(struct("start", "end", "checksum")).alias("spans")
    )
    marked_df = hashed_df.join(written(spans_df), "doc_id", "left")
    ranges_df = find_shared_seed_ranges(
        marked_df,
        total_bytes // SHARD_BYTES + 1,
        total_bytes // bucket_bytes + 1,
        config,
    )
    ranges_df = ranges_df.groupBy("doc_id").agg(
        collect_set(array("bucket", "first", "last")).alias("stretches")
    )
    candidates_df = marked_df.join(written(ranges_df), "doc_id")
    schema = "bucket long, doc_id long, offset long, words binary, covered binary, at_home binary"
    return written(
        candidates_df.mapInArrow(emit_excerpts, schema).withColumn(
            "bytes", octet_length("words")
        )
    )

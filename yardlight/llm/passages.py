"""Find and remove passages that are exact or near duplicates of text in a document with a smaller id.

The first pass finds most duplicates. It matches sparse seeds to their first occurrence in the corpus, so a passage in
n documents produces n - 1 pairs. Each pair's matches are chained, and only the pages a chain spans are fetched.

Edits can break all of those seeds, and the first document with a seed may contain only a fragment of a passage that
later documents share. A second pass therefore groups the excerpts that may share a passage and, within each group,
compares every short seed that still has an uncovered word against all of its earlier occurrences.

Words are hashed once and stored bucketed by id. Both passes join their lookups to that bucketed table, so neither
shuffles the full texts, regardless of the number of lookups.
"""

import zlib
from collections.abc import Iterator
from itertools import combinations, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from yardlight.llm.arrays import ROW_BYTES, runs, iter_text_slices
from yardlight.llm.chaining import (
    PassageConfig,
    align_chain,
    chain_anchors_by_pair,
    extract_seeds,
)
from yardlight.llm.excerpts import (
    EXCERPT_FIELDS,
    build_bucketed_excerpts,
    unpack_word_flags,
)
from yardlight.llm.frames import short_lived_shuffles, unnest_input_columns, written
from yardlight.llm.sweeping import TextBlock, sweep
from yardlight.llm.words import (
    CHUNK_BYTES,
    iter_word_hashes,
    iter_tokenized_texts,
    hash_texts,
    pack_positions,
    unpacked_places,
)
from yardlight.operators.joins import broadcast_if_small
from yardlight.session import bucketed_store

PAGE_WORDS = 64
BLOCK_BYTES = 16 * 2**20
CHAIN_KEYS = ["doc_id", "source_doc_id", "chain"]
PASSAGE_FIELDS = (
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "edits",
    "checksum",
)
MATCH_FIELDS = ["doc_id", "source_doc_id", "position", "source_position"]

# Working array sizes: bytes of text per seed-matching shard, and bytes of word hashes partitioned into shards per batch.
MATCHED_BYTES = 16 * 2**20
DEALT_BYTES = 16 * 2**20

# Buckets with at most this many parts are compared pairwise in one task. Larger ones spread their pairs across tasks.
FEW_PARTS = 4


def _build_long_schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def build_seed_shards(
    hashed_docs: DataFrame, num_shards: int, config: PassageConfig
) -> DataFrame:
    """Partition seeds by hash. Each row packs many ``seeds`` of one ``shard`` with their ``leads`` flags and ``places``."""

    def extract_sorted_seeds(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        row_indices, hashes, positions, leads = extract_seeds(
            [*iter_word_hashes(batch["words"])], config
        )
        columns = (
            hashes,
            leads,
            batch["doc_id"].to_numpy()[row_indices],
            positions.astype(np.int32),
        )
        order = (row_indices << 32 | positions).argsort()
        return tuple(column[order] for column in columns)

    def partition_seeds(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        seed_batches = (
            extract_sorted_seeds(batch[row_slice])
            for row_slice in iter_text_slices(batch["words"], CHUNK_BYTES)
        )
        hashes, leads, doc_ids, positions = map(
            np.concatenate, zip(*seed_batches, strict=True)
        )
        shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
        order = shard_ids.argsort(kind="stable")
        for idx in (order[run] for run in runs(shard_ids[order])):
            yield int(shard_ids[idx[0]]), hashes[idx].tobytes(), leads[
                idx
            ].tobytes(), pack_positions(doc_ids[idx], positions[idx])

    def build_shard_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["words"], DEALT_BYTES)
        ):
            if rows := list(partition_seeds(batch)):
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows, strict=True))],
                    ["shard", "seeds", "leads", "places"],
                )

    return hashed_docs.mapInArrow(
        build_shard_batches, "shard long, seeds binary, leads binary, places binary"
    )


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct seeds, each with the smallest id of a document containing it and its first position there."""
    hashes, seed_indices = np.unique(hashes, return_inverse=True)
    first_ids, first_positions = np.full((2, len(hashes)), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, seed_indices, doc_ids)
    is_first = doc_ids == first_ids[seed_indices]
    np.minimum.at(first_positions, seed_indices[is_first], positions[is_first])
    return hashes, first_ids, first_positions


def find_seed_matches(seed_shards: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``position`` of each seed also found in an earlier document, with its first occurrence.

    Shards are unpacked in batches, so a very frequent seed uses only its packed size in memory.
    """

    def iter_seed_batches(shard: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_slice in iter_text_slices(shard["leads"]):
            hashes, leads, locations = (
                shard[name][row_slice].to_pylist()
                for name in ("seeds", "leads", "places")
            )
            locations = map(
                np.concatenate,
                zip(*map(unpacked_places, locations, map(len, leads)), strict=True),
            )
            yield np.stack(
                [np.frombuffer(b"".join(hashes), np.int64), *locations]
            ), np.frombuffer(b"".join(leads), bool)

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(list(batches))
        first_occurrences = np.zeros((3, 0), np.int64)
        for seeds, leads in iter_seed_batches(shard):
            first_occurrences = np.stack(
                _find_first_occurrences(
                    *np.hstack([first_occurrences, seeds.compress(leads, axis=1)])
                )
            )
        for seeds, _ in iter_seed_batches(shard):
            hashes, doc_ids, positions = seeds.take(seeds[0].argsort(), axis=1)
            source_ids, source_positions = first_occurrences[1:].take(
                first_occurrences[0].searchsorted(hashes), axis=1
            )
            yield pa.record_batch(
                [doc_ids, source_ids, positions, source_positions], MATCH_FIELDS
            ).filter(doc_ids > source_ids)

    return seed_shards.groupBy("shard").applyInArrow(
        match_shard, _build_long_schema(*MATCH_FIELDS)
    )


def chain_matches(
    matches: DataFrame, num_shards: int, config: PassageConfig
) -> DataFrame:
    """Chain the matches of each document pair, returning each chain's ``positions`` and ``source_positions``.

    The number of matches per pair is bounded by the number of seeds in one document.
    """

    def chain_shard(shard: pa.Table) -> pa.Table:
        position_fields = dict.fromkeys(
            ("positions", "source_positions"), pa.list_(pa.int32())
        )
        rows = chain_anchors_by_pair(
            np.stack([shard[name].to_numpy() for name in MATCH_FIELDS]), config
        )
        return pa.Table.from_struct_array(
            pa.array(
                rows, pa.struct(dict.fromkeys(CHAIN_KEYS, pa.int64()) | position_fields)
            )
        )

    schema = "doc_id long, source_doc_id long, chain long, positions array<int>, source_positions array<int>"
    shard_id = pmod(xxhash64("doc_id", "source_doc_id"), lit(num_shards))
    return (
        matches.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(chain_shard, schema)
    )


def _fetch_pages(hashed_docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Fetch the ``words`` of each requested (``owner``, ``page``) once, even if several chains request it."""

    def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"owner": pa.int64(), "page": pa.int32(), "words": pa.binary()}
        )
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["words"])
        ):
            doc_requests = zip(
                batch["doc_id"].to_pylist(),
                iter_word_hashes(batch["words"]),
                batch["pages"],
                strict=True,
            )
            rows = [
                (
                    doc_id,
                    page,
                    words[page * PAGE_WORDS : (page + 1) * PAGE_WORDS].tobytes(),
                )
                for doc_id, words, pages in doc_requests
                for page in pages.values.to_numpy().tolist()
            ]
            yield pa.record_batch([*zip(*rows, strict=True)], schema)

    pages_by_doc = requests.groupBy(col("owner").alias("doc_id")).agg(
        collect_set("page").alias("pages")
    )
    return hashed_docs.join(pages_by_doc, "doc_id").mapInArrow(
        extract_pages, "owner long, page int, words binary"
    )


def align_chains(
    hashed_docs: DataFrame, chains: DataFrame, config: PassageConfig
) -> DataFrame:
    """Align the two documents along each chain and return the matching passages."""

    def build_page_requests(id_col: str, positions_col: str) -> DataFrame:
        first = greatest(array_min(positions_col) - config.margin, lit(0))
        last = array_max(positions_col) + config.seed_words + config.margin
        pages = sequence(
            (first / PAGE_WORDS).cast("int"), (last / PAGE_WORDS).cast("int")
        )
        return chains.select(
            *CHAIN_KEYS, col(id_col).alias("owner"), explode(pages).alias("page")
        )

    def collect_pages(id_col: str) -> Column:
        return sort_array(
            collect_list(when(col("owner") == col(id_col), struct("page", "words")))
        )

    def unpack_excerpts(
        doc_ids: pa.Array, pages: pa.ListArray, positions: pa.ListArray
    ) -> Iterator[tuple]:
        page_ids, words = (
            field.to_numpy(zero_copy_only=False).tolist()
            for field in pages.values.flatten()
        )
        flat_positions = positions.values.to_numpy()
        slices = (
            starmap(slice, pairwise(list_array.offsets.to_numpy().tolist()))
            for list_array in (pages, positions)
        )
        for doc_id, page_slice, anchor_slice in zip(
            doc_ids.to_numpy().tolist(), *slices, strict=True
        ):
            offset = page_ids[page_slice][0] * PAGE_WORDS
            words_by_page = dict(
                zip(page_ids[page_slice], words[page_slice], strict=True)
            )
            yield doc_id, offset, np.frombuffer(
                b"".join(words_by_page.values()), "<u4"
            ), (flat_positions[anchor_slice] - offset).tolist()

    def align_excerpts(
        excerpt: tuple, source_excerpt: tuple
    ) -> Iterator[tuple[int, ...]]:
        (doc_id, offset, words, positions), (
            source_doc_id,
            source_offset,
            source_words,
            source_positions,
        ) = (excerpt, source_excerpt)
        anchors = list(zip(positions, source_positions, strict=True))
        for start, end, source_start, source_end, edits in align_chain(
            words.tolist(), source_words.tolist(), anchors, config
        ):
            source_span = (
                source_doc_id,
                source_start + source_offset,
                source_end + source_offset,
            )
            yield doc_id, start + offset, end + offset, *source_span, edits, zlib.crc32(
                words[start:end]
            )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = unpack_excerpts(
                batch["doc_id"], batch["pages"], batch["positions"]
            )
            sources = unpack_excerpts(
                batch["source_doc_id"], batch["source_pages"], batch["source_positions"]
            )
            if rows := [
                row
                for pair in zip(targets, sources, strict=True)
                for row in align_excerpts(*pair)
            ]:
                yield pa.record_batch(
                    [*map(pa.array, zip(*rows, strict=True))],
                    ["doc_id", *PASSAGE_FIELDS],
                )

    requests = build_page_requests("doc_id", "positions").union(
        build_page_requests("source_doc_id", "source_positions")
    )
    excerpts = (
        requests.join(_fetch_pages(hashed_docs, requests), ["owner", "page"])
        .groupBy(*CHAIN_KEYS)
        .agg(
            collect_pages("doc_id").alias("pages"),
            collect_pages("source_doc_id").alias("source_pages"),
        )
    )
    return excerpts.join(chains, CHAIN_KEYS).mapInArrow(
        align_batches, _build_long_schema("doc_id", *PASSAGE_FIELDS)
    )


def _build_part_pairs(large_bucket_excerpts: DataFrame) -> DataFrame:
    """Combine the ``excerpts`` of every pair of parts in a bucket. Each ``part`` is materialized once and read per pair."""
    parts = written(
        large_bucket_excerpts.groupBy("bucket", "part").agg(
            collect_list(struct(*EXCERPT_FIELDS)).alias("excerpts")
        )
    )
    other_parts = parts.toDF("other_bucket", "other_part", "other_excerpts").hint(
        "shuffle_replicate_nl"
    )
    pairs = parts.join(other_parts, expr("bucket = other_bucket AND part < other_part"))
    return pairs.select(concat("excerpts", "other_excerpts").alias("excerpts"))


def find_remaining_passages(
    hashed_docs: DataFrame,
    corpus_bytes: int,
    known_passages: DataFrame,
    config: PassageConfig,
) -> DataFrame:
    """Find passages with words not covered by ``known_passages``, using a dense search of excerpts that share a seed."""

    def search_excerpts(excerpts: pa.Table) -> pa.Table:
        columns = (excerpts[name].to_numpy().tolist() for name in EXCERPT_FIELDS)
        doc_ids, offsets, words, *flags = zip(
            *sorted(zip(*columns, strict=True)), strict=True
        )
        lengths = np.array([*map(len, words)]) // 4
        words = np.frombuffer(b"".join(words), "<u4")
        block = TextBlock(np.array(doc_ids), np.array(offsets), lengths, words, config)
        covered_mask, home_mask = (unpack_word_flags(flag, lengths) for flag in flags)
        rows = np.array([*sweep(block, covered_mask, home_mask, config)], np.int64)
        names = ["doc_id", *PASSAGE_FIELDS]
        return pa.table([*rows.reshape(-1, len(names)).T], names)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        parts = bucket["part"].to_numpy()
        pairs = list(combinations(np.unique(parts), 2))
        return pa.concat_tables(
            [search_excerpts(bucket.filter(np.isin(parts, pair))) for pair in pairs]
            or [search_excerpts(bucket)]
        )

    def search_part_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for excerpts in batch["excerpts"]:
                yield from search_excerpts(
                    pa.Table.from_struct_array(excerpts.values)
                ).to_batches()

    part_bytes = BLOCK_BYTES // 4
    schema = _build_long_schema("doc_id", *PASSAGE_FIELDS)
    excerpts = build_bucketed_excerpts(
        hashed_docs, corpus_bytes, known_passages, config, part_bytes
    )
    bucket_sizes = excerpts.groupBy("bucket").agg(
        ceil(F.sum("bytes") / part_bytes).alias("parts")
    )
    skewed_buckets = broadcast_if_small(written(bucket_sizes.filter("parts > 2")))
    excerpts = excerpts.join(skewed_buckets, "bucket", "left").fillna({"parts": 1})
    excerpts = excerpts.withColumn("part", pmod(xxhash64("doc_id", "offset"), "parts"))
    is_small_bucket = col("parts") <= FEW_PARTS
    small_bucket_passages = (
        excerpts.filter(is_small_bucket)
        .groupBy("bucket")
        .applyInArrow(search_bucket, schema)
    )
    best_source = F.min(
        struct("edits", "source_doc_id", "source_start", "source_end")
    ).alias("source")
    return (
        small_bucket_passages.union(
            _build_part_pairs(excerpts.filter(~is_small_bucket)).mapInArrow(
                search_part_pairs, schema
            )
        )
        .groupBy("doc_id", "start", "end", "checksum")
        .agg(best_source)
        .select("*", "source.*")
        .select("doc_id", *PASSAGE_FIELDS)
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig | None = None
) -> DataFrame:
    """Return one row per passage of ``text`` that duplicates a passage in a document with a smaller ``doc_id``.

    ``start`` and ``end`` are zero-based word offsets, with ``end`` exclusive. ``edits`` is the number of word edits
    that turn the passage into words ``source_start`` to ``source_end`` of ``source_doc_id``, and ``checksum``
    identifies the passage's words. Passages may overlap. Every word of an exact duplicate of at least ``min_words``
    words is covered by a passage, even if still earlier documents contain fragments of it. A near duplicate is
    detected from any run of ``sure_words`` unedited words, within the configured ``reach`` and ``drift`` of that
    run. A prefix or suffix that falls below the identity threshold on its own may be missed.

    Rows with a null id or text are skipped. Rows with the same id count as one document, which is never matched
    against itself. Other columns are ignored, and empty input returns no rows.
    """
    config = config or PassageConfig()
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    spark = docs.sparkSession
    with short_lived_shuffles(spark), bucketed_store(
        spark, ["doc_id"], compression="zstd"
    ) as store:
        hashed_docs = store(hash_texts(texts))
        corpus_bytes = (
            hashed_docs.agg(F.sum(col("text_bytes") + ROW_BYTES)).first()[0] or 0
        )
        num_shards = corpus_bytes // MATCHED_BYTES + 1
        matches = find_seed_matches(build_seed_shards(hashed_docs, num_shards, config))
        passages = written(
            align_chains(
                hashed_docs, written(chain_matches(matches, num_shards, config)), config
            )
        )
        return passages.union(
            written(
                find_remaining_passages(hashed_docs, corpus_bytes, passages, config)
            )
        )


def _remove_passages_from_text(
    text: bytes, word_offsets: np.ndarray, hashes: np.ndarray, passages: list[dict]
) -> dict:
    """Remove the passages whose checksum matches the text, along with their trailing whitespace."""
    word_offsets = np.append(word_offsets, len(text))
    passages = [
        passage
        for passage in passages
        if zlib.crc32(hashes[passage["start"] : passage["end"]]) == passage["checksum"]
    ]
    segments = [text[: word_offsets[0]]]
    cursor = 0
    removed_words = 0
    for passage in passages:
        start = max(passage["start"], cursor)
        end = max(passage["end"], cursor)
        segments.append(text[word_offsets[cursor] : word_offsets[start]])
        cursor = end
        removed_words = removed_words + end - start
    return {
        "text": b"".join(segments) + text[word_offsets[cursor] :],
        "removed_words": removed_words,
        "passages": passages,
    }


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig | None = None
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``text``, keeping only first occurrences.

    Every row is retained, with added ``removed_words`` and ``passages`` columns. Null texts and texts without
    repeated passages are unchanged. Other columns pass through unless their name collides with an added column.
    """
    passages_type = f"array<struct<{_build_long_schema(*PASSAGE_FIELDS)}>>"

    @arrow_udf(f"text string, removed_words long, passages {passages_type}")
    def remove_passages_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"text": texts.type, "removed_words": pa.int64(), "passages": passages.type}
        )
        rows = zip(
            texts.is_valid().to_pylist(),
            iter_tokenized_texts(texts),
            passages,
            strict=True,
        )
        return pa.array(
            (
                (
                    _remove_passages_from_text(*tokenized, spans.as_py())
                    if is_valid
                    else None
                )
                for is_valid, tokenized, spans in rows
            ),
            result_type,
        )

    passages_by_doc = find_repeated_passages(docs, config).groupBy("doc_id")
    passages_by_doc = passages_by_doc.agg(
        sort_array(collect_set(struct(*PASSAGE_FIELDS))).alias("found")
    )
    joined = docs.alias("doc").join(
        passages_by_doc.alias("new"),
        col("doc.doc_id").eqNullSafe(col("new.doc_id")),
        "left",
    )
    deduplicated = remove_passages_udf(
        when(isnotnull("new.found"), col("doc.text")), "new.found"
    )
    results = joined.select(
        struct("doc.*").alias("row"), deduplicated.alias("cut")
    ).select(
        "row",
        coalesce("cut.text", "row.text").alias("text"),
        zeroifnull("cut.removed_words").alias("removed_words"),
        coalesce("cut.passages", array().cast(passages_type)).alias("passages"),
    )
    return unnest_input_columns(results, "text", "removed_words", "passages")

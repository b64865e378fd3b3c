"""Compact encodings that are cheap to transfer: texts as 32-bit word hashes, and compressed positions."""

import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardlight.llm.arrays import iter_utf8_bytes, iter_text_slices

# Bytes of text processed per chunk, small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 2**17

# Maximum word length in bytes (a multiple of 8) for table-based hashing. Longer words are hashed individually.
CRC_TABLE_BYTES = 16


@cache
def _build_crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build tables: CRC-32 of n zero bytes, byte-pair CRC term n pairs from the end, mask for the last n of 8 bytes."""
    zero_crcs = np.array(
        [zlib.crc32(bytes(size)) for size in range(CRC_TABLE_BYTES + 1)], "<u4"
    )
    byte_crcs = [
        [zlib.crc32(bytes([byte]) + bytes(pad)) for byte in range(256)]
        for pad in range(CRC_TABLE_BYTES)
    ]
    byte_crcs = np.array(byte_crcs, "<u4") ^ zero_crcs[1:, None]
    pair_crcs = (byte_crcs[::2, :, None] ^ byte_crcs[1::2, None, :]).reshape(-1, 2**16)
    return (
        zero_crcs,
        pair_crcs,
        np.array([2**64 - 2 ** (64 - 8 * size) for size in range(9)], "<u8"),
    )


def _crc32_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each span. CRC is linear, so each byte's contribution can be looked up independently."""
    zero_crcs, pair_crcs, masks = _build_crc_tables()
    byte_windows = np.ndarray(len(text) + 1, "<u8", bytes(8) + text, strides=(1,))
    sizes, pending = ends - starts, slice(None)
    hashes = zero_crcs.take(sizes, mode="clip")
    for offset in range(0, CRC_TABLE_BYTES, 8):
        pairs = (
            byte_windows[ends[pending] - offset]
            & masks.take(sizes[pending] - offset, mode="clip")
        ).view("<u2")
        crc0, crc1, crc2, crc3 = (
            pair_crcs[offset // 2 + i].take(pairs[3 - i :: 4]) for i in range(4)
        )
        hashes[pending] ^= crc0 ^ crc1 ^ crc2 ^ crc3
        pending = np.flatnonzero(sizes > offset + 8)
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = [zlib.crc32(text[start:end]) for start, end in long_spans]
    return hashes


def iter_tokenized_texts(
    texts: pa.Array,
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each text's UTF-8 bytes, word start offsets and word hashes. Null is treated as empty.

    Words are split on ASCII whitespace. Each hash is the CRC-32 of the word with A-Z lowercased.
    """
    for chunk in iter_text_slices(texts, CHUNK_BYTES):
        encoded = list(iter_utf8_bytes(texts[chunk]))
        joined = b" ".join(encoded).lower()
        codes = np.frombuffer(joined, np.uint8)
        in_word = np.zeros(len(joined) + 2, bool)
        in_word[1:-1] = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        starts, ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T.copy()
        )
        hashes = _crc32_spans(joined, starts, ends)
        offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        bounds = pairwise(starts.searchsorted(offsets).tolist())
        for text, offset, (lo, hi) in zip(encoded, offsets[:-1], bounds, strict=True):
            yield text, starts[lo:hi] - offset, hashes[lo:hi]


def hash_texts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_bytes`` and hashed ``words`` for each row with a non-null id and text."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
        ):
            rows = (
                (len(text), hashes.tobytes())
                for text, _, hashes in iter_tokenized_texts(batch["text"])
            )
            columns = [batch["doc_id"], *map(pa.array, zip(*rows, strict=True))]
            yield pa.record_batch(columns, ["doc_id", "text_bytes", "words"])

    return texts.dropna().mapInArrow(
        hash_batches, "doc_id long, text_bytes long, words binary"
    )


def iter_word_hashes(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's array of hashes from the binary ``words`` column."""
    return (np.frombuffer(value.as_py(), "<u4") for value in words)


def pack_positions(ids: np.ndarray, positions: np.ndarray) -> bytes:
    """Pack 32-bit positions and run-length encoded ids with zstd, delta-encoding them first for better compression."""
    run_starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    deltas = b"".join(
        np.diff(col, prepend=col.dtype.type(0))
        for col in (positions, ids[run_starts], run_starts)
    )
    byte_planes = np.frombuffer(deltas, np.uint8).reshape(-1, 4).T
    return len(run_starts).to_bytes(4) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpacked_places(packed: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ``count`` ids and positions encoded by :func:`pack_positions`."""
    byte_planes = pa.decompress(
        packed[4:], count * 4 + int.from_bytes(packed[:4]) * 16, "zstd"
    )
    deltas = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1
    ).ravel()
    ids, (id_deltas, run_start_deltas) = np.zeros(count, np.int64), deltas[
        count * 4 :
    ].view(np.int64).reshape(2, -1)
    ids[run_start_deltas.cumsum()] = id_deltas
    return ids.cumsum(), deltas[: count * 4].view(np.int32).cumsum(dtype=np.int32)

"""Executor-side helpers for converting between Arrow batches and NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

# Per-row overhead added to each text's size, which caps the number of short texts in a slice.
ROW_BYTES = 32


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, so that working memory does not grow with batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return runs(np.cumsum(lengths + ROW_BYTES, dtype=np.int64) // target_bytes)


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, treating null as empty."""
    return (text.as_py() or "" for text in texts)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix

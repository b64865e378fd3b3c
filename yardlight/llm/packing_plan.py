"""Plan which chunk lengths share a sequence, using only the length histogram.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). Time and memory depend on the window size, not on the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-9


class SequenceLayout(NamedTuple):
    """The ``lengths`` of the chunks in a sequence, and the number of sequences that use this layout."""

    lengths: tuple[int, ...]
    repeats: int


def enumerate_packing_patterns(window: int) -> np.ndarray:
    """Return every way to fill a window exactly with up to three chunks, as rows of ascending lengths (0 = no chunk)."""
    shortest, middle = np.ogrid[: window // 3 + 1, : window // 2 + 1]
    shortest, middle = np.nonzero(
        (shortest <= middle) & (shortest + 2 * middle <= window)
    )
    return np.column_stack([shortest, middle, window - shortest - middle])


def solve_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``patterns`` that best fit the length histogram.

    The Lawson-Hanson active-set method selects no more patterns than there are lengths, which keeps the rounding
    error small. The inverse Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    size = len(histogram)
    scale = max(histogram.max(), 1)
    pattern_columns = np.ascontiguousarray(patterns.T)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    gram_inverse = np.zeros((size, size))
    for _ in range(10 * size):
        residual = histogram / scale - np.bincount(
            patterns[active].ravel(), repeats.repeat(len(pattern_columns)), size
        )
        residual[0] = 0
        gradient = sum(residual.take(lengths) for lengths in pattern_columns)
        entering = gradient.argmax()
        num_active = len(active)
        column = np.bincount(patterns[entering], patterns[entering] > 0, size)
        overlap = column[patterns[active]].sum(axis=1)
        overlapping = np.flatnonzero(overlap)
        direction = np.append(
            -overlap[overlapping] @ gram_inverse[overlapping, :num_active], 1
        )
        schur_complement = column @ column + overlap @ direction[:num_active]
        if gradient[entering] <= TOLERANCE or schur_complement <= TOLERANCE:
            break
        gram_inverse[num_active], gram_inverse[:, num_active] = 0, 0
        _add_outer_product(gram_inverse, direction, 1 / schur_complement)
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        optimum = repeats + direction * gradient[entering] / schur_complement
        while (negative := np.flatnonzero(optimum < 0)).size:
            # Step towards the optimum until a pattern's count reaches zero, then replace it with the last active pattern.
            steps = repeats[negative] / (repeats[negative] - optimum[negative])
            leaving = negative[steps.argmin()]
            last = len(active) - 1
            repeats = np.maximum(repeats + steps.min() * (optimum - repeats), 0)
            pivot = gram_inverse[leaving, : last + 1].copy()
            optimum -= pivot * optimum[leaving] / pivot[leaving]
            _add_outer_product(gram_inverse, pivot, -1 / pivot[leaving])
            for values in (gram_inverse, gram_inverse.T, active, repeats, optimum):
                values[leaving] = values[last]
            active = active[:last]
            repeats = repeats[:last]
            optimum = optimum[:last]
        repeats = optimum
    return np.bincount(active, repeats * scale, len(patterns))


def _add_outer_product(matrix: np.ndarray, vector: np.ndarray, factor: float) -> None:
    rows = np.flatnonzero(np.abs(vector) > 1e-14)
    rows = rows if 3 * len(rows) < len(vector) else slice(len(vector))
    matrix[rows, : len(vector)] += np.outer(factor * vector[rows], vector)


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[SequenceLayout]:
    """Pack chunks longest first, each into the fullest sequence it fits. Identical sequences are filled in bulk."""
    window = len(histogram) - 1
    layouts_by_capacity = defaultdict(
        list, {window: [SequenceLayout((), int(histogram.sum()))]}
    )
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity = next(
                capacity
                for capacity in range(length, window + 1)
                if layouts_by_capacity.get(capacity)
            )
            lengths, repeats = layouts_by_capacity[capacity].pop()
            per_sequence = min(capacity // length, remaining)
            num_filled = min(repeats, remaining // per_sequence)
            layouts_by_capacity[capacity - per_sequence * length].append(
                SequenceLayout(lengths + (length,) * per_sequence, num_filled)
            )
            if num_filled < repeats:
                layouts_by_capacity[capacity].append(
                    SequenceLayout(lengths, repeats - num_filled)
                )
            remaining -= num_filled * per_sequence
    return [
        layout
        for layouts in layouts_by_capacity.values()
        for layout in layouts
        if layout.lengths
    ]


def plan_layouts(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts that hold exactly ``histogram[n]`` chunks of each length n; the last index is the window size.

    The least-squares repeat counts are rounded and capped by the available chunks. The remainder is packed greedily.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    layouts, remaining[window] = [SequenceLayout((window,), int(remaining[window]))], 0
    patterns = enumerate_packing_patterns(window)
    patterns = patterns[((remaining[patterns] > 0) | (patterns == 0)).all(axis=1)]
    pattern_counts = (
        solve_pattern_counts(patterns, remaining) if len(patterns) else np.zeros(0)
    )
    for index in sorted(
        np.flatnonzero(pattern_counts >= 0.5), key=lambda index: -pattern_counts[index]
    ):
        length_counts = Counter(
            length for length in patterns[index].tolist()[::-1] if length
        )
        repeats = int(
            min(
                round(pattern_counts[index]),
                *(
                    remaining[length] // count
                    for length, count in length_counts.items()
                ),
            )
        )
        layouts.append(SequenceLayout(tuple(length_counts.elements()), repeats))
        for length, count in length_counts.items():
            remaining[length] -= count * repeats
    return [layout for layout in layouts if layout.repeats] + pack_best_fit_decreasing(
        remaining
    )


def iter_layout_slots(layouts: list[SequenceLayout]) -> Iterator[dict[str, int]]:
    """Yield one slot per layout and chunk length, with its rank range and the sequence and offset of its first chunk."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "last_rank": next_rank[length] + per_sequence * repeats - 1,
                "per_sequence": per_sequence,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats

"""Seed-chain-extend alignment of document pairs. Words are 32-bit hashes and positions are word offsets."""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np

# An arbitrary odd multiplier for hashing k-mers.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Stop extending an alignment after this many edits without a score improvement.
PATIENCE = 4

# Once this many consecutive words match, compare in blocks of this size.
LEAP = 16

Anchor = tuple[int, int]


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for duplicate passage detection.

    A passage has at least ``min_words`` words and at most ``1 - min_identity`` edits per word. Seeds are minimizers:
    the smallest hash in each ``window`` of k-mers, where k is ``seed_words``. Texts that share
    ``seed_words + window - 1`` consecutive words therefore share a seed. In a chain, each seed scores its length, and
    each word from one seed to the next, in either text, costs ``gap_cost``. An alignment allows up to
    ``max_gap_edits`` between seeds and can extend at least ``margin`` words beyond the chain.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 17
    gap_cost: float = 0.05
    max_gap_edits: int = 32
    margin: int = 48

    @property
    def min_span(self) -> int:
        """Minimum distance between the first and last seed positions in an exact match of ``min_words`` words."""
        return max(self.min_words - self.seed_words - 2 * (self.window - 1), 0)

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``num_words`` words."""
        return int(num_words * (1 - self.min_identity) + 1e-9)

    @cached_property
    def sure_words(self) -> int:
        """Length of the exact-match run guaranteed in every passage, however its edits are distributed."""
        lengths = range(self.min_words, self.reach + 1)
        return max(
            min(length // (self.allowed_edits(length) + 1) for length in lengths), 1
        )

    @cached_property
    def sure_followers(self) -> int:
        """Number of matching words (up to three) guaranteed to follow some ``sure_words`` run with at most one edit."""

        def max_matches(followers: int, edits: int) -> int:
            # Upper bound on matching words if no run has this many followers. Each run is then too short, either
            # alone or combined with the next run; only the last run has no successor.
            max_single = self.sure_words - 1
            max_pair = self.sure_words + followers - 1
            return max_pair + max(
                edits * max_single, edits // 2 * max_pair + edits % 2 * max_single
            )

        # For a given edit count, the shortest passage is the worst case: it has the fewest matching words.
        shortest = {
            self.allowed_edits(length): length
            for length in range(self.reach, self.min_words - 1, -1)
        }
        counts = (
            n
            for n in (3, 2, 1)
            if all(
                max_matches(n, edits) < size - edits for edits, size in shortest.items()
            )
        )
        return next(counts, 0)

    @property
    def reach(self) -> int:
        """Number of words by which a single exact-match run is extended in each direction."""
        return 2 * self.min_words

    @property
    def drift(self) -> int:
        """Maximum diagonal offset, in words, between the two texts when extending a run by ``reach``."""
        return self.allowed_edits(self.min_words)


class Passage(NamedTuple):
    """A word range in a text, aligned to a range in its source with ``edits`` edits. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def compute_coverage_mask(words: np.ndarray, spans: Sequence[dict]) -> np.ndarray:
    """Return a mask of the words covered by any span (``start`` to ``end``) whose ``checksum`` matches its words."""
    covered = np.zeros(len(words), bool)
    for span in spans:
        if zlib.crc32(words[span["start"] : span["end"]]) == span["checksum"]:
            covered[span["start"] : span["end"]] = True
    return covered


def _sliding_window_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's first minimum. Each pass merges window pairs, up to doubling the width."""
    offsets = np.zeros(len(values), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        is_right_smaller = values[step:] < values[:-step]
        offsets = (
            offsets[:-step] * ~is_right_smaller
            + (offsets[step:] + step) * is_right_smaller
        )
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return offsets + np.arange(len(offsets))


def extract_seeds(
    texts: Sequence[np.ndarray], config: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return each seed's text index, hash, position and whether it is the first with that hash in its text.

    A repeated k-mer is also hashed with its occurrence number, so that two copies of a repetitive text
    match along one diagonal.
    """
    lengths = np.array([*map(len, texts)])
    window_words = config.seed_words + config.window - 1
    ends = lengths.cumsum()
    words = np.concatenate([*texts, np.zeros(window_words - 1, np.uint64)])
    kmers = np.zeros(ends[-1] + config.window - 1, np.uint64)
    for offset in reversed(range(config.seed_words)):
        kmers += words[offset : offset + len(kmers)]
        kmers *= HASH_MULTIPLIER
    kmers = (kmers ^ kmers >> np.uint64(32)) * HASH_MULTIPLIER
    is_seed = np.zeros(len(kmers), bool)
    in_bounds = np.arange(ends[-1]) <= (ends - window_words).repeat(lengths)
    is_seed[_sliding_window_argmin(kmers, config.window)[in_bounds]] = True
    pos = np.flatnonzero(is_seed)
    pos = pos[kmers[pos].argsort(kind="stable")]
    hashes = kmers[pos]
    text_ids = ends.searchsorted(pos, "right")
    ranks = np.arange(len(pos))
    is_repeat = np.zeros(len(pos), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    occurrence = ranks - np.maximum.accumulate(ranks * ~is_repeat)
    indices = np.append(ranks, ranks[is_repeat])
    hashes = np.concatenate([hashes + occurrence.astype(np.uint64), hashes[is_repeat]])
    return (
        text_ids[indices],
        hashes,
        (pos - (ends - lengths)[text_ids])[indices],
        np.arange(len(indices)) < len(pos),
    )


def chain_anchors(
    anchors: Sequence[Anchor], config: PassageConfig
) -> Iterator[list[Anchor]]:
    """Group ``(position, source position)`` anchors into collinear chains, highest score first.

    The gap cost separates into a start term and an end term, so an anchor's best predecessor is a prefix
    maximum over source positions, which a Fenwick tree finds in logarithmic time.
    """
    anchors = sorted(set(anchors), key=lambda anchor: (anchor[0], -anchor[1]))
    columns = {
        pos: column
        for column, pos in enumerate(
            sorted({source_pos for _, source_pos in anchors}), 1
        )
    }
    sentinel = (0.0, -1)
    tree = [sentinel] * (len(columns) + 1)
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(anchors):
        best, column = sentinel, columns[source_pos] - 1
        while column:
            if tree[column] > best:
                best = tree[column]
            column &= column - 1
        gap_term = config.gap_cost * (pos + source_pos)
        scores.append(config.seed_words + max(best[0] - gap_term, 0))
        predecessors.append(best[1] if best[0] > gap_term else -1)
        entry, column = (scores[index] + gap_term, index), columns[source_pos]
        while column < len(tree):
            if entry > tree[column]:
                tree[column] = entry
            column += column & -column

    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain and chain[0][0] - chain[-1][0] >= config.min_span:
            yield chain[::-1]


def chain_anchors_by_pair(
    matches: np.ndarray, config: PassageConfig
) -> Iterator[tuple]:
    """Apply :func:`chain_anchors` per document pair, yielding both ids, a chain id and both position arrays.

    The rows of ``matches`` are the document ids, source document ids, positions and source positions.
    """
    matches = matches.take(np.lexsort(matches[2::-1]), axis=1)
    deltas = np.diff(matches, prepend=0)
    is_first = deltas[:2].any(axis=0)
    is_first[0] = True
    starts = np.flatnonzero(is_first)
    ends = np.append(starts[1:], len(is_first))
    # Fast path, e.g. for exact copies: if every anchor advances in both texts and adds to the score, they form one chain.
    extends = (deltas[2:] > 0).all(axis=0) & (
        config.gap_cost * deltas[2:].sum(axis=0) < config.seed_words
    )
    pairs = np.column_stack(
        [
            *matches[:2, starts],
            starts,
            ends,
            np.logical_and.reduceat(extends | is_first, starts),
        ]
    )
    has_min_span = matches[2, ends - 1] - matches[2, starts] >= config.min_span
    for doc_id, source_doc_id, start, end, is_chain in pairs[has_min_span].tolist():
        anchors = matches[2:, start:end].T
        for chain_id, chain in enumerate(
            [anchors]
            if is_chain
            else chain_anchors([*map(tuple, anchors.tolist())], config)
        ):
            yield doc_id, source_doc_id, chain_id, *np.array(
                chain, np.int32, order="F"
            ).T


def _common_prefix_length(
    text: list[int], source: list[int], pos: int, source_pos: int
) -> int:
    """Count the consecutive matching words starting at ``pos`` and ``source_pos``."""
    length = 0
    max_length = min(len(text) - pos, len(source) - source_pos)
    while length < max_length and text[pos + length] == source[source_pos + length]:
        length += 1
        if length == LEAP:
            i, j = pos + length, source_pos + length
            while (
                length + LEAP <= max_length
                and text[i : i + LEAP] == source[j : j + LEAP]
            ):
                length, i, j = length + LEAP, i + LEAP, j + LEAP
    return length


def _iter_wavefronts(text: list[int], source: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest text position reached on each diagonal with 0, 1, 2, ... edits (Ukkonen, 1985).

    A diagonal is the source position minus the text position.
    """
    wavefront = {0: _common_prefix_length(text, source, 0, 0)}
    while True:
        yield wavefront
        expanded = dict(wavefront)
        for diag, pos in wavefront.items():
            for new_diag, new_pos in (
                (diag, pos + 1),
                (diag + 1, pos),
                (diag - 1, pos + 1),
            ):
                if expanded.get(new_diag, -1) < new_pos <= len(
                    text
                ) and new_pos + new_diag <= len(source):
                    expanded[new_diag] = new_pos
        wavefront = {
            diag: pos + _common_prefix_length(text, source, pos, pos + diag)
            for diag, pos in expanded.items()
        }


def edit_distance(text: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``max_edits``."""
    final_diag = len(source) - len(text)
    wavefronts = islice(
        _iter_wavefronts(text, source),
        max_edits + 1 if abs(final_diag) <= max_edits else 0,
    )
    return next(
        (
            edits
            for edits, wavefront in enumerate(wavefronts)
            if wavefront.get(final_diag) == len(text)
        ),
        None,
    )


def _extend_alignment(
    text: list[int], source: list[int], config: PassageConfig
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best-scoring prefix alignment.

    Additional edits are accepted only if they improve the score.
    """
    best, best_score = (0, 0, 0), 0.0
    for edits, wavefront in enumerate(_iter_wavefronts(text, source)):
        diag, pos = max(
            wavefront.items(),
            key=lambda item: (item[1] + min(item[0], 0), -abs(item[0])),
        )
        score = (pos + min(diag, 0)) * (1 - config.min_identity) - edits
        if score > best_score or not edits:
            best, best_score = (pos, pos + diag, edits), score
        if (
            edits - best[2] >= PATIENCE
            or best[0] == len(text)
            or best[1] == len(source)
        ):
            break
    return best


def align_chain(
    text: list[int], source: list[int], chain: Sequence[Anchor], config: PassageConfig
) -> Iterator[Passage]:
    """Yield the passages along a chain by verifying its seeds, aligning the gaps and extending both ends.

    If a gap would drop a passage below ``min_identity``, the passage ends there and a new one starts after the gap.
    """

    def start_passage(pos: int, source_pos: int) -> Passage:
        length, source_length, edits = _extend_alignment(
            text[:pos][::-1], source[:source_pos][::-1], config
        )
        match_len = _common_prefix_length(text, source, pos, source_pos)
        return Passage(
            pos - length,
            pos + match_len,
            source_pos - source_length,
            source_pos + match_len,
            edits,
        )

    def bridge_gap(passage: Passage, pos: int, source_pos: int) -> Passage | None:
        overlap = max(passage.end - pos, passage.source_end - source_pos, 0)
        match_len = _common_prefix_length(text, source, pos, source_pos)
        edit_budget = (
            int((pos + match_len - passage.start) * (1 - config.min_identity) + 1e-9)
            - passage.edits
        )
        gaps = (
            text[passage.end : pos + overlap],
            source[passage.source_end : source_pos + overlap],
        )
        edits = (
            edit_distance(*gaps, min(edit_budget, config.max_gap_edits))
            if match_len > overlap
            else None
        )
        if edits is None:
            return None
        return passage._replace(
            end=pos + match_len,
            source_end=source_pos + match_len,
            edits=passage.edits + edits,
        )

    def finish_passage(passage: Passage) -> Passage:
        length, source_length, edits = _extend_alignment(
            text[passage.end :], source[passage.source_end :], config
        )
        end = passage.end + length
        source_end = passage.source_end + source_length
        return passage._replace(
            end=end, source_end=source_end, edits=passage.edits + edits
        )

    current, seed_len = None, config.seed_words
    for pos, source_pos in chain:
        is_new = (current.end if current else 0) < pos + seed_len <= len(text)
        if (
            not is_new
            or text[pos : pos + seed_len] != source[source_pos : source_pos + seed_len]
        ):
            continue
        if current and (extended := bridge_gap(current, pos, source_pos)):
            current = extended
            continue
        if (
            current
            and (passage := finish_passage(current)).end - passage.start
            >= config.min_words
        ):
            yield passage
        current = start_passage(pos, source_pos)
    if (
        current
        and (passage := finish_passage(current)).end - passage.start >= config.min_words
    ):
        yield passage

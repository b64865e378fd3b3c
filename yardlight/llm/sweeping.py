"""Dense seed-and-extend search within one block of excerpts. Words are 32-bit hashes; positions are word offsets.

Every k-mer is a seed, and k is small enough that edits cannot break every seed in a passage. Each seed is extended
against its candidate source positions until a passage covers its words or no candidates remain. A single shared seed
is sufficient. Seeds and candidates are pruned only if they cannot produce a passage.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress, starmap

import numpy as np

from yardlight.llm.arrays import runs
from yardlight.llm.chaining import HASH_MULTIPLIER, PassageConfig

# Working array sizes: matches enumerated per batch, matches compared per batch, and words per comparison.
LISTED, COMPARED, STRIDE = 2**18, 2**12, 16

BACK, AHEAD = -1, 1
PLAIN, SHORT = 0, 1

# Maximum n-gram length when counting unmatched n-grams, and the number of words per vectorised lane.
PHRASE_WORDS, LANE_WORDS = 3, 250

# Vocabulary prefilter: words per window whose matches with one source are checked together, and hash slots per text.
BUNDLE_WORDS, VOCABULARY_SLOTS = 32, 2**10

# Words per batch, chosen so that the working arrays fit in the CPU cache.
CACHED_WORDS = 2**14

# The cost of one edit in fixed-point gain calculations.
EDIT_COST = 10**6


def _extract_windows(
    values: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Return one row of ``width`` consecutive values for each start position."""
    return np.ndarray(
        (len(values) - width + 1, width),
        values.dtype,
        values,
        strides=values.strides * 2,
    )[starts]


def _iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


class TextBlock:
    """The words of several texts concatenated in id order, padded so that context lookups stay in bounds."""

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        words: np.ndarray,
        rules: PassageConfig,
    ):
        self.ids = ids
        self.offsets = offsets
        self.size = rules.sure_words
        self.padding = rules.reach + rules.drift + STRIDE
        self.words = np.pad(words, self.padding)
        self.low_bytes = {
            direction: self.words[::direction].astype(np.uint8)
            for direction in (BACK, AHEAD)
        }
        self.row = np.pad(
            np.arange(len(ids), dtype=np.int32).repeat(lengths),
            self.padding,
            constant_values=-1,
        )
        self.ends = self.padding + lengths.cumsum()
        self.starts = self.ends - lengths
        # For each word, the end position of the texts with a smaller id.
        self.earlier = np.pad(
            self.starts[ids.searchsorted(ids)].astype(np.uint32).repeat(lengths),
            self.padding,
        )
        self.kmers = np.zeros(len(self.words) - self.size + 1, np.uint32)
        for offset in range(self.size):
            self.kmers += self.words[offset : offset + len(self.kmers)]
            self.kmers *= HASH_MULTIPLIER.astype(np.uint32)
        rows = self.row[: len(self.kmers)]
        self.is_seed = np.pad(
            (rows >= 0) & (rows == self.row[self.size - 1 :]), (0, self.size - 1)
        )

    @cached_property
    def vocabularies(self) -> np.ndarray:
        """A boolean matrix of the hash slots occupied by each text's words, with a final row for the padding."""
        slots = np.zeros((len(self.ids) + 1) * VOCABULARY_SLOTS, bool)
        slots[self.row * VOCABULARY_SLOTS + (self.words & VOCABULARY_SLOTS - 1)] = True
        return slots.reshape(-1, VOCABULARY_SLOTS)

    def place(self, start: int, end: int) -> tuple[int, int, int]:
        """Map a span of the block to its document id and its start and end offsets in that document."""
        row = self.row[start]
        shift = self.offsets[row] - self.starts[row]
        return int(self.ids[row]), int(start + shift), int(end + shift)

    def room(self, pos: np.ndarray, direction: int) -> np.ndarray:
        """Return the number of words between each seed and the boundary of its text in the given direction."""
        return (
            pos - self.starts[self.row[pos]]
            if direction == BACK
            else self.ends[self.row[pos]] - pos - self.size
        )

    def beside(self, pos: np.ndarray, direction: int, count: int) -> np.ndarray:
        """Return one row per seed with the low bytes of the ``count`` adjacent words, nearest first."""
        return _extract_windows(
            self.low_bytes[direction],
            len(self.words) - pos if direction == BACK else pos + self.size,
            count,
        )

    def keyed(self, pos: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return seeds and their keys in key order. Keys pack the k-mer and tag (31 bits) and previous word (33)."""
        previous_words = np.where(
            self.room(pos, BACK) > 0, self.words[pos - 1].astype(np.uint64), 2**32
        )
        keys = (self.kmers[pos] ^ tags).astype(np.uint64) >> 1 << 33 | previous_words
        order = keys.argsort(kind="stable")
        return pos[order], keys[order]


def _approximate_isin(kmers: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Test which k-mers are in ``reference``, allowing false positives but no false negatives."""
    shift = max(32 - len(reference).bit_length() - 3, 0)
    present = np.zeros(2 ** (32 - shift), bool)
    present[(reference >> shift).astype(np.intp)] = True
    return np.concatenate(
        [
            present.take(kmers[batch] >> shift)
            for batch in _iter_slices(len(kmers) + 1, CACHED_WORDS)
        ]
    )


def _iter_ngram_hashes(block: TextBlock) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word for n = 1, 2, ..., updating the same array in place."""
    ngrams = np.zeros(len(block.words), np.uint32)
    for offset in range(PHRASE_WORDS):
        ngrams[offset:] += block.words[: len(ngrams) - offset]
        ngrams *= HASH_MULTIPLIER.astype(np.uint32)
        yield ngrams


def _seen_in_earlier_doc(block: TextBlock, ngrams: np.ndarray) -> np.ndarray:
    """Test which n-grams occur in a text with a smaller id, allowing false positives but no false negatives."""
    packed_keys = np.arange(len(ngrams), dtype="<u8")
    packed_keys.view("<u4")[1::2] = ngrams
    packed_keys.sort()
    first_pos = np.empty(len(ngrams), np.uint32)
    carry = packed_keys[0]
    for keys in (
        packed_keys[batch] for batch in _iter_slices(len(packed_keys), CACHED_WORDS)
    ):
        first_keys = keys * (keys ^ np.append(carry, keys[:-1]) >= 2**32)
        first_keys[0] = max(first_keys[0], carry)
        carry = np.maximum.accumulate(first_keys, out=first_keys)[-1]
        first_pos[keys.view("<i8") & 2**32 - 1] = first_keys.astype(np.uint32)
    return first_pos < block.earlier


def _candidate_word_mask(
    block: TextBlock,
    match_masks: Iterable[np.ndarray],
    min_words: int,
    edit_rate: float,
) -> np.ndarray:
    """Flag the words that may lie in a span of at least ``min_words`` with at most ``edit_rate`` edits per word.

    ``match_masks`` flags the :func:`_iter_ngram_hashes` that may match. The rest cost one edit each unless overlapping.
    """
    shortest_unmatched = np.full(len(block.words), LANE_WORDS + 1, np.uint8)
    for size, has_match in enumerate(match_masks, 1):
        np.minimum(
            shortest_unmatched,
            has_match * np.uint8(LANE_WORDS) + np.uint8(size),
            out=shortest_unmatched,
        )
    lanes = (
        np.pad(shortest_unmatched, (0, -len(shortest_unmatched) % LANE_WORDS))
        .reshape(-1, LANE_WORDS)
        .T.copy()
    )
    is_edit = np.empty(lanes.shape, bool)
    words_since_edit = np.zeros(lanes.shape[1], np.uint8)
    for step, sizes in enumerate(lanes):
        words_since_edit += 1
        is_edit[step] = sizes <= words_since_edit
        words_since_edit *= ~is_edit[step]
    is_edit = is_edit.T.ravel()
    is_candidate = np.zeros(len(shortest_unmatched), bool)
    last_offset = max(min_words - 1, 0)

    word_gain = math.ceil(edit_rate * EDIT_COST)
    for rows in runs(block.ends // CACHED_WORDS):
        starts = block.starts[rows]
        ends = block.ends[rows]
        start, end = starts[0], ends[-1]
        if end - start <= last_offset:
            continue
        # The boundary penalty exceeds any possible gain, so spans cannot cross from one text into the next.
        gains = is_edit[start : end + 1] * -EDIT_COST + word_gain
        boundary_penalties = 2 * (ends - starts) * max(word_gain, EDIT_COST)
        gains[starts - start] -= boundary_penalties
        gains[ends - start] -= boundary_penalties
        end_gains = gains[:-1].cumsum()
        # A span must start and end on a matched word. An n-gram that crosses its start is not counted as an edit.
        endpoint_penalties = (shortest_unmatched[start:end] == 1) * 2**61
        next_pos = slice(start + 1, end + 1)
        start_gains = np.minimum.accumulate(
            end_gains
            + endpoint_penalties
            - (is_edit[next_pos] & (shortest_unmatched[next_pos] > 2)) * EDIT_COST
        )
        end_gains = np.maximum.accumulate((end_gains - endpoint_penalties)[::-1])[::-1]
        is_candidate[start : end - last_offset] = end_gains[last_offset:] > start_gains[
            : len(start_gains) - last_offset
        ] - (word_gain + EDIT_COST // 100)
    for power in range(last_offset.bit_length()):
        step = min(2**power, last_offset + 1 - 2**power)
        is_candidate[step:] |= is_candidate[:-step]
    return is_candidate


def _filter_candidate_seeds(
    block: TextBlock, is_active: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active seeds that may lie in a passage, and the matching positions that may lie in its source."""
    edit_rate = 1 - rules.min_identity
    min_words = rules.min_words
    in_passage = _candidate_word_mask(
        block,
        (_seen_in_earlier_doc(block, ngrams) for ngrams in _iter_ngram_hashes(block)),
        min_words,
        edit_rate,
    )
    seeds = np.flatnonzero(block.is_seed & is_active & in_passage)
    query_pos, has_seeds = (
        np.flatnonzero(in_passage),
        np.bincount(block.row[seeds], minlength=len(block.ids)) > 0,
    )
    query_pos = query_pos[has_seeds.take(block.row[query_pos])]
    match_masks = (
        _approximate_isin(ngrams, ngrams[query_pos])
        for ngrams in _iter_ngram_hashes(block)
    )
    in_source = _candidate_word_mask(
        block,
        match_masks,
        min_words - rules.allowed_edits(min_words),
        edit_rate / rules.min_identity,
    )
    candidates = np.flatnonzero(block.is_seed & in_source)
    return (
        seeds,
        candidates[_approximate_isin(block.kmers[candidates], block.kmers[seeds])],
    )


def _neighbour_tags(
    block: TextBlock, start: int, end: int, direction: int, rules: PassageConfig
) -> set[int]:
    """Return a tag for each word that can be the first different word in an alignment leaving a repeated-word run."""
    word = int(block.words[start])
    row = block.row[start]
    context_size = rules.reach + rules.drift
    low = max(start - context_size, block.starts[row])
    high = min(end + context_size, block.ends[row])
    max_gap = rules.allowed_edits(rules.reach) + STRIDE
    context, scanned, limit = (
        (
            block.words[low:start][::-1] if direction == BACK else block.words[end:high]
        ).tolist(),
        0,
        max_gap + 1,
    )
    while word in (window := context[scanned:limit]):
        scanned, limit = (
            limit,
            scanned + len(window) - window[::-1].index(word) + max_gap + 1,
        )
    return {
        direction * neighbour % 2**32
        for neighbour in {
            neighbour for neighbour in context[:limit] if neighbour != word
        }
    }


def _run_dominates_passage(
    block: TextBlock, start: int, end: int, rules: PassageConfig
) -> bool:
    """Check whether a run's repeated word is frequent enough nearby to be the only unedited word in a passage."""
    positions = np.flatnonzero(
        block.words[start - rules.reach : end + rules.reach] == block.words[start]
    )
    gains = np.arange(len(positions)) - positions * rules.min_identity
    latest_starts = positions.searchsorted(positions - rules.min_words + 1, "right") - 1
    best_gains = (
        gains - np.minimum.accumulate(gains)[latest_starts] + 1 - rules.min_identity
    )
    return bool((best_gains[latest_starts >= 0] > -0.01).any())


def _iter_tagged_positions(
    block: TextBlock,
    seeds: np.ndarray,
    candidates: np.ndarray,
    at_home: np.ndarray,
    rules: PassageConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, tags)`` for the seeds, then the candidates, one entry per tag. Only equal tags are joined.

    Two runs of a repeated word match at every offset. Unless that word alone can form a passage, the texts must also
    share a neighbouring word, which becomes the tag. Runs as long as a gapped seed are compared in the block that owns
    them (``at_home``), so elsewhere they only join shorter runs. Other seeds, and all candidates, are tagged ``PLAIN``.
    """
    is_repeat = (
        (block.words[1:] == block.words[:-1])
        & (block.row[1:] == block.row[:-1])
        & (block.row[1:] >= 0)
    )
    bounds = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2) + [1, 2]
    bounds = bounds[
        candidates.searchsorted(bounds[:, 0])
        < candidates.searchsorted(bounds[:, 1] - block.size + 1)
    ]

    seed_ranges = seeds.searchsorted(bounds - [0, block.size - 1]).tolist()
    bounds, words = bounds.tolist(), block.words[bounds[:, 0]].tolist()
    remote_mask = [
        not at_home[start : end - block.size + 1 - rules.sure_followers].all()
        for start, end in bounds
    ]
    needs_tags_mask = [
        first < last
        and not is_remote
        and not _run_dominates_passage(block, start, end, rules)
        for (start, end), (first, last), is_remote in zip(
            bounds, seed_ranges, remote_mask, strict=True
        )
    ]
    words_to_tag = set(compress(words, needs_tags_mask))

    is_plain = np.ones(len(seeds), bool)
    seed_entries = []
    candidate_entries = [(candidates, PLAIN)]
    runs_by_key, requested_keys, seed_ranges = (
        defaultdict(dict),
        set(),
        starmap(slice, seed_ranges),
    )
    for (start, end), word, seed_range, is_remote, needs_tags in zip(
        bounds, words, seed_ranges, remote_mask, needs_tags_mask, strict=True
    ):
        run = np.arange(start, end - block.size + 1)
        is_plain[seed_range], matched_runs = not (is_remote or needs_tags), set()
        if is_remote:
            seed_entries.append((seeds[seed_range], SHORT))
        if len(run) <= rules.sure_followers:
            candidate_entries.append((run, SHORT))
        if word not in words_to_tag:
            continue
        for direction in (BACK, AHEAD):
            boundary_pos = run[::-direction][
                : rules.min_words + rules.reach + rules.drift
            ][::-direction]
            for tag in _neighbour_tags(block, start, end, direction, rules):
                if needs_tags and not matched_runs.issuperset(runs_by_key[word, tag]):
                    matched_runs.update(runs_by_key[word, tag])
                    requested_keys.add((word, tag))
                    seed_entries.append((seeds[seed_range], tag))
                runs_by_key[word, tag][start] = boundary_pos
    candidate_entries += [
        (boundary_pos, tag)
        for word, tag in requested_keys
        for boundary_pos in runs_by_key[word, tag].values()
    ]
    for entries in ([(seeds[is_plain], 0), *seed_entries], candidate_entries):
        pos, tags = zip(*entries, strict=True)
        yield np.concatenate(pos), np.array(tags, np.uint32).repeat([*map(len, pos)])


def _passes_vocabulary_filter(
    block: TextBlock, pos: np.ndarray, source_pos: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Prefilter many offsets at once using a lower bound on edits: each word absent from the source costs one."""
    pairs = pos // BUNDLE_WORDS * len(block.ids) + block.row[source_pos]
    group_starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
    (pairs, pair_idx), group_sizes = np.unique(
        pairs[group_starts], return_inverse=True
    ), np.diff(group_starts, append=len(pos))
    passes = np.ones(len(pairs), bool)
    frequent_pairs = np.flatnonzero(np.bincount(pair_idx, group_sizes) > 2)
    edit_rate = np.float32(1 - rules.min_identity)
    min_words = max(rules.min_words, 1)
    margin = min_words + rules.reach
    width = BUNDLE_WORDS + min_words - 1
    for batch in (
        frequent_pairs[batch]
        for batch in _iter_slices(len(frequent_pairs), COMPARED // STRIDE)
    ):
        windows, rows = np.divmod(pairs[batch], len(block.ids))
        windows, window_idx = np.unique(windows * BUNDLE_WORDS, return_inverse=True)
        words = block.words.take(
            windows[:, None] + np.arange(-margin, BUNDLE_WORDS + margin), mode="clip"
        )
        slots = (words & VOCABULARY_SLOTS - 1).astype(np.intp)[window_idx]
        slots += rows[:, None] * VOCABULARY_SLOTS
        in_vocabulary = block.vocabularies.take(slots)
        # Deduplicate the masks: most sources contain the same few words of a window, so they share the same bound.
        packed = np.packbits(in_vocabulary, axis=1)
        _, unique_idx, inverse_idx = np.unique(
            packed.view(f"V{packed.shape[1]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        missing = ~in_vocabulary[unique_idx]
        gains = (edit_rate - missing).cumsum(axis=1)
        endpoint_penalties = missing * np.float32(words.shape[1])
        start_gains = np.minimum.accumulate(
            (gains + endpoint_penalties)[:, : margin + BUNDLE_WORDS], axis=1
        )
        end_gains = np.maximum.accumulate(
            (gains - endpoint_penalties)[:, margin:][:, ::-1], axis=1
        )[:, ::-1]
        passes[batch] = (
            (end_gains[:, :width] - start_gains[:, -width:]).max(axis=1) + edit_rate
            > -0.01
        )[inverse_idx]
    return passes[pair_idx].repeat(group_sizes)


def _suffix_max_gains(gains: np.ndarray, last: int) -> np.ndarray:
    """Return the column-wise suffix maxima of ``gains`` for rows 0 through ``last``."""
    suffix_max = np.vstack([gains[:last], gains[last:].max(axis=0)])
    for row in reversed(range(len(suffix_max) - 1)):
        np.maximum(suffix_max[row], suffix_max[row + 1], out=suffix_max[row])
    return suffix_max


def _matches_within_drift(
    block: TextBlock,
    pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
    count: int,
    drift: int,
) -> np.ndarray:
    """Return one row per match, flagging the adjacent words that may occur in the source within ``drift`` positions."""
    query_bytes, source_bytes = (
        block.beside(side, direction, count + drift).ravel()
        for side in (pos, source_pos)
    )
    match_mask = np.zeros((len(pos), count + drift), bool)
    flat_mask = match_mask.ravel()
    for lag in range(drift, 0, -1):
        flat_mask[lag:] |= query_bytes[lag:] == source_bytes[:-lag]
        # Reset this column, which so far has only been compared with the previous row.
        match_mask[:, lag - 1] = False
    for lead in range(drift + 1):
        flat_mask[: len(query_bytes) - lead] |= (
            query_bytes[: len(query_bytes) - lead] == source_bytes[lead:]
        )
    return match_mask[:, :count]


def _count_flags_per_row(flags: np.ndarray) -> np.ndarray:
    """Count the flags set in each row."""
    return (
        flags.view(np.uint8)
        .sum(axis=1, dtype=np.min_scalar_type(flags.shape[1]))
        .astype(np.int32)
    )


def _gain_upper_bounds(match_mask: np.ndarray, rules: PassageConfig) -> np.ndarray:
    """Return one column per flank with the gain after 0, 1, 2, ... words, counting only unmatched words as edits."""
    edits = np.zeros(
        (match_mask.shape[1] + 1, len(match_mask)),
        np.min_scalar_type(match_mask.shape[1]),
    )
    edits[1:] = (~match_mask).view(np.uint8).T
    for power in range(match_mask.shape[1].bit_length()):
        edits[2**power :] = edits[2**power :] + edits[: -(2**power)]
    return (
        np.arange(len(edits), dtype=np.float32)[:, None]
        * np.float32(1 - rules.min_identity)
        - edits
    )


def _passes_alignment_filter(
    block: TextBlock, pos: np.ndarray, source_pos: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Prefilter matches using a lower bound on edits: each word with no source match within the drift costs one."""
    flank_sizes = {BACK: rules.min_words, AHEAD: rules.min_words * 3 // 2}
    flanks = [
        _matches_within_drift(block, pos, source_pos, direction, size, rules.drift)
        for direction, size in flank_sizes.items()
    ]
    left, right = map(_count_flags_per_row, flanks)
    passes = np.minimum(
        flank_sizes[BACK] - left, flank_sizes[AHEAD] - right
    ) <= rules.allowed_edits(rules.reach)
    undecided = np.flatnonzero(
        ~passes
        & (left + block.size + right > rules.min_words * rules.min_identity - 0.01)
    )
    min_extension = max(rules.min_words - block.size, 0)
    left, right = (
        _suffix_max_gains(
            _gain_upper_bounds(match_mask[undecided], rules), min_extension
        )
        for match_mask in flanks
    )
    passes[undecided] = (left + right[::-1]).max(axis=0) + block.size * (
        1 - rules.min_identity
    ) > -0.01
    return passes


def _count_matching_words(
    block: TextBlock, pos: np.ndarray, source_pos: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive equal words next to each match in the given direction."""
    max_lengths = np.minimum(
        block.room(pos, direction), block.room(source_pos, direction)
    )
    lengths, active = np.zeros(len(pos), np.int64), np.arange(len(pos))
    # Pack each comparison into an integer, nearest word lowest, so the lowest unset bit marks the first mismatch.
    shift, bit_order, dtype_prefix = (
        (-STRIDE, "big", ">u") if direction == BACK else (block.size, "little", "<u")
    )
    while len(active):
        query_words, source_words = (
            _extract_windows(block.words, side[active] + shift, STRIDE)
            for side in (pos, source_pos)
        )
        match_bits = (
            np.packbits(query_words == source_words, bitorder=bit_order)
            .view(f"{dtype_prefix}{STRIDE // 8}")
            .astype(np.int64)
        )
        prefix_lengths = np.frexp(~match_bits & match_bits + 1)[1] - 1
        lengths[active] += prefix_lengths
        active, shift = (
            active[
                (prefix_lengths == STRIDE) & (lengths[active] < max_lengths[active])
            ],
            shift + direction * STRIDE,
        )
    return np.minimum(lengths, max_lengths)


def _useful_words(
    block: TextBlock, edges: np.ndarray, run: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Return the maximum extension, in each direction, of a passage around an exact match of ``run`` words.

    ``edges`` holds the query and source positions of the match's first and last seeds. A passage must end on a word
    that occurs nearby in the source, before the unmatched words have exhausted its gain.
    """
    flanks, length_masks = [], np.tri(rules.reach + 1, rules.reach, -1, bool)
    for direction, (pos, source_pos) in zip((BACK, AHEAD), edges, strict=True):
        source_limits = block.room(source_pos, direction)
        limits = np.minimum(block.room(pos, direction), source_limits + rules.drift) * (
            source_limits > 0
        )
        flanks.append(
            _matches_within_drift(
                block, pos, source_pos, direction, rules.reach, rules.drift
            )
            & length_masks.take(limits, 0, mode="clip")
        )
    match_counts = sum(map(_count_flags_per_row, flanks))
    max_extensions = np.zeros((2, len(run)), np.int64)
    active = np.flatnonzero(
        (match_counts > 0)
        & (run + match_counts >= rules.min_words - rules.allowed_edits(rules.min_words))
    )
    flanks = [match_mask[active] for match_mask in flanks]
    gains = [_gain_upper_bounds(match_mask, rules) for match_mask in flanks]
    lengths = np.arange(1, rules.reach + 1, dtype=np.min_scalar_type(rules.reach))[
        :, None
    ]
    for side, match_mask in enumerate(flanks):
        slack = (
            gains[1 - side].max(axis=0) + run[active] * (1 - rules.min_identity) + 0.01
        ).astype(np.float32)
        max_extensions[side, active] = (
            ((gains[side][1:] > -slack) & match_mask.T.copy()) * lengths
        ).max(axis=0, initial=0)
    return max_extensions


def _extensions(
    block: TextBlock, edges: np.ndarray, useful: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, ...]:
    """For 0, 1, 2, ... words of each flank, return the banded edit distance ending on a match, and the source lead."""
    (pos, source_pos), directions, limits = (
        np.hstack(edges),
        np.repeat([BACK, AHEAD], useful.shape[1]),
        useful.ravel(),
    )
    source_limits = np.append(
        block.room(edges[0, 1], BACK), block.room(edges[1, 1], AHEAD)
    )
    pos, source_pos = (
        side + np.where(directions == BACK, -1, block.size)
        for side in (pos, source_pos)
    )
    band_width = 2 * rules.drift + 1
    unreachable = rules.reach + rules.drift + 1
    cost_dtype = np.min_scalar_type(unreachable + 2 * band_width)
    active = np.flatnonzero(limits)
    min_edits, lags = np.full(
        (2, rules.reach + 1, len(limits)), unreachable, cost_dtype
    )
    min_edits[0], lags[0] = 0, rules.drift

    # Cost is the edit count plus the lag behind the maximum lead, so skipping source words leaves it unchanged.
    lag = np.arange(band_width, dtype=cost_dtype)[::-1, None]
    costs = np.where(lag > rules.drift, unreachable + lag, rules.drift).repeat(
        len(active), axis=1
    )
    scan_offsets = [2**power for power in range((band_width - 1).bit_length())]
    for start in range(0, rules.reach, STRIDE):
        count = min(STRIDE, rules.reach - start)
        steps = np.arange(start - rules.drift, start + count + rules.drift)[:, None]
        offsets = steps * directions[active]
        out_of_bounds = steps >= source_limits[active]
        query_words = block.words[pos[active] + offsets[rules.drift :][:count]]
        source_words = block.words[source_pos[active] + offsets]
        cost_table = np.empty((count + 1, *costs.shape), cost_dtype)
        mismatches = np.empty((count, *costs.shape), bool)
        cost_table[0] = costs
        for step, mismatch in enumerate(mismatches):
            np.not_equal(
                query_words[step], source_words[step : step + band_width], out=mismatch
            )
            mismatch |= out_of_bounds[step : step + band_width]
            costs = np.add(
                cost_table[step], mismatch.view(np.uint8), out=cost_table[step + 1]
            )
            np.minimum(costs[:-1], cost_table[step, 1:] + 2, out=costs[:-1])
            for shift in scan_offsets:
                costs[shift:] = np.minimum(costs[shift:], costs[:-shift])
        end_costs = cost_table[:-1]
        rows = slice(start + 1, start + count + 1)
        end_costs -= lag
        end_costs |= np.negative(mismatches.view(np.uint8), dtype=cost_dtype)
        min_edits[rows, active] = min_costs = end_costs.min(axis=1)
        lags[rows, active] = (
            (end_costs == min_costs[:, None]).view(np.uint8) * lag
        ).max(axis=1)
        can_extend = ((costs - lag).min(axis=0) <= rules.allowed_edits(rules.reach)) & (
            start + count < limits[active]
        )
        costs = costs.compress(can_extend, axis=1)
        active = active[can_extend]
        if not len(active):
            break
    edits = min_edits.astype(np.min_scalar_type(-7 * rules.reach))
    edits[
        (min_edits >= unreachable) | (np.arange(rules.reach + 1)[:, None] > limits)
    ] = (3 * rules.reach)
    return edits, rules.drift - lags.astype(edits.dtype)


def _find_best_flanks(
    block: TextBlock,
    edges: np.ndarray,
    run: np.ndarray,
    useful: np.ndarray,
    rules: PassageConfig,
) -> tuple[np.ndarray, ...]:
    """Return each exact match's highest-gain left and right extensions, the source lead at both ends, and the edits."""
    extensions = _extensions(block, edges, useful, rules)
    (left_edits, right_edits), (left_leads, right_leads) = (
        np.hsplit(values, 2) for values in extensions
    )
    lengths = np.arange(rules.reach + 1)[:, None]
    match_idx = np.arange(len(run))
    # Break ties in gain in favour of the longer alignment.
    length_gains = lengths * (1 - rules.min_identity + 1e-12)
    rows = slice(useful[0].max() + 1)
    left_gains = length_gains[rows] - left_edits[rows]
    right_gains = length_gains - right_edits
    min_right = np.maximum(rules.min_words - run - lengths[rows], 0)
    left = (
        left_gains
        + _suffix_max_gains(right_gains, min_right[0].max()).take(
            min_right * len(run) + match_idx
        )
    ).argmax(axis=0)
    right = np.where(
        lengths >= min_right[left, match_idx], right_gains, -np.inf
    ).argmax(axis=0)
    edits = left_edits[left, match_idx] + right_edits[right, match_idx]
    return (
        left,
        right,
        left_leads[left, match_idx],
        right_leads[right, match_idx],
        edits,
    )


def _extend_seeds(
    block: TextBlock, pos: np.ndarray, source_pos: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Return each seed's best passage, if any, by descending gain. Rows hold the seed, then the ``Passage`` fields."""
    left_exact, right_exact = (
        _count_matching_words(block, pos, source_pos, direction)
        for direction in (BACK, AHEAD)
    )
    edges = np.array(
        [[pos + offset, source_pos + offset] for offset in (-left_exact, right_exact)]
    )
    run = left_exact + block.size + right_exact
    max_extensions = _useful_words(block, edges, run, rules)
    flanks = np.zeros((5, len(pos)), np.int64)
    active = np.flatnonzero(
        max_extensions.any(axis=0)
        & (run + max_extensions.sum(axis=0) >= rules.min_words)
    )
    if len(active):
        flanks[:, active] = _find_best_flanks(
            block, edges[..., active], run[active], max_extensions[:, active], rules
        )

    left, right, left_lead, right_lead, edits = flanks
    start = pos - left_exact - left
    end = pos + block.size + right_exact + right
    shift = source_pos - pos
    source_start = start + shift - left_lead
    source_end = end + shift + right_lead
    gain = np.where(
        end - start >= rules.min_words,
        (end - start) * (1 - rules.min_identity) + 1e-9 - edits,
        -1,
    )
    order = np.flatnonzero(gain >= 0)
    order = order[np.lexsort((source_pos[order], -gain[order]))]
    order = order[np.sort(np.unique(pos[order], return_index=True)[1])]
    return np.column_stack([pos, start, end, source_start, source_end, edits])[order]


def sweep(
    block: TextBlock, covered: np.ndarray, at_home: np.ndarray, rules: PassageConfig
) -> Iterator[tuple[int, ...]]:
    """Yield the passages that match a document with a smaller id and contain a seed not yet fully ``covered``.

    Each tuple holds the document id, start and end, the same fields for the source, the edit count and a checksum of
    the words. ``at_home`` must flag at least the start positions of the gapped seeds that this block owns.
    """
    covered, at_home = np.pad(covered, block.padding), np.pad(at_home, block.padding)
    is_active = np.zeros(len(covered), bool)
    for step in range(block.size):
        is_active[: len(covered) - step] |= ~covered[step:]
    seeds, candidates = _filter_candidate_seeds(block, is_active, rules)
    is_active[:] = False
    is_active[seeds] = True

    def iter_passages(
        pos: np.ndarray, source_pos: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        matches = np.stack([pos, source_pos]).compress(
            is_active[pos] & (source_pos < block.earlier[pos]), axis=1
        )
        matches = matches.compress(
            _passes_vocabulary_filter(block, *matches, rules), axis=1
        )
        batches = np.array_split(matches, matches.shape[1] // COMPARED + 1, axis=1)
        matches = np.hstack(
            [
                batch.compress(_passes_alignment_filter(block, *batch, rules), axis=1)
                for batch in batches
            ]
        )
        for batch in (
            matches[:, batch] for batch in _iter_slices(matches.shape[1], COMPARED)
        ):
            passages = _extend_seeds(
                block, *batch.compress(is_active[batch[0]], axis=1), rules
            )
            for seed, start, end, source_start, source_end, edits in passages.tolist():
                if not is_active[seed]:
                    continue
                covered[start:end] = True
                seed_coverage = _extract_windows(
                    covered, slice(start - block.size + 1, end), block.size
                )
                is_active[start - block.size + 1 : end] &= ~seed_coverage.all(axis=1)
                spans = *block.place(start, end), *block.place(source_start, source_end)
                yield *spans, edits, zlib.crc32(block.words[start:end])

    (seeds, seed_keys), (candidates, candidate_keys) = starmap(
        block.keyed, _iter_tagged_positions(block, seeds, candidates, at_home, rules)
    )
    low = candidate_keys.searchsorted(seed_keys >> 33 << 33)
    high = candidate_keys.searchsorted(seed_keys | (2**33 - 1), "right")
    exact_low = candidate_keys.searchsorted(seed_keys)
    exact_high = candidate_keys.searchsorted(seed_keys, "right")

    # Each column holds a seed and a range of candidates. Candidates that also share the previous word are already
    # compared with the previous seed, so they are deferred until that seed becomes inactive.
    queue = np.hstack([[seeds, low, exact_low], [seeds, exact_high, high]])
    deferred = np.stack([seeds, exact_low, exact_high])[:, exact_low < exact_high]
    step = STRIDE
    while True:
        is_ready = ~is_active[deferred[0] - 1] | (block.room(deferred[0], BACK) == 0)
        queue = np.hstack([queue, deferred.compress(is_ready, axis=1)])
        deferred = deferred.compress(~is_ready, axis=1)
        queue = queue.compress((queue[1] < queue[2]) & is_active[queue[0]], axis=1)
        if not queue.size:
            return
        counts = np.minimum(queue[2] - queue[1], step)
        for batch in runs(counts.cumsum() // LISTED):
            batch_counts = counts[batch]
            candidate_idx = np.arange(batch_counts.sum()) + (
                queue[1, batch] + batch_counts - batch_counts.cumsum()
            ).repeat(batch_counts)
            yield from iter_passages(
                queue[0, batch].repeat(batch_counts), candidates[candidate_idx]
            )
        queue[1] += counts
        step = min(step * 2, LISTED)

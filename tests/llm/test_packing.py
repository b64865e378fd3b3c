"""Tests that sequence packing preserves every token, matches the reference tokenizer's ids and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    collect_dicts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_settings
from yardlight.errors import ConfigError
from yardlight.llm.packing import (
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from yardlight.llm.packing_plan import (
    pack_best_fit_decreasing,
    enumerate_packing_patterns,
    solve_pattern_counts,
    plan_layouts,
)
from yardlight.llm.queries import packed_pieces
from yardlight.llm.tokens import UNSAFE_CHARACTER_PATTERN, build_encoder, read_tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_reference_tokenizer(ids_of):
    encode = build_encoder(read_tokenizer())
    safe_chars = [
        chr(codepoint)
        for codepoint in range(0x3000)
        if not UNSAFE_CHARACTER_PATTERN.match(chr(codepoint))
    ]
    texts = [f"the{x}s 12{x}3 {x}{x} '{x}'s  {x}\n..{x}.. {x}" for x in safe_chars]
    texts += [
        "",
        "遅延 🚚",
        "a<|endoftext|>b",
        "x" * 50_000,
        " " * 50_000 + "x",
        "ab" * 900,
        "It's THEY'LL\r\n\r\n ",
    ]
    assert [text for text in texts if encode(text) != ids_of(text)] == []


def test_encoder_falls_back_for_other_tokenizer_types():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Trailers", add_special_tokens=False)
        .ids
    )
    assert build_encoder(tokenizer_json)("Two  Trailers") == expected


def test_enumerates_all_patterns_of_up_to_three_chunks():
    assert enumerate_packing_patterns(6).tolist() == [
        [0, 0, 6],
        [0, 1, 5],
        [0, 2, 4],
        [0, 3, 3],
        [1, 1, 4],
        [1, 2, 3],
        [2, 2, 2],
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=40))
def test_pattern_counts_are_optimal_and_plan_covers_all_chunks(counts):
    histogram = np.array([0, *counts])
    patterns = enumerate_packing_patterns(len(counts))
    pattern_counts = solve_pattern_counts(patterns, histogram)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=len(histogram))[1:] for pattern in patterns]
    )
    gradient = (
        packing_matrix
        @ (histogram[1:] - pattern_counts @ packing_matrix)
        / max(*counts, 1)
    )
    assert (
        pattern_counts.min() >= 0
        and gradient.max() < 1e-7
        and np.all(np.abs(gradient[pattern_counts > 0]) < 1e-7)
    )

    packed = Counter()
    for lengths, n_sequences in plan_layouts(histogram):
        assert n_sequences > 0 and 0 < sum(lengths) <= len(counts)
        packed.update(
            {
                length: n_chunks * n_sequences
                for length, n_chunks in Counter(lengths).items()
            }
        )
    assert [packed[length] for length in range(1, len(histogram))] == counts


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.bincount([44, 33, 23] * 1000 + [40, 30, 30] * 1000, minlength=101)
    assert (
        sum(count for _, count in plan_layouts(histogram))
        == 2000
        < sum(count for _, count in pack_best_fit_decreasing(histogram))
    )


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 20_000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, "é 遅延"),
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(6, 60)]
    chunks = Counter()
    for sequence in collect_dicts(
        pack_documents(
            add_conflicting_columns(make_documents_df(spark, rows)), window=64, pad_id=7
        )
    ):
        ids, n_tokens = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["tokens"],
        )
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )
        for chunk in sequence["pieces"]:
            chunks[
                chunk["doc_id"],
                chunk["start"],
                *ids[chunk["offset"] :][: chunk["length"]],
            ] += 1
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert chunks == Counter(
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_manifest_is_contiguous_and_densely_packed(spark, sample_tables, ids_of):
    sf_dir = sample_tables / "sf0.01"
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in texts}
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for chunk in collect_dicts(packed_pieces(spark, str(sf_dir)).orderBy("offset")):
        token_ids = ids_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
        assert (chunk["offset"], chunk["doc_tokens"]) == (
            sequence_lengths[chunk["sequence_id"]],
            len(token_ids),
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        doc_lengths[chunk["doc_id"]] += chunk["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)


def test_assignment_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    chunks_df = add_conflicting_columns(
        chunk_documents(
            make_documents_df(spark, [(doc_id, "the same") for doc_id in range(300)]),
            window=16,
        )
    )
    assignments = collect_sorted_rows(
        assign_chunks_to_sequences(chunks_df, 16),
        "doc_id",
        "sequence_id",
        "offset",
        "rank",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                assign_chunks_to_sequences(chunks_df.repartition(5), 16),
                "doc_id",
                "sequence_id",
                "offset",
                "rank",
            )
            == assignments
        )
    assert (
        len({(sequence_id, offset) for _, sequence_id, offset, _ in assignments}) == 300
        and assignments[0][-1] == "mine"
    )


def test_rejects_chunks_longer_than_window(spark):
    with pytest.raises(ConfigError, match="1 to 2 tokens"):
        assign_chunks_to_sequences(
            chunk_documents(make_documents_df(spark, [(1, "one two three")])), window=2
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0

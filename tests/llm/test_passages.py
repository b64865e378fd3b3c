"""Tests for detecting repeated passages despite edits and removing them from all but the first document."""

import random
import zlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_dicts,
    make_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows
from yardlight.llm import sweeping
from yardlight.llm.chaining import (
    PassageConfig,
    align_chain,
    chain_anchors,
    chain_anchors_by_pair,
    edit_distance,
    extract_seeds,
)
from yardlight.llm.frames import written
from yardlight.llm.passages import remove_repeated_passages, find_repeated_passages
from yardlight.llm.queries import documents_without_repeats
from yardlight.llm.sweeping import AHEAD, BACK, TextBlock, sweep
from yardlight.llm.words import iter_tokenized_texts, pack_positions, unpacked_places

SHORT_WORD_LISTS = st.lists(st.integers(0, 2), max_size=14)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


@settings(deadline=None)
@given(SHORT_WORD_LISTS, SHORT_WORD_LISTS, st.integers(0, 8))
def test_edit_distance_is_exact_up_to_limit(first, second, limit):
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(0, 300)), min_size=1, max_size=25
    )
)
def test_first_chain_has_optimal_score(anchors):
    config = PassageConfig(min_words=0)

    def gain(prev_anchor, next_anchor):
        return config.seed_words - config.gap_cost * (
            sum(next_anchor) - sum(prev_anchor)
        )

    @cache
    def best_score(last):
        predecessors = [
            prev for prev in anchors if prev[0] < last[0] and prev[1] < last[1]
        ]
        return max(
            [
                config.seed_words,
                *(best_score(prev) + gain(prev, last) for prev in predecessors),
            ]
        )

    chains = list(chain_anchors(anchors, config))
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(
        set(anchors)
    )
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
    assert config.seed_words + sum(
        gain(*step) for step in pairwise(chains[0])
    ) == pytest.approx(max(map(best_score, anchors)))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 2), max_size=40)
)
def test_alignment_never_overestimates_similarity(text, source):
    config = PassageConfig(min_words=6, seed_words=3, window=2)
    positions = [(a, b) for a in range(len(text) - 2) for b in range(len(source) - 2)]
    for chain in chain_anchors(
        [(a, b) for a, b in positions if text[a : a + 3] == source[b : b + 3]], config
    ):
        for start, end, source_start, source_end, edits in align_chain(
            text, source, chain, config
        ):
            assert (
                reference_edit_distance(
                    text[start:end], source[source_start:source_end]
                )
                <= edits
                <= (end - start) / 5
            )


def test_finds_edited_and_reordered_passages(spark):
    first, second = words(1, 200), words(2, 80)
    edited = [
        *first[:40],
        "swapped",
        *first[41:90],
        "two",
        "more",
        *first[90:150],
        *first[153:],
    ]
    texts = [
        [*words(3, 10), *first, *words(4, 300), *second],
        [*second, *words(5, 20), *edited, *words(6, 30)],
    ]
    passages_df = find_repeated_passages(
        make_documents_df(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
        )
    )
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (1, 0, 80, 0, 510, 590, 0),
        (1, 100, 299, 0, 10, 210, 6),
    ]


def test_removes_fifty_word_passages_and_keeps_shorter_ones(spark):
    rng, rows, expected = random.Random(5), [], []
    for i in range(200):
        shared = generate_text(f"shared {i}", 49 + i % 2)
        prefix, suffix = (
            generate_text(f"{side} {i}", rng.randint(1, 150))
            for side in ("before", "after")
        )
        rows += [
            (i, f"< {shared} >"),
            (1000 + i, f"{prefix}\n{shared.upper()}\n{suffix}"),
        ]
        expected += [rows[-2], (1000 + i, f"{prefix}\n{suffix}") if i % 2 else rows[-1]]
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    ) == sorted(expected)


def test_passage_in_every_document_links_only_to_first_occurrence(spark):
    rows = [
        (doc_id, f"{doc_id} {generate_text('boilerplate', 70)} {-doc_id}")
        for doc_id in range(600)
    ]
    actual = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
        "start",
        "end",
    )
    assert actual == [(doc_id, 0, 1, 71) for doc_id in range(1, 600)]


def test_finds_passage_despite_earlier_partial_matches(spark):
    rows, expected = [], []
    for base_id in range(0, 400, 10):
        shared = words(f"shared {base_id}", 50 + base_id % 7)
        fragments = [shared[:49], shared[-49:], shared[5:45]]
        rows += [
            (base_id + offset, " ".join(fragment))
            for offset, fragment in enumerate(fragments)
        ]
        for doc_id in range(base_id + 3, base_id + 6):
            rows.append((doc_id, " ".join([f"<{doc_id}", *shared, f"{doc_id}>"])))
        expected += [
            (doc_id, base_id + 3, 1, 1 + len(shared))
            for doc_id in (base_id + 4, base_id + 5)
        ]
    assert (
        collect_sorted_rows(
            find_repeated_passages(make_documents_df(spark, rows)),
            "doc_id",
            "source_doc_id",
            "start",
            "end",
        )
        == expected
    )


def apply_random_edits(passage, num_edits, rng):
    """Apply synthetic word substitutions, insertions and deletions, preserving the first and last words."""
    edited = list(passage)
    for pos in sorted(rng.sample(range(1, len(passage) - 1), num_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice([[f"#{pos}"], [f"#{pos}", edited[pos]], []])
    return edited


def test_finds_edited_passages_down_to_min_identity(spark):
    rng, texts = random.Random(7), {}
    for i in range(400):
        shared = words(f"shared {i}", rng.randint(50, 100))
        source = apply_random_edits(
            shared, len(shared) * (5, 10, 15, 20)[i % 4] // 100, rng
        )
        for doc_id, passage in ((i, source), (1000 + i, shared)):
            texts[doc_id] = [
                *words(f"before {doc_id}", i % 30),
                *passage,
                *words(f"after {doc_id}", i % 7),
            ]
    matches = collect_dicts(
        find_repeated_passages(
            make_documents_df(
                spark, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
            )
        )
    )
    assert {(row["doc_id"], row["source_doc_id"]) for row in matches} == {
        (1000 + n, n) for n in range(400)
    }
    for row in matches:
        passage = texts[row["doc_id"]][row["start"] : row["end"]]
        source = texts[row["source_doc_id"]][row["source_start"] : row["source_end"]]
        assert (
            len(passage) >= 50
            and reference_edit_distance(passage, source)
            <= row["edits"]
            <= len(passage) / 5
        )


def test_matches_every_fifth_word_edited_but_rejects_one_more_edit(spark):
    shared = words(1, 50)
    # Synthetic edits.
    edited = [f"#{pos}" if pos % 5 == 3 else word for pos, word in enumerate(shared)]
    dissimilar = [
        f"%{pos}" if pos % 5 == 3 or pos == 1 else word
        for pos, word in enumerate(shared)
    ]
    passages_df = find_repeated_passages(
        make_documents_df(
            spark, [*enumerate(map(" ".join, (shared, edited, dissimilar)))]
        )
    )
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (1, 0, 50, 0, 0, 50, 10)
    ]


@pytest.mark.parametrize("block_bytes", [2**24, 2**16])
def test_finds_edited_passage_when_many_documents_contain_its_fragments(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr("yardlight.llm.passages.BLOCK_BYTES", block_bytes)
    shared = words(1, 200)
    fragments = [shared[pos : pos + 30] for pos in range(0, 180, 10)] * 20
    # Synthetic edits.
    edited = [f"#{pos}" if pos % 40 == 20 else word for pos, word in enumerate(shared)]
    texts = [*fragments, shared, *fragments, edited]
    passages_df = find_repeated_passages(
        make_documents_df(spark, [*enumerate(map(" ".join, texts))])
    )
    assert set(collect_sorted_rows(passages_df, "doc_id", "source_doc_id")) == {
        (len(texts) - 1, len(fragments))
    }
    assert {
        pos
        for start, end in collect_sorted_rows(passages_df, "start", "end")
        for pos in range(start, end)
    } == set(range(200))


@pytest.mark.parametrize("pairs", [30, 100])
def test_compares_all_document_pairs_sharing_a_line(spark, monkeypatch, pairs):
    monkeypatch.setattr("yardlight.llm.passages.BLOCK_BYTES", 2**14)
    texts = [[*words("line", 10), *words(i, 40)] for i in range(pairs)]
    # These synthetic edits leave no matching seed outside the shared line.
    texts += [
        ["#" if pos >= 10 and pos % 4 == 2 else word for pos, word in enumerate(text)]
        for text in texts
    ]
    passages_df = find_repeated_passages(
        make_documents_df(spark, [*enumerate(map(" ".join, texts))])
    )
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (pairs + i, 0, 50, i, 0, 50, 10) for i in range(pairs)
    ]


def test_dense_search_scales_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("yardlight.llm.passages.BLOCK_BYTES", 2**16)
    words_searched = spark.sparkContext.accumulator(0)

    def counting_sweep(block, *args):
        words_searched.add(len(block.words))
        return sweep(block, *args)

    monkeypatch.setattr("yardlight.llm.passages.sweep", counting_sweep)
    texts = [words(i, 500) for i in range(100)]
    # Synthetic edits.
    texts += [
        [f"#{pos}" if pos % 5 == 3 else word for pos, word in enumerate(text[300:350])]
        for text in texts[:20]
    ]
    passages_df = find_repeated_passages(
        make_documents_df(spark, [*enumerate(map(" ".join, texts))])
    )
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (100 + i, 0, 50, i, 300, 350, 10) for i in range(20)
    ]
    assert 0 < words_searched.value < 2 * sum(map(len, texts))


def test_finds_passages_regardless_of_edit_distribution(spark, monkeypatch):
    monkeypatch.setattr("yardlight.llm.passages.BLOCK_BYTES", 2**18)
    rng, rows = random.Random(3), []
    for i in range(200):
        text, source, run_lengths = [], [], [3] * 11
        for _ in range(7):
            run_lengths[rng.randrange(11) if i % 2 else i % 11] += 1
        # Synthetic edits.
        for run_index, length in enumerate(run_lengths):
            run = [f"{i}.{run_index}.{pos}" for pos in range(length)]
            text += ["#", *run] if run_index else run
            source += rng.choice([run, ["%", *run]])
        rows += [(i, " ".join(source)), (1000 + i, " ".join(text))]
    actual = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows)),
        "doc_id",
        "source_doc_id",
        "start",
        "end",
        "edits",
    )
    assert actual == [(1000 + i, i, 0, 50, 10) for i in range(200)]


def test_matches_repeated_word_runs_across_edits(spark, monkeypatch):
    monkeypatch.setattr("yardlight.llm.passages.BLOCK_BYTES", 2**13)
    # Synthetic texts with runs of a repeated word.
    texts = ["la " * 22 + f"{i} " * 30 for i in range(40)]
    texts += ["la " * 22 + "x " * 6 + "di " * 22, "ho " * 22 + "x " * 6 + "ho " * 22]
    texts += [text.replace("x", "y") for text in texts[40:]]
    passages_df = find_repeated_passages(make_documents_df(spark, [*enumerate(texts)]))
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (42, 0, 50, 40, 0, 50, 6),
        (43, 0, 50, 41, 0, 50, 6),
    ]


def run_dense_search(texts, config):
    """Run only the dense search and return its passages without checksums. Each text's ID is its index."""
    ids = np.arange(len(texts))
    lengths = np.array([*map(len, texts)])
    block = TextBlock(
        ids, ids * 0, lengths, np.concatenate(texts).astype("<u4"), config
    )
    is_local = np.ones(lengths.sum(), bool)
    return [row[:-1] for row in sweep(block, ~is_local, is_local, config)]


def test_alignment_count_stays_bounded_as_more_documents_share_a_run(monkeypatch):
    alignment_counts = []
    original_extensions = sweeping._extensions

    def counting_extensions(*args):
        edits, leads = original_extensions(*args)
        alignment_counts[-1] += edits.shape[1]
        return edits, leads

    monkeypatch.setattr(sweeping, "_extensions", counting_extensions)
    for num_docs in (10, 100):
        alignment_counts.append(0)
        # Synthetic texts with runs of a repeated word.
        texts = [
            [filler] * 20 + [1] * size + [filler] * 20
            for filler, size in enumerate([45] * num_docs + [60, 60], 2)
        ]
        spans = [
            row[1:3]
            for row in run_dense_search(texts, PassageConfig())
            if row[0] == num_docs + 1
        ]
        assert {pos for span in spans for pos in range(*span)} == set(range(20, 80))
    assert alignment_counts[1] <= 1.1 * alignment_counts[0]


@pytest.mark.parametrize(
    ("min_words", "min_identity"), [(50, 0.8), (20, 0.7), (12, 1.0), (130, 0.9)]
)
def test_alignment_bounds_do_not_change_results(monkeypatch, min_words, min_identity):
    config = PassageConfig(min_words, min_identity)
    rng = random.Random(11)
    corpora = []
    # Synthetic texts with runs of a repeated word and random edits.
    for i in range(30):
        shared = [
            word
            for word in rng.choices(range(600), k=150)
            for _ in range(rng.randint(1, 1 + i % 3 * 6))
        ]
        excerpts = [
            shared[rng.randrange(30) :][
                : rng.randint(config.min_words, 3 * config.min_words)
            ]
            for _ in range(4)
        ]
        texts = [
            apply_random_edits(excerpt, len(excerpt) * rng.randrange(20) // 100, rng)
            for excerpt in excerpts
        ]
        corpora.append(
            [[zlib.crc32(str(word).encode()) for word in text] for text in texts]
        )
    pruned_results = [run_dense_search(texts, config) for texts in corpora]

    def unpruned_bounds(block, edges, *_):
        return np.stack(
            [block.room(edges[0, 0], BACK), block.room(edges[1, 0], AHEAD)]
        ).clip(max=config.reach)

    monkeypatch.setattr(sweeping, "_useful_words", unpruned_bounds)
    assert any(pruned_results) and pruned_results == [
        run_dense_search(texts, config) for texts in corpora
    ]


def test_removes_entire_repeated_passage_containing_boilerplate(spark):
    rows, expected = [], []
    for count in range(1, 31):
        boilerplate = generate_text(f"boilerplate {count}", 70)
        passage = f"{generate_text(f'before {count}', 31 - count)} {boilerplate} {generate_text(f'after {count}', count)}"
        rows += [
            (count, boilerplate),
            (100 + count, passage),
            (200 + count, f"< {passage} >"),
        ]
        expected.append((200 + count, "< >"))
    assert (
        collect_sorted_rows(
            remove_repeated_passages(make_documents_df(spark, rows)).filter(
                "doc_id > 200"
            ),
            "doc_id",
            "text",
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    repetitive_text = f"{generate_text(3, 9)} " * 200
    unchanged_rows = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, repetitive_text),
        (6, "la " * 900),
    ]
    unchanged_rows += [(9, generate_text(4, 60)), (9, None)]
    emptied_rows = [
        (7, long_text),
        (8, repetitive_text),
        (9, passage),
        (9, passage),
        (10, f"{passage} {passage}"),
        (11, "la " * 900),
    ]
    results = collect_dicts(
        remove_repeated_passages(
            add_conflicting_columns(
                make_documents_df(spark, unchanged_rows + emptied_rows)
            )
        )
    )
    expected = [(*row, 0) for row in unchanged_rows] + [
        (doc_id, "", len(text.split())) for doc_id, text in emptied_rows
    ]
    actual = [(row["doc_id"], row["text"], row["removed_words"]) for row in results]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {row["found"] for row in results} == {"mine"}


def test_removes_all_exact_repeats_and_no_dissimilar_passages_from_sample_corpus(
    spark, sample_tables
):
    data_dir, seen = sample_tables / "sf0.01", set()
    rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    texts = {doc_id: text.encode().lower().split() for doc_id, text in rows}
    passages = {
        row["doc_id"]: row["passages"]
        for row in collect_dicts(documents_without_repeats(spark, str(data_dir)))
    }
    for doc_id, tokens in texts.items():
        shingle_hashes = [
            hash(tuple(tokens[pos : pos + 50])) for pos in range(len(tokens) - 49)
        ]
        repeated = {
            pos + offset
            for pos, shingle_hash in enumerate(shingle_hashes)
            if shingle_hash in seen
            for offset in range(50)
        }
        seen.update(shingle_hashes)
        assert repeated <= {
            pos
            for match in passages[doc_id]
            for pos in range(match["start"], match["end"])
        }
        for match in passages[doc_id]:
            passage = tokens[match["start"] : match["end"]]
            source = texts[match["source_doc_id"]][
                match["source_start"] : match["source_end"]
            ]
            assert (
                len(passage) >= 50
                and edit_distance(passage, source, len(passage) // 5) is not None
            )
    assert any(match["edits"] for matches in passages.values() for match in matches)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_search_reads_each_document_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_documents_df(
        spark, [(i, generate_text(i % 10, 80)) for i in range(20)]
    )
    passages_df = find_repeated_passages(docs_df.mapInArrow(count_rows, docs_df.schema))
    assert collect_sorted_rows(passages_df, "doc_id", "source_doc_id") == [
        (10 + i, i) for i in range(10)
    ]
    assert rows_read.value == 20


def test_materialized_words_are_not_shuffled_when_broadcast_is_disabled(
    spark, monkeypatch
):
    plans = []
    conf_key = "spark.sql.autoBroadcastJoinThreshold"

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return written(df)

    monkeypatch.setattr("yardlight.operators.joins.BROADCAST_BYTES", -1)
    for module in ("passages", "excerpts"):
        monkeypatch.setattr(
            f"yardlight.llm.{module}.written", record_plan_and_materialize
        )
    original_threshold = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "-1")
    try:
        passages_df = find_repeated_passages(
            make_documents_df(
                spark, [(doc_id, generate_text(1, 80)) for doc_id in range(2)]
            )
        )
    finally:
        spark.conf.set(conf_key, original_threshold)
    assert collect_sorted_rows(passages_df.drop("checksum")) == [
        (1, 0, 80, 0, 0, 80, 0)
    ]
    plan_nodes = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "- Filter" not in line and "- Project" not in line
    ]
    scan_parents = [
        parent
        for parent, node in pairwise(plan_nodes)
        if "FileScan" in node and "text_bytes" in node
    ]
    assert scan_parents and not any("Exchange" in node for node in scan_parents)


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.text("aZ\0É \t\r\x0e\x1f\xa0")
        | st.text("aB", min_size=7, max_size=20)
    )
)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    for text, (encoded, starts, hashes) in zip(
        texts, iter_tokenized_texts(pa.array(texts, pa.string())), strict=True
    ):
        tokens = (text or "").encode().lower().split()
        assert hashes.tolist() == [*map(zlib.crc32, tokens)]
        assert [
            encoded[start : start + len(word)].lower()
            for start, word in zip(starts, tokens, strict=True)
        ] == tokens


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4),
    st.integers(1, 7),
)
def test_seeds_cover_every_window_and_are_independent_of_batching(texts, window):
    config, texts = PassageConfig(seed_words=3, window=window), [
        np.array(text, np.uint32) for text in texts
    ]
    text_indices, *batched = extract_seeds(texts, config)
    for i, text in enumerate(texts):
        _, *unbatched = extract_seeds([text], config)
        assert [column[text_indices == i].tolist() for column in batched] == [
            column.tolist() for column in unbatched
        ]
        assert all(
            set(range(pos, pos + window)) & set(unbatched[1])
            for pos in range(len(text) - window - 1)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2)] * 2, *[st.integers(0, 120)] * 2),
        min_size=1,
        max_size=25,
    )
)
def test_batch_chaining_matches_per_pair_chaining(matches):
    config, expected = PassageConfig(), []
    for pair in sorted({match[:2] for match in matches}):
        anchors = [match[2:] for match in matches if match[:2] == pair]
        expected += [
            (*pair, i, chain) for i, chain in enumerate(chain_anchors(anchors, config))
        ]
    actual = chain_anchors_by_pair(np.array(matches).T, config)
    assert [(*row[:3], [*zip(*row[3:], strict=True)]) for row in actual] == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([-(2**63), 0, 7, 2**63 - 1]), st.integers(0, 2**31 - 1)
        ),
        min_size=1,
    )
)
def test_packed_positions_round_trip(occurrences):
    ids, positions = np.array(occurrences).T
    unpacked = unpacked_places(
        pack_positions(ids, positions.astype(np.int32)), len(occurrences)
    )
    assert [*zip(*unpacked, strict=True)] == occurrences

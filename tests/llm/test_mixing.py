"""Tests that mixing meets each source's target using exponentially tilted sampling rates and integer copy counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    collect_dicts,
    make_documents_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows, session_settings
from yardlight.llm.mixing import (
    assign_copies,
    mix_documents,
    weight_by_name,
    weight_round_robin,
    word_count,
)
from yardlight.llm.queries import MIX_PARAMS, source_mix
from yardlight.operators import joins

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_source_targets(sizes):
    """Compute targets for the production settings by iteratively redistributing the excess from capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source for source in uncapped if targets[source] > 2 * sizes[source]
            ]
        ):
            return targets | capped
        capped |= {source: 2 * sizes[source] for source in over_cap}


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["source"]].append(row)
    return grouped


@pytest.fixture(scope="module")
def sizes():
    """Generate skewed rows: a third are duplicates of one row, and one outlier document dominates its source."""
    rng = random.Random(1)
    sources = ["a", "B", "b", "é", "\N{FULLWIDTH TILDE}", "🚚", "", None]
    rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(4, 1)))
        for doc_id in range(2000)
    ]
    return (
        rows
        + [(-1, "hot", 50)] * 1000
        + [(None, "a", 9), (-2, "a", None), (-3, "void", 0), (-4, "b", 10**5)]
    )


def test_each_source_meets_target_within_tolerance(spark, sizes):
    sources = group_by_source(
        collect_dicts(
            assign_copies(
                add_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, sizes)),
                **MIX_PARAMS,
            )
        )
    )
    totals = {
        source: sum(row["size"] or 0 for row in rows)
        for source, rows in sources.items()
    }
    assert sum(map(len, sources.values())) == len(sizes)
    for source, target in reference_source_targets(totals).items():
        rows = [row for row in sources[source] if row["size"]]
        assert all(row["copies"] == 0 for row in sources[source] if not row["size"])
        assert {(row["source_size"], row["block"]) for row in sources[source]} == {
            (totals[source], "mine")
        }
        assert sources[source][0]["target"] == pytest.approx(target)
        assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
            target, abs=0.5
        )
        assert all(
            math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
            for row in rows
        )
        assert sum(row["copies"] * row["size"] for row in rows) == pytest.approx(
            target, rel=0.01
        )
        tilts = [
            math.log(row["rate"]) / row["size"]
            for row in rows
            if 1e-9 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copies_are_deterministic_across_partitioning_and_join_strategy(
    spark, sizes, monkeypatch
):
    sizes_df = make_df(spark, SIZED_DOCS_SCHEMA, sizes)
    baseline = collect_sorted_rows(
        assign_copies(sizes_df, **MIX_PARAMS), "doc_id", "copies"
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                assign_copies(sizes_df.repartition(5), **MIX_PARAMS), "doc_id", "copies"
            )
            == baseline
        )


def test_mix_resamples_rows_preserving_schema_and_values(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", "abc"[doc_id % 3])
        for doc_id in range(30)
    ] + [(30, None), (31, " ")]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    mixed_df = mix_documents(
        docs, weight_by_name({"a": 3, "b": 1, None: 1}), budget=2 / 3
    )
    assert mixed_df.dtypes == docs.dtypes and set(collect_sorted_rows(mixed_df)) <= set(
        collect_sorted_rows(docs)
    )
    assert Counter(collect_sorted_rows(mixed_df, "source")) == {("a",): 15, ("b",): 5}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_mix_matches_assigned_copies_with_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id % 7),
            "en",
            ["a", "b", None][doc_id % 3],
        )
        for doc_id in range(300)
    ]
    rows += [(None, generate_text(seed, 5), "en", "b") for seed in range(40)] + [
        (7, "said again", "en", None)
    ] * 90
    docs = make_documents_df(spark, rows)
    weights = weight_by_name({"a": 1, "b": 2, None: 1})
    assigned = Counter()
    for row in collect_dicts(
        assign_copies(docs.withColumn("size", word_count("text")), weights)
    ):
        assigned[row["doc_id"], row["source"]] += row["copies"]
    assert assigned[None, "b"] % 40 and assigned[7, None] % 90
    assert (
        Counter(
            collect_sorted_rows(
                mix_documents(add_conflicting_columns(docs), weights),
                "doc_id",
                "source",
            )
        )
        == assigned
    )


def test_mix_does_not_shuffle_text(spark, sample_tables):
    docs = spark.read.parquet(str(sample_tables / "sf0.001" / "documents.parquet"))
    assert "Exchange hashpartitioning" not in get_executed_plan(
        mix_documents(docs, **MIX_PARAMS)
    )


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a\tb\nc\vd\fe\rf g",
        "one\xa0word\x1c\x85",
        "word " * 200_000,
    ]
    counts_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", word_count("text")
    )
    assert [count for _, count in collect_sorted_rows(counts_df)] == [
        0,
        0,
        0,
        7,
        1,
        200_000,
    ]


def test_mixes_sample_corpus_without_python_udfs(spark, sample_tables):
    mix_df = source_mix(spark, str(sample_tables / "sf0.01"))
    assert "Python" not in get_executed_plan(
        mix_df
    ) and "Arrow" not in get_executed_plan(mix_df)
    sources = group_by_source(collect_dicts(mix_df))
    for source, target in reference_source_targets(
        {name: rows[0]["source_size"] for name, rows in sources.items()}
    ).items():
        assert sum(row["taken"] for row in sources[source]) == pytest.approx(
            target, rel=0.01
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_documents(make_documents_df(spark, []), weight_round_robin([1])).count()
        == 0
    )

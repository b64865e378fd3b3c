"""Tests that each pipeline stage's output propagates downstream. All texts, insults and credentials are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from yardlight.llm.frames import written
from yardlight.llm.tokens import read_tokenizer

CLEAN_DOCS = {doc_id: generate_text(doc_id, 40) for doc_id in range(90)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 38)} stupid idiot" for doc_id in range(100, 130)
}
EDGE_CASE_DOCS = [
    (200, CLEAN_DOCS[1].upper()),
    (2, CLEAN_DOCS[2]),
    (201, None),
    (202, ""),
    (203, "password=madeUpForThisTest"),
]
EDGE_CASE_DOCS += [(204, generate_text(204, 30_000)), (None, "no id")]


def write_tables(data_dir, texts, labels):
    sources = ["a", "b", None]
    rows = [
        (doc_id, text, None, sources[i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(pa.schema({"doc_id": "int64", "toxic": "int32"}), labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in (*CLEAN_DOCS, *TOXIC_DOCS)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS.items(), *TOXIC_DOCS.items(), *EDGE_CASE_DOCS],
        labels,
    )
    results = {
        "input": (
            docs_df := add_conflicting_columns(
                spark.read.parquet(f"{data_dir}/documents.parquet")
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = written(stage(spark, docs_df, data_dir))
    return results


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_all_stages_except_last_preserve_schema(stages):
    *upstream_dfs, _ = stages.values()
    assert len(upstream_dfs) == 5 and all(
        df.dtypes == stages["input"].dtypes for df in upstream_dfs
    )


def test_removes_toxic_and_duplicate_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(TOXIC_DOCS.keys())
    assert ids(stages["toxicity"]) - ids(stages["near_duplicates"]) == Counter(
        [200, 2, 202]
    )


def test_redacts_only_secrets(stages):
    before, after = (
        set(collect_sorted_rows(stages[name], "doc_id", "text", "n_chars"))
        for name in ("near_duplicates", "secrets")
    )
    assert after - before == {(203, "password=[REDACTED]", 19)} and len(after) == len(
        before
    )


def test_packs_every_sampled_document_including_repeats(stages):
    assert set(collect_sorted_rows(stages["mixing"])) <= set(
        collect_sorted_rows(stages["secrets"])
    )
    assert max(ids(stages["mixing"]).values()) == 2
    assert ids(stages["packing"].filter("start = 0")) == ids(stages["mixing"])


def test_packed_tokens_match_redacted_texts(stages):
    tokenizer = Tokenizer.from_str(read_tokenizer(None))
    expected = Counter()
    for doc_id, text in collect_sorted_rows(stages["mixing"], "doc_id", "text"):
        tokens = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start, *tokens[start : start + 1024])
            for start in range(0, len(tokens), 1024)
        )
    chunks = collect_sorted_rows(stages["packing"], "doc_id", "start", "ids")
    assert (
        Counter(
            (doc_id, start, *np.frombuffer(token_bytes, "<u4").tolist())
            for doc_id, start, token_bytes in chunks
        )
        == expected
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).count() == 0

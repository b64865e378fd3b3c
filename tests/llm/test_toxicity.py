"""Tests for classifying unseen texts as toxic or clean. All texts and insults are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_dicts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows
from yardlight.llm.queries import toxicity_scores
from yardlight.llm.toxicity import fit_toxicity
from yardlight.llm.toxicity_features import FEATURES, extract_dense_features

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed):
    """Generate text containing variants of an invented insult that is not in any built-in word list."""
    tokens = words(seed, 60) + [f"grobn{suffix}" for suffix in words(-seed, 2)]
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with null and duplicate labels and many near-duplicates of one toxic text."""
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 62)
            ),
        )
        for doc_id in range(1, 400)
    ]
    near_duplicates = [
        (doc_id, f"{generate_toxic_text(5)} {generate_text(doc_id, 1)}")
        for doc_id in range(1000, 1100, 5)
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, *near_duplicates, *rows[:9], (401, None), (402, ""), (None, "no id")],
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1100)] + [
        (5, 1),
        (6, None),
        (None, 1),
        (7, 9),
    ]
    return fit_toxicity(
        add_conflicting_columns(docs_df),
        add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
        trees=5,
    )


def test_features_detect_obfuscated_terms():
    texts = pa.array(
        ["YOU are a st.u.p1d  grobnik!", None, "", "idiot", "you", "1337 !!! looooser"]
    )
    toxic, null, empty, insult_only, _, elongated = (
        dict(zip(FEATURES, row)) for row in extract_dense_features(texts, {"grob": 0.7})
    )
    assert toxic == {
        "hits": 2,
        "hit_density": 2 / 5,
        "insult_density": 1 / 5,
        "learned_density": 1 / 5,
        "strongest_term": 0.7,
        "second_person_density": 1 / 5,
        "second_person_proximity": 1 / 3,
        "capitals_rate": 1 / 5,
        "punctuation_rate": 1 / 5,
        "exclamation_rate": 1 / 5,
        "obfuscation_rate": 1 / 5,
        "obfuscated_hits": 1,
    }
    assert set(null.values()) == set(empty.values()) == {0}
    assert (
        insult_only["hits"],
        insult_only["second_person_proximity"],
        elongated["obfuscation_rate"],
    ) == (1, 0, 1 / 3)


def test_lexicon_learns_stem_without_overfitting_to_near_duplicates(model):
    assert model.lexicon == {"grobn": 1}


def test_scores_unseen_texts_without_truncation(spark, model):
    toxic = [
        generate_toxic_text(2001),
        generate_toxic_text(2001),
        f"{generate_text(1, 100_000)} GR0BNISH grobnoid",
    ]
    clean = [generate_text(2002, 62), generate_text(1, 100_000), None, ""]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in toxic + clean])
    )
    scored = collect_dicts(model.score(docs_df))
    assert len(scored) == 7 and all(
        0 <= row["score"] <= 1 and row["features"] == "mine" for row in scored
    )
    assert all((row["score"] >= 0.5) == (row["text"] in toxic) for row in scored)
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and {
        text for (text,) in collect_sorted_rows(filtered_df, "text")
    } == set(clean)
    assert model.score(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, None)])
    assert (
        collect_sorted_rows(
            fit_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)).score(docs_df),
            "score",
        )
        == [(score,)] * 2
    )


def test_predicts_held_out_labels_on_sample_corpus(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    scores_df = toxicity_scores(spark, str(data_dir)).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    held_out = collect_sorted_rows(
        scores_df.filter("held_out"), "toxic", "predicted", "score"
    )
    true_positives = sum(toxic and predicted for toxic, predicted, _ in held_out)
    assert true_positives >= 0.9 * sum(toxic for toxic, _, _ in held_out)
    assert true_positives >= 0.95 * sum(predicted for _, predicted, _ in held_out)
    assert (
        sum((score - toxic) ** 2 for toxic, _, score in held_out) / len(held_out)
        < 0.015
    )

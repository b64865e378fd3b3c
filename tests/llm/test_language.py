"""Tests for language identification: fit on labelled texts, predict on unseen ones. The languages are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_dicts,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows
from yardlight.llm.language import fit_language_filters, identify_languages
from yardlight.llm.queries import document_languages

# Use more languages than fit in a one-byte bitmask, with overlapping alphabets.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyzäöü"[3 * i :][:5] for i in range(9)}
ALPHABETS |= {"greek": "αβγδε", "han": "遅延荷物車"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (None, generate_text(seed, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(9)
    ]
    edge_cases = [
        rows[0],
        (1, generate_text(0, 30, ALPHABETS["greek"]), "l0"),
        (2, None, "void"),
        (3, "123", "void"),
        (4, "x", None),
    ]
    return add_conflicting_columns(make_documents_df(spark, rows + edge_cases))


@pytest.fixture(scope="module")
def filters(labelled):
    return fit_language_filters(labelled)


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    rows = [
        (1, generate_text(f"new {n}", 8, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    rows.append(
        (
            2,
            f"{generate_text(1, 500, ALPHABETS['l0'])} {generate_text(1, 150_000, ALPHABETS['han'])}",
            "han",
        )
    )
    predictions = collect_dicts(
        identify_languages(
            add_conflicting_columns(make_documents_df(spark, rows)), filters
        )
    )
    assert set(filters.languages) == set(ALPHABETS) and len(predictions) == len(rows)
    assert all(
        row["lang_pred"] == row["lang"]
        and 0.7 < row["score"] <= 1
        and row["found"] == "mine"
        for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    docs = make_documents_df(spark, list(enumerate([None, "", "12 !? ½ 🚚\0", "ж"])))
    predictions = collect_sorted_rows(
        identify_languages(docs, filters), "doc_id", "lang_pred", "score"
    )
    assert predictions == [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "l0", 0.0),
    ]


def test_coverage_corrects_for_false_positives_in_saturated_filters(labelled):
    saturated = fit_language_filters(labelled, slot_bits=11)
    foreign_text = pa.array([generate_text(1, 5000, "бвгджзийклмнпрстуфхц")])
    uncorrected = replace(saturated, false_positive_rates=np.zeros(len(ALPHABETS)))
    assert (
        uncorrected.coverage(foreign_text)[0].min() > 0.3
        and saturated.coverage(foreign_text)[0].max() < 0.08
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = fit_language_filters(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "words")]), empty_filters),
        "lang_pred",
    ) == [("und",)]
    assert identify_languages(make_documents_df(spark, []), empty_filters).count() == 0


def test_predicts_languages_of_held_out_sample_documents(spark, sample_tables):
    sf_dir = sample_tables / "sf0.01"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predictions = collect_sorted_rows(
        document_languages(spark, str(sf_dir)).filter("held_out").join(docs, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        sum(lang == predicted for lang, predicted in predictions)
        >= 0.99 * len(predictions)
        > 0
    )

"""Pipeline that turns raw documents into a packed training corpus.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the session's shared directory,
so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input
columns, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from yardlight.llm.frames import written
from yardlight.llm.mixing import mix_documents
from yardlight.llm.packing import chunk_documents, assign_chunks_to_sequences
from yardlight.llm.queries import (
    MIX_PARAMS,
    SIMHASH_PARAMS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from yardlight.llm.secret_scan import mask_secrets
from yardlight.llm.simhash import drop_near_duplicates
from yardlight.sources.warehouse import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is scored as empty."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus rows with a null id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, **SIMHASH_PARAMS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for masked texts. No rows are dropped, and clean rows are unchanged."""
    return mask_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row up to twice with its original id. Drop texts with no words."""
    return mix_documents(docs, **MIX_PARAMS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into chunks of token ``ids`` and pack them. Null text counts as empty."""
    return assign_chunks_to_sequences(chunk_documents(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

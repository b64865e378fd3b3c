"""Synthetic text and DataFrame helpers for testing the corpus operators."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row block rank count _place features raw probability prediction label score size copies rate target length start
    bits found cut secrets passages offset sequence_id lang_pred fingerprint component_id node vector shard a.b
""".split()


def words(seed, count, alphabet=string.ascii_lowercase):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(seed, count, alphabet=string.ascii_lowercase):
    return " ".join(words(seed, count, alphabet))


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples, filling omitted trailing fields with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(DOCUMENTS_SCHEMA, rows))


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(EMBEDDINGS_SCHEMA, rows))


def add_conflicting_columns(df):
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots

"""Queries that apply the operators to the tables in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from yardlight.llm.chats import format_chats
from yardlight.llm.embedding_dedup import cluster_embeddings
from yardlight.llm.language import fit_language_filters, identify_languages
from yardlight.llm.mixing import assign_copies, weight_round_robin, word_count
from yardlight.llm.packing import chunk_documents, assign_chunks_to_sequences
from yardlight.llm.passages import remove_repeated_passages
from yardlight.llm.search import top_k_search
from yardlight.llm.simhash import cluster_by_simhash
from yardlight.llm.toxicity import ToxicityModel, fit_toxicity
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

# Production mix: round-robin source weights of 5, 2 and 1, a budget of 150% of all words, at most two copies per document.
MIX_PARAMS = {"weigh": weight_round_robin((5, 2, 1)), "budget": 1.5, "max_copies": 2}

# Documents are near duplicates if their fingerprints, built from three-word shingles, differ in at most two bits.
SIMHASH_PARAMS = {"shingle_words": 3, "distance": 2}

TOXICITY_THRESHOLD = 0.5


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def build_chunk_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the 1024-token sequences, with a checksum in place of its token ids."""
    chunks = chunk_documents(docs)
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_chunk_manifest` on all documents."""
    return build_chunk_manifest(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mix = assign_copies(
        materialize(docs.select("doc_id", "source", word_count("text").alias("size"))),
        **MIX_PARAMS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one fifth for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the logged conversations for training, dropping any that another conversation continues."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_by_simhash(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, at a cosine similarity of at least 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the third held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    predicted = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )

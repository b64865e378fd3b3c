"""Score texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from yardlight.llm.arrays import iter_text_slices
from yardlight.llm.frames import unnest_input_columns, nest_input_columns
from yardlight.llm.toxicity_features import (
    FEATURES,
    STEM_LENGTHS,
    WORD_END,
    extract_dense_features,
    tokenize_texts,
)
from yardlight.session import materialize
from yardlight.sources.literals import create_literal_df

# One in this many labelled texts is held out from lexicon and tree training for calibration.
CALIBRATION_INTERVAL = 5

# Thresholds for lexicon terms: the share of occurrences that are toxic, and the log-likelihood ratio vs. the base rate.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 9.0

# The weight of the uncalibrated score, which breaks ties between texts with the same calibrated score.
TIE_BREAK_WEIGHT = 0.001

ROWS_PER_TRAINING_TASK = 20_000


def _feature_vector(lexicon: Mapping[str, float]) -> Column:
    @arrow_udf("array<double>")
    def toxicity_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                extract_dense_features(texts[batch], lexicon).ravel()
                for batch in iter_text_slices(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values
        )

    # Mark the UDF nondeterministic so that the optimiser does not recompute the features for a filter on the score.
    return array_to_vector(toxicity_features.asNondeterministic()("text")).alias(
        "features"
    )


def _predict_raw_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "raw", vector_to_array("probability")[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer. If the labels had only one class there are no trees, and every text scores ``base_rate``."""

    lexicon: Mapping[str, float]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic, in one pass without a shuffle.

        Null texts are treated as empty. Every row is scored and other columns pass through unchanged, except
        that an existing ``score`` column is overwritten.
        """
        if self.trees is None:
            return unnest_input_columns(
                nest_input_columns(docs, lit(self.base_rate).alias("score")), "score"
            )
        calibrated = self.calibration.transform(
            _predict_raw_scores(
                self.trees, nest_input_columns(docs, _feature_vector(self.lexicon))
            )
        )
        score = (1 - TIE_BREAK_WEIGHT) * col("calibrated") + TIE_BREAK_WEIGHT * col(
            "raw"
        )
        return unnest_input_columns(calibrated.withColumn("score", score), "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below the threshold, unchanged."""
        return unnest_input_columns(
            self.score(nest_input_columns(docs, "text")).filter(
                col("score") < threshold
            )
        )


def learn_lexicon(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn the words and stems that predict ``label`` 1, in any language, mapped to their share of toxic occurrences.

    Each toxic text contributes only its strongest term, which excludes the benign words of heavily duplicated texts.
    """

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [tokenize_texts(texts[batch]) for batch in iter_text_slices(texts)]
        )

    word = col("word")
    toxic_count = col("toxic")
    total_count = col("used")
    stems = (
        when(F.length(word) >= length, left(word, lit(length)))
        for length in STEM_LENGTHS
    )
    term = explode(array(concat(word, lit(WORD_END)), *stems)).alias("term")
    tokenized = materialize(
        examples.select(
            "example", "label", array_distinct(tokenize("text")).alias("words")
        )
    )
    (base_rate,) = tokenized.agg(
        try_divide(F.sum(col("label") * size("words")), F.sum(size("words")))
    ).first()
    if not base_rate or base_rate == 1:
        return {}

    occurrences = tokenized.select(
        "example", "label", explode("words").alias("word")
    ).filter(word != "")
    precision = toxic_count / total_count
    non_toxic_llr = when(
        toxic_count < total_count,
        (total_count - toxic_count) * log((1 - precision) / (1 - base_rate)),
    ).otherwise(0)
    candidates = (
        occurrences.groupBy(word)
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("used"))
        .select(term, toxic_count, total_count)
        .dropna(subset="term")
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(total_count).alias("used"))
        .select(
            "term",
            precision.alias("weight"),
            (toxic_count * log(precision / base_rate) + non_toxic_llr).alias(
                "evidence"
            ),
        )
        .filter(
            (col("weight") >= max(MIN_PRECISION, base_rate))
            & (col("evidence") >= MIN_EVIDENCE)
        )
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    top_terms = (
        occurrences.filter("label = 1")
        .select("example", term)
        .join(broadcast(candidates), "term")
        .groupBy("example")
        .agg(
            F.max(struct("evidence", F.length("term"), "term", "weight")).alias("best")
        )
    )
    return dict(
        sorted(top_terms.select("best.term", "best.weight").distinct().collect())
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, deduplicate by text and assign each its majority ``label``. Ties count as toxic."""
    sample = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = labelled.groupBy("text").agg(
        xxhash64("text").alias("example"), F.round(avg("toxic")).alias("label")
    )
    return materialize(
        examples.withColumn("calibrates", col("example") % CALIBRATION_INTERVAL == 0)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 15,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model to the ``text`` of those ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by id hash, and the lexicon is capped at ``max_terms``
    terms; these two limits bound everything that is broadcast or collected. Duplicate texts count once.
    Null labels and labels with a null or unmatched id are ignored. Without labels every text scores 0.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    is_train = ~col("calibrates")
    label = col("label")
    count, base_rate, train_rate = examples.agg(
        F.count("*"), avg(label), avg(when(is_train, label))
    ).first()
    if train_rate in (None, 0, 1):
        return ToxicityModel({}, base_rate or 0.0)

    lexicon = learn_lexicon(examples.filter(is_train), max_terms)
    features_df = materialize(
        examples.select("example", label, "calibrates", _feature_vector(lexicon))
        .repartition(math.ceil(count / ROWS_PER_TRAINING_TASK))
        .sortWithinPartitions("example")
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        minInstancesPerNode=3,
        maxBins=64,
        seed=1,
    )
    gbt_model = classifier.fit(features_df.filter(is_train))
    # Add a synthetic example at each end of the score range so that calibration is defined even with no holdout rows.
    endpoints = create_literal_df(
        docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    holdout_scores = (
        _predict_raw_scores(gbt_model, features_df.filter(~is_train))
        .select("raw", "label")
        .union(endpoints)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        holdout_scores
    )
    return ToxicityModel(lexicon, base_rate, gbt_model, calibration)

"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Among all capped document sampling rates that meet each source's target word count, those closest in relative entropy
to a uniform rate of 1 are ``min(limit, exp(tilt * size))``, with one dual variable ``tilt`` per source. The solver
only needs a histogram of document sizes, and neither the histogram nor the list of sources is collected to the
driver.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    max_by,
    regexp_count,
    signum,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from yardlight.errors import ConfigError, JobError
from yardlight.llm.frames import (
    hash_prefix_block,
    ranked,
    unnest_input_columns,
    nest_input_columns,
)
from yardlight.operators.joins import broadcast_if_small, is_broadcastable, lookup_join
from yardlight.session import materialize
from yardlight.sources.literals import create_literal_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when every source is within half a word, or this relative tolerance, of its target.
TOLERANCE = 1e-12
MAX_ITERATIONS = 200

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFunction = Callable[[DataFrame], DataFrame]


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def weight_by_name(weights: Mapping[str | None, float]) -> WeightingFunction:
    """Return a function that looks up weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_literal_df(
            sources_df.sparkSession, rows, "source string, weight double"
        )
        return lookup_join(sources_df, weights_df, ["source"], nulls_match=True).fillna(
            {"weight": 0}
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> WeightingFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned_df = materialize(
            sources_df.repartitionByRange(order).withColumn(
                "block", spark_partition_id()
            )
        )
        weight = lit([float(weight) for weight in weights])[
            (col("rank") % len(weights)).cast("int")
        ]
        ranked_df = ranked(
            partitioned_df, partitioned_df.groupBy("block").count(), [], [order]
        )
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return add_weights


def compute_source_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by allocating ``budget`` times the total ``source_size`` according to ``weight``.

    Targets are capped at ``max_copies`` times the source size. Any excess is redistributed until no cap is exceeded.
    """
    sources_df = materialize(sources_df)
    max_target = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_target
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(max_target, weight * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _newton_step(histogram_df: DataFrame, max_copies: int) -> DataFrame:
    """Aggregate the dual's gradient and Hessian, and update ``tilt`` for sources not yet converged (``settled``).

    Each document belongs to one source, so the Hessian is diagonal. Steps use the log word count, which is nearly
    linear in the tilt. The rate cap makes it non-smooth, so fall back to bisection whenever a step would leave the
    interval bracketing the solution.
    """
    rate, size, target, tilt, words = _sampling_rate(max_copies), *map(
        col, ("size", "target", "tilt", "words")
    )
    expected_words = rate * size * col("docs")
    totals_df = histogram_df.groupBy(
        "source", "source_size", "target", "tilt", "low", "high"
    ).agg(
        F.sum(expected_words).alias("words"),
        F.sum(when(rate < max_copies, expected_words * size)).alias("hessian"),
    )
    converged = F.abs(words - target) <= greatest(target * TOLERANCE, lit(0.5))
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, words)) * try_divide(
        words, col("hessian")
    )
    next_tilt = (
        when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    return totals_df.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    ).drop("words", "hessian")


def solve_sampling_rates(
    histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and sampling ``rate`` to a histogram of ``docs`` counts by source and size."""
    target_ratio = coalesce(try_divide("target", "source_size"), lit(0.0))
    duals_df = targets_df.select(
        "source",
        "source_size",
        "target",
        when(target_ratio <= 0, -math.inf)
        .when(target_ratio >= max_copies, math.inf)
        .otherwise(0.0)
        .alias("tilt"),
        (least(log(target_ratio), lit(0.0)) - 1).alias("low"),
        lit(math.log(max_copies)).alias("high"),
    )
    can_broadcast = is_broadcastable(duals_df)

    def join_duals() -> DataFrame:
        return lookup_join(
            histogram_df,
            broadcast(duals_df) if can_broadcast else duals_df,
            ["source"],
            "inner",
            nulls_match=True,
        )

    for _ in range(MAX_ITERATIONS):
        duals_df = _newton_step(join_duals(), max_copies)
        duals_df = materialize(duals_df.coalesce(1) if can_broadcast else duals_df)
        if duals_df.filter(~col("settled")).isEmpty():
            return join_duals().select(
                *histogram_df.columns,
                "source_size",
                "target",
                _sampling_rate(max_copies).alias("rate"),
            )
    raise JobError(f"the mix did not settle in {MAX_ITERATIONS} steps")


def _round_sampling_rates(histogram_df: DataFrame) -> DataFrame:
    """Add ``rounded_up``, the number of documents per histogram bin whose rate is rounded up rather than down.

    Fractional remainders carry from the longest documents to the shortest, leaving an error of at most half the
    longest document. The shortest documents are then adjusted to compensate. A source with n words has fewer than
    ``sqrt(2n) + 1`` bins, so the window partitions are small.
    """
    size, num_docs, rate, rounded_up, residual = map(
        col, ("size", "docs", "rate", "rounded_up", "missing")
    )
    source_window = Window.partitionBy("source")
    fractional_copies = (rate - floor(rate)) * num_docs
    longest_first = source_window.orderBy(size.desc())
    adjustable = (
        when(fractional_copies == 0, 0)
        .when(residual > 0, num_docs - rounded_up)
        .otherwise(rounded_up)
    )
    remaining_error = F.abs(residual) - (
        F.sum(adjustable * size).over(source_window.orderBy(size)) - adjustable * size
    )
    adjustment = least(
        adjustable, greatest(F.round(try_divide(remaining_error, size)), lit(0))
    )
    return (
        histogram_df.withColumn(
            "carried",
            F.round(F.sum(fractional_copies).over(longest_first)).cast("long"),
        )
        .withColumn(
            "rounded_up", col("carried") - lag("carried", 1, 0).over(longest_first)
        )
        .withColumn(
            "missing",
            col("target")
            - F.sum((floor(rate) * num_docs + rounded_up) * size).over(source_window),
        )
        .withColumn(
            "rounded_up", rounded_up + (signum(residual) * adjustment).cast("long")
        )
        .drop("carried", "missing")
    )


def _sampling_key() -> Column:
    """Return the sort key that determines which documents in a histogram bin are rounded up first."""
    return xxhash64("doc_id")


def assign_copies(
    docs_df: DataFrame,
    weigh: WeightingFunction,
    budget: float = 1.0,
    max_copies: int = 2,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    ``copies`` is the rate rounded up or down based on a hash of the ID, keeping each source's word count within half
    its longest document of the target. Results are deterministic regardless of partitioning. Null is treated as its
    own source. Rows with a null or zero size get no copies. Rows with null or duplicate IDs count as separate
    documents. Other columns pass through, unless an output column of the same name replaces them. Empty input
    produces empty output. ``docs_df`` is scanned twice.
    """
    if budget < 0 or max_copies < 1:
        raise ConfigError("a mix needs a budget of at least 0 and at least 1 copy")
    sampling_key = _sampling_key()
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    nested_df = nest_input_columns(
        docs_df,
        "doc_id",
        "source",
        size,
        hash_prefix_block(docs_df.sparkSession, sampling_key).alias("block"),
    )
    block_counts_df = materialize(nested_df.groupBy("source", "size", "block").count())
    histogram_df = materialize(
        block_counts_df.groupBy("source", "size").agg(F.sum("count").alias("docs"))
    )
    sources_df = histogram_df.groupBy("source").agg(
        F.sum(col("size") * col("docs")).alias("source_size")
    )
    rates_df = _round_sampling_rates(
        solve_sampling_rates(
            histogram_df,
            compute_source_targets(weigh(sources_df), budget, max_copies),
            max_copies,
        )
    )

    block_rates_df = lookup_join(
        block_counts_df, rates_df, ["source", "size"], "inner", nulls_match=True
    )
    copies = floor("rate") + (col("rank") < col("rounded_up")).cast("long")
    assigned_df = ranked(
        nested_df, block_rates_df, ["source", "size"], [sampling_key, "doc_id"]
    ).withColumn("copies", copies)
    return unnest_input_columns(assigned_df, "source_size", "target", "rate", "copies")


def _compute_sampling_cutoffs(assigned_df: DataFrame) -> DataFrame:
    """Summarize the output of :func:`assign_copies` as one cutoff row per source and size.

    Each document gets ``least`` copies, plus one if its sampling key is at most ``cut``. If rows tied at the cutoff
    have different copy counts (``parted``), only ``ups`` of them get the extra copy.
    """
    key_stats_df = assigned_df.groupBy(
        "source", "size", floor("rate").alias("least"), _sampling_key().alias("cut")
    ).agg(
        count_if(col("copies") > col("rate")).alias("ups"),
        (F.min("copies") < F.max("copies")).alias("parted"),
    )
    cutoff = max_by(
        struct("cut", "ups", "parted"), when(col("ups") > 0, col("cut"))
    ).alias("last")
    return (
        key_stats_df.groupBy("source", "size", "least")
        .agg(cutoff)
        .select("source", "size", "least", "last.*")
    )


def mix_documents(
    docs_df: DataFrame,
    weigh: WeightingFunction,
    budget: float = 1.0,
    max_copies: int = 2,
) -> DataFrame:
    """Return each row of ``docs_df`` unchanged, as many times as :func:`assign_copies` assigns based on word count.

    Copy counts are computed without the text column and joined back as one cutoff per source and size. The number of
    cutoffs grows with the square root of a source's word count; while they are small enough to broadcast, the texts
    are not shuffled. Only rows with a duplicate ID at a cutoff need ranking, using a text hash as the tiebreaker.
    """
    bin_cols = ["source", "size"]
    size = word_count("text").alias("size")
    text_hash = xxhash64("row.text")
    assigned_df = assign_copies(
        materialize(docs_df.select("doc_id", "source", size)), weigh, budget, max_copies
    )
    cutoffs_df = materialize(_compute_sampling_cutoffs(assigned_df))
    lookup_df = broadcast_if_small(cutoffs_df)
    is_tied = col("draw").eqNullSafe(when(col("parted"), col("cut")))

    def join_cutoffs(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.select("row", "draw", "source", size),
            lookup_df,
            bin_cols,
            "inner",
            nulls_match=True,
        )

    def replicate_rows(df: DataFrame, has_extra_copy: Column) -> DataFrame:
        copies = col("least") + when(has_extra_copy, 1).otherwise(0)
        return df.select(inline(array_repeat("row", copies.cast("int"))))

    keyed_df = nest_input_columns(
        docs_df, "source", "text", _sampling_key().alias("draw")
    )
    mixed_df = replicate_rows(
        join_cutoffs(keyed_df).filter(~is_tied), col("draw") <= col("cut")
    )
    if (
        tied_keys_df := cutoffs_df.filter("parted").select(col("cut").alias("draw"))
    ).isEmpty():
        return mixed_df
    tied_df = join_cutoffs(
        lookup_join(
            keyed_df, broadcast_if_small(tied_keys_df.distinct()), ["draw"], "left_semi"
        )
    ).filter(is_tied)
    tied_df = materialize(
        tied_df.withColumn("block", hash_prefix_block(docs_df.sparkSession, text_hash))
    )
    ranked_df = ranked(
        tied_df, tied_df.groupBy(*bin_cols, "block").count(), bin_cols, [text_hash]
    )
    return mixed_df.union(replicate_rows(ranked_df, col("rank") < col("ups")))

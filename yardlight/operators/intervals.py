"""Build the intervals during which each key was open from a log of open and close events.

The log has the columns ``event_time``, ``event_id`` (the tie-breaker) and ``is_open`` (the event's
target state). Every key is initially closed.

Most keys are processed with a single window. That would put a hot key's entire history in one task, so long
logs are range-partitioned into slices of roughly equal size. Windows then run within each slice, and only one
summary row per slice is combined with the key's other slices.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from yardlight.operators.joins import broadcast_if_small, lookup_join
from yardlight.operators.ranking import top_per_key
from yardlight.session import materialize

EVENT_ORDER = ("event_time", "event_id")

# Keys with more events than this are sliced. Spark only pushes window limits of up to 1000 rows below the shuffle.
LONG_LOG = 999

EventTransform = Callable[[DataFrame, str], DataFrame]


def _event_order_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*EVENT_ORDER)


def _slice_order_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("_slice")


def _unsliced_changes(events: DataFrame, key: str) -> DataFrame:
    lagged = events.withColumn(
        "_was_open", lag("is_open", default=False).over(_event_order_window(key))
    )
    return lagged.filter(col("is_open") != col("_was_open")).drop("_was_open")


def _unsliced_intervals(events: DataFrame, key: str) -> DataFrame:
    window = _event_order_window(key)
    cols = {
        "interval_no": count_if("is_open").over(window).cast("int"),
        "closed_at": lead("event_time").over(window),
    }
    return _unsliced_changes(events, key).withColumns(cols).filter("is_open")


def _sliced_changes(events: DataFrame, key: str) -> DataFrame:
    # Range boundaries are sampled and can change on recomputation, so materialize the slices before using them.
    partitioned = events.distinct().repartitionByRange(key, *EVENT_ORDER)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))

    ends = sliced.groupBy(key, "_slice").agg(
        max_by("is_open", struct(*EVENT_ORDER)).alias("_ends_open")
    )
    starts = ends.select(
        key,
        "_slice",
        lag("_ends_open").over(_slice_order_window(key)).alias("_starts_open"),
    )
    was_open = coalesce(
        lag("is_open").over(_event_order_window(key, "_slice")),
        "_starts_open",
        lit(False),
    )
    lagged = sliced.join(
        starts.filter("_starts_open"), [key, "_slice"], "left"
    ).withColumn("_was_open", was_open)
    return lagged.filter(col("is_open") != col("_was_open")).select(*sliced.columns)


def _sliced_intervals(events: DataFrame, key: str) -> DataFrame:
    changes = materialize(_sliced_changes(events, key))
    open_counts = changes.groupBy(key, "_slice").agg(
        count_if("is_open").alias("_openings")
    )
    prior_open_count = F.sum("_openings").over(_slice_order_window(key)) - col(
        "_openings"
    )
    offsets = open_counts.withColumn("_earlier", prior_open_count).filter(
        col("_earlier") > 0
    )

    interval_no = coalesce("_earlier", lit(0)) + count_if("is_open").over(
        _event_order_window(key, "_slice")
    )
    numbered = changes.join(offsets, [key, "_slice"], "left").withColumn(
        "interval_no", interval_no.cast("int")
    )
    interval_window = Window.partitionBy(key, "interval_no").orderBy(desc("is_open"))
    return numbered.withColumn(
        "closed_at", lead("event_time").over(interval_window)
    ).filter("is_open")


def _dispatch_by_log_length(
    events: DataFrame, key: str, short_fn: EventTransform, long_fn: EventTransform
) -> DataFrame:
    """Apply one of two equivalent transforms to each key's log, depending on its length.

    The ``short_fn`` pass also detects hot keys, so a second pass runs only if there are any. Each task shuffles only
    the first ``LONG_LOG + 1`` events per key. Hot keys are forced open so that each produces a marker row.
    """
    is_long = col("_is_long")
    truncated = top_per_key(events, [key], EVENT_ORDER, LONG_LOG + 1, "_place")
    flagged = truncated.withColumn(
        "_is_long", count("*").over(Window.partitionBy(key)) > LONG_LOG
    ).drop("_place")
    results = materialize(
        short_fn(flagged.withColumn("is_open", col("is_open") | is_long), key)
    )
    short_results = results.filter(~is_long).drop("_is_long")
    hot_keys = results.filter(is_long).select(key)
    if hot_keys.isEmpty():
        return short_results
    hot_key_events = lookup_join(
        events, broadcast_if_small(hot_keys), [key], "left_semi", nulls_match=True
    )
    return short_results.union(
        long_fn(hot_key_events, key).select(*short_results.columns)
    )


def get_state_changes(events: DataFrame, key: str) -> DataFrame:
    """Return the events that open a closed key or close an open one. Duplicate rows count once."""
    return _dispatch_by_log_length(events, key, _unsliced_changes, _sliced_changes)


def build_open_intervals(events: DataFrame, key: str) -> DataFrame:
    """Return one row per interval with the opening event's columns, a 1-based ``interval_no`` and ``closed_at``."""
    return _dispatch_by_log_length(events, key, _unsliced_intervals, _sliced_intervals)

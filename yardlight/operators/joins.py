"""Joins that keep tasks balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
)

from yardlight.session import materialize

# Column counting the identical rows that a row represents, and its maximum when rows are distributed across tasks.
COPIES = "copies"
COPY_BLOCK_SIZE = 1000

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only when both sides of the join come directly from
    a shuffle. A table that was just grouped by the join key does not: Spark reuses its partitioning and
    one task gets the entire hot key. Null-safe equality partitions differently from the grouping, so the
    aggregated table is reshuffled and the skew join optimization still applies. Spark still broadcasts a table
    that turns out to be small at runtime.

    Apart from the join keys, the two sides must not share column names; ``where`` may reference either side.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    if not nulls_match:
        for key in keys:
            table = table.filter(isnotnull(key))
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Measure a materialized table and return whether it is small enough to broadcast."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized table and add a broadcast hint if it is small; otherwise joins to it shuffle.

    AQE would make the same choice, but only after shuffling the large side of the join.
    """
    return broadcast(df) if is_broadcastable(df) else df


def semi_join_keys(
    table: DataFrame, key: str, filter_df: DataFrame, filter_key: str | None = None
) -> DataFrame:
    """Return the rows of ``table`` whose ``key`` occurs in ``filter_df``, using null-safe equality.

    The distinct keys are materialized and broadcast if small, so selecting from a large table does not shuffle it.
    """
    keys = materialize(filter_df.select(col(filter_key or key).alias(key)).distinct())
    return lookup_join(
        table, broadcast_if_small(keys), [key], "left_semi", nulls_match=True
    )


def _copy_count(rows: DataFrame) -> Column:
    return col(COPIES) if COPIES in rows.columns else lit(1)


def skewed_left_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    where: Column | None = None,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Left join to a right side that is also skewed, keeping all matches. Expand the result with :func:`spell_out`.

    Spark cannot split skewed partitions on the right side of a left join. Identical right rows are therefore
    collapsed into one row for this join and any later ones, with their count in ``copies``.
    """
    right_counts = right.groupBy(*right.columns).agg(count("*").alias("_matches"))
    joined = lookup_join(rows, right_counts, keys, where=where, nulls_match=nulls_match)
    return joined.withColumn(
        COPIES, _copy_count(rows) * coalesce("_matches", lit(1))
    ).drop("_matches")


def _split_copy_blocks(rows: DataFrame) -> DataFrame:
    """Split each row into blocks of at most ``COPY_BLOCK_SIZE`` copies, with the block's offset in ``_before``."""
    copies = _copy_count(rows)
    blocks = rows.withColumn(
        "_before", explode(sequence(lit(0), copies - 1, lit(COPY_BLOCK_SIZE)))
    )
    return blocks.withColumn(
        COPIES, least(copies - col("_before"), lit(COPY_BLOCK_SIZE)).cast("int")
    )


def _explode_copy_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.withColumn("_copy", explode(array_repeat(lit(0), COPIES))).drop(
        COPIES, "_copy"
    )


def spell_out(rows: DataFrame, day: str | None = None) -> DataFrame:
    """Explode each row into ``copies`` rows. Without ``day`` this needs no shuffle, which suits an aggregation.

    With ``day``, rows are rebalanced before exploding, for writing to a table partitioned by that column. A small
    day goes to one task; a large day, or a row with many copies, is spread across multiple tasks.
    """
    blocks = _split_copy_blocks(rows)
    return _explode_copy_blocks(
        blocks.hint("rebalance", day, "_before") if day else blocks
    ).drop("_before")


def spell_out_in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Explode like :func:`spell_out`, then sort with one range shuffle that can split a row's copies across tasks."""
    partitioned = _explode_copy_blocks(_split_copy_blocks(rows)).repartitionByRange(
        *order, "_before"
    )
    return partitioned.sortWithinPartitions(*order).drop("_before")


def asof_join_forward(
    rows: DataFrame, schedule: DataFrame, keys: Sequence[str], start_col: str, day: str
) -> DataFrame:
    """As-of join each row to the ``schedule`` entry with the earliest ``day`` on or after its ``start_col``.

    ``schedule`` has one row per key and day, so each key's size is bounded by the number of days, and each row
    matches at most one entry.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    spans = schedule.withColumn("_previous_day", lag(day).over(window))
    start = col(start_col)
    previous_day = col("_previous_day")
    in_span = (start <= col(day)) & (previous_day.isNull() | (start > previous_day))
    return lookup_join(rows, spans, keys, where=in_span).drop("_previous_day")

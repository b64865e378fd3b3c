"""Select the top-ranked rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from yardlight.operators.joins import lookup_join


def asc_nulls_last(*names: str) -> list[Column]:
    """Return sort expressions for the standard tie-break order: ascending, nulls last."""
    return [F.asc_nulls_last(name) for name in names]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``), so a hot key shuffles
    only ``limit`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``. Null is treated as a regular key value."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def max_rows_per_key(df: DataFrame, keys: Sequence[str], measure: Column) -> DataFrame:
    """Return all rows tied for their key's maximum ``measure``, or all of a key's rows if it is always null.

    The number of ties is unbounded, and ``rank()`` would put them all in one task. The maximum is pre-aggregated
    and joined back instead.
    """
    with_measure = df.withColumn("_measure", measure)
    max_per_key = with_measure.groupBy(*keys).agg(F.max("_measure").alias("_measure"))
    return lookup_join(
        with_measure, max_per_key, [*keys, "_measure"], "left_semi", nulls_match=True
    ).drop("_measure")

"""Duplicate-key checks and table comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from yardlight.functions.branching import first_match, prepend_key_hash
from yardlight.functions.casts import safe_number

TOLERANCE = 1e-9
CHANGE_TYPES = ("added", "modified", "removed")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with multiple rows. ``distinct_rows`` is 1 for exact duplicates and higher for conflicts."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)


def compare_row_presence(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of two tables with the same columns, flagged ``in_left`` and ``in_right``."""
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        bool_or("_left").alias("in_left"), (~bool_and("_left")).alias("in_right")
    )


def overlap_counts(
    both_alias: str, left_only_alias: str, right_only_alias: str
) -> list[Column]:
    """Build aggregates for :func:`compare_row_presence` output: three aliased counts, then the Jaccard ``overlap``."""
    shared_count = count_if(col("in_left") & col("in_right"))
    return [
        shared_count.alias(both_alias),
        count_if(~col("in_right")).alias(left_only_alias),
        count_if(~col("in_left")).alias(right_only_alias),
        try_divide(shared_count, count("*")).alias("overlap"),
    ]


def change_type(
    old: Column, new: Column, old_number: Column, new_number: Column, tolerance: float
) -> Column:
    """Classify a change, or return null if unchanged. Numbers match within ``tolerance``; NaN matches any number."""
    abs_diff = nanvl(F.abs(old_number - new_number), lit(0.0))
    return first_match(
        [
            (old.isNull() & new.isNotNull(), "added"),
            (old.isNotNull() & new.isNull(), "removed"),
            (old.isNotNull() & coalesce(abs_diff > tolerance, old != new), "modified"),
        ]
    )


def _text_and_number(
    df: DataFrame, struct_col: str, name: str
) -> tuple[Column, Column]:
    """Return field ``name`` of ``struct_col`` as a string and as a number; both are null if ``df`` lacks the column."""
    if name not in df.columns:
        return lit(None).cast("string"), lit(None).cast("double")
    value = col(struct_col)[name]
    if isinstance(df.schema[name].dataType, NumericType | BooleanType):
        return value.cast("string"), value.cast("double")
    return value.cast("string"), safe_number(value.cast("string"))


def diff_tables(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per value that differs between two tables, matching rows on ``keys``.

    Each table is deduplicated to the first row per key, ordered by the ``first_by`` columns, which are not
    compared. Key matching is null-safe, a missing row or column is treated as null, and numeric strings are
    compared as numbers. Deduplication and matching share a single shuffle.
    """
    compare_cols = [
        name
        for name in dict.fromkeys(new.columns + old.columns)
        if name not in (*keys, *first_by)
    ]

    def pack_struct(df: DataFrame, side: str) -> DataFrame:
        value_cols = (name for name in compare_cols if name in df.columns)
        return df.select(*keys, struct(*first_by, *value_cols).alias(side))

    def diff_column(name: str) -> Column:
        before, old_number = _text_and_number(old, "old", name)
        after, new_number = _text_and_number(new, "new", name)
        diff_type = when(
            ~before.eqNullSafe(after),
            change_type(before, after, old_number, new_number, tolerance),
        )
        return struct(
            lit(name).alias("column_name"),
            diff_type.alias("change_type"),
            before.alias("old_value"),
            after.alias("new_value"),
        )

    combined = pack_struct(old, "old").unionByName(
        pack_struct(new, "new"), allowMissingColumns=True
    )
    pairs = combined.groupBy(*prepend_key_hash(*keys)).agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )
    return pairs.select(*keys, inline(array(*map(diff_column, compare_cols)))).filter(
        isnotnull("change_type")
    )

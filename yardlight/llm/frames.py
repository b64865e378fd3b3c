"""DataFrame utilities shared by multiple operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright, struct

from yardlight.session import resolve_output_folder


def nest_input_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``working_cols`` to avoid column name collisions."""
    return df.select(struct("*").alias("row"), *working_cols)


def unnest_input_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Reverse :func:`nest_input_columns` and append ``added_cols``, replacing input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, which uses less storage than a checkpoint."""
    path = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup when each query ends, instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def hash_prefix_block(spark: SparkSession, hash_col: Column) -> Column:
    """Return a 64-bit hash's prefix as an order-preserving block ID, wide enough to span all shuffle partitions."""
    prefix_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1
    return shiftright(hash_col, 64 - prefix_bits)


def ranked(
    df: DataFrame,
    block_counts_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``keys`` group without shuffling the whole group to a single task.

    Each group is partitioned by ``block`` and sorted by ``block``, then ``order``. ``block_counts_df`` holds the
    ``count`` for every key and block; its other columns are joined onto the result. Null keys form their own group.
    """
    block_key = struct(*keys, "block").alias("_place")
    block_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("block")
    ) - col("count")
    offsets_df = block_counts_df.select(
        "*", block_key, block_offset.alias("_earlier")
    ).drop(*keys, "block", "count")
    rank_in_block = row_number().over(Window.partitionBy("_place").orderBy(*order)) - 1
    joined_df = (
        df.select("*", block_key)
        .withColumn("rank", rank_in_block)
        .join(offsets_df, "_place")
    )
    return joined_df.withColumn("rank", col("rank") + col("_earlier")).drop(
        "_place", "_earlier"
    )

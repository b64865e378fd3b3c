"""Build small DataFrames from configuration or arguments without starting a Python worker."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from unions and joins."""
    return create_literal_df(spark, [], schema).limit(0)


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string accepted by the functions above."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)

"""Read tables using their declared schemas, regardless of the types stored upstream."""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from yardlight.errors import QUERY_ERRORS, has_error_condition
from yardlight.functions.times import to_utc_ntz

RETYPED_COL = "retyped_columns"


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``. Missing columns and failed casts become null.

    ``retyped_columns`` lists, alphabetically, the columns whose stored type differs from the declared type.
    """
    declared = dict(map(str.split, schema.split(",")))
    stored = {name.lower(): dtype for name, dtype in df.dtypes}

    def cast_column(name: str, data_type: str) -> Column | str:
        if stored.get(name) == data_type:
            return name
        value = col(name) if name in stored else lit(None)
        return (
            (to_utc_ntz(value) if stored.get(name) == "timestamp" else value)
            .try_cast(data_type)
            .alias(name)
        )

    retyped = sorted(
        name
        for name, data_type in declared.items()
        if stored.get(name, data_type) != data_type
    )
    return df.select(
        *(cast_column(*field) for field in declared.items()),
        lit(",".join(retyped)).alias(RETYPED_COL)
    )


def _read_schema_groups(
    spark: SparkSession, path: str, schema: str, files: list[str] | None = None
) -> Iterator[DataFrame]:
    """Yield one DataFrame per group of schema-compatible ``files`` (by default, all files under ``path``).

    Spark merges the file schemas on the executors. On a conflict, the file list is bisected. Types rarely change
    between deliveries and the paths sort chronologically, so a few splits are enough to isolate the changes.
    """

    def read_files(read_schema: StructType | str | None) -> DataFrame:
        options = {"basePath": path} if files else {}
        return spark.read.load(
            files or path, "parquet", read_schema, mergeSchema=True, **options
        )

    try:
        df = read_files(None)
    except QUERY_ERRORS as error:
        if has_error_condition(error, "UNABLE_TO_INFER_SCHEMA"):
            yield read_files(schema)
        elif has_error_condition(error, "CANNOT_MERGE_SCHEMAS"):
            file_paths = files or sorted(map(unquote, read_files(schema).inputFiles()))
            yield from _read_schema_groups(
                spark, path, schema, file_paths[: len(file_paths) // 2]
            )
            yield from _read_schema_groups(
                spark, path, schema, file_paths[len(file_paths) // 2 :]
            )
        else:
            raise
        return
    # Parquet stores zoned timestamps as UTC. Reading them as timestamp_ntz instead of casting allows filter pushdown.
    fields = [
        StructField(x.name, TimestampNTZType()) if x.dataType == TimestampType() else x
        for x in df.schema
    ]
    yield df if fields == df.schema.fields else read_files(StructType(fields))


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all Parquet files under ``path`` into one DataFrame, casting them with :func:`cast_to_schema`."""
    return reduce(
        DataFrame.union,
        (cast_to_schema(df, schema) for df in _read_schema_groups(spark, path, schema)),
    )

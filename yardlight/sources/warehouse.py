"""Readers for the source tables.

``data_dir`` is either a directory of Parquet files or folders named ``<table>.parquet``, or ``catalog:<database>`` for
the tables of a database in the session's catalog.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from yardlight.folder import Folder
from yardlight.sources.declared import RETYPED_COL, cast_to_schema, read_parquet
from yardlight.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


def _get_catalog_table_name(data_dir: str, name: str) -> str | None:
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        if data_dir.startswith(CATALOG_PREFIX)
        else None
    )


def _cast_to_source_schema(df: DataFrame, name: str) -> DataFrame:
    return (
        cast_to_schema(df, SCHEMAS[name]).drop(RETYPED_COL) if name in SCHEMAS else df
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists."""
    if catalog_table := _get_catalog_table_name(data_dir, name):
        return spark.catalog.tableExists(catalog_table)
    return Folder(spark, get_table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, casting it to its declared schema if it has one."""
    if catalog_table := _get_catalog_table_name(data_dir, name):
        return _cast_to_source_schema(spark.table(catalog_table), name)
    path = get_table_path(data_dir, name)
    return (
        read_parquet(spark, path, SCHEMAS[name]).drop(RETYPED_COL)
        if name in SCHEMAS
        else spark.read.parquet(path)
    )


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its ``delivery`` partition column (null if absent) and per-row ``retyped_columns``."""
    schema = f"delivery int, {SCHEMAS[name]}"
    if catalog_table := _get_catalog_table_name(data_dir, name):
        return cast_to_schema(spark.table(catalog_table), schema)
    return read_parquet(spark, get_table_path(data_dir, name), schema)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source table as files are added to it, oldest first."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    if catalog_table := _get_catalog_table_name(data_dir, name):
        return _cast_to_source_schema(reader.table(catalog_table), name)
    # The streaming reader rejects a single-file path, but accepts a glob that matches either a file or a folder.
    return reader.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, f"{{{name}}}"))


def references_table(sql: str, name: str) -> bool:
    """Return whether ``sql`` contains ``name`` as a whole word, ignoring case."""
    return re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE) is not None


def register_views(spark: SparkSession, data_dir: str, sql: str) -> None:
    """Register the source tables referenced in ``sql`` as temporary views."""
    for name in SCHEMAS:
        if references_table(sql, name) and table_exists(spark, data_dir, name):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)

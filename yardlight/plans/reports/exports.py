"""Read and diff report source exports. Each report has several numbered exports, with values stored as strings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, struct

from yardlight.errors import ConfigError
from yardlight.operators.comparison import TOLERANCE, diff_tables
from yardlight.operators.joins import broadcast_if_small
from yardlight.operators.ranking import top_per_key
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

EXPORT_KEY = ["report_id", "export_no"]
BUSINESS_KEY = ("year", "week", "grain", "node")


def get_latest_exports(export_rows: DataFrame) -> DataFrame:
    """Return the rows of each report's latest export."""
    latest_keys = export_rows.groupBy("report_id").agg(
        F.max("export_no").alias("export_no")
    )
    return export_rows.join(
        broadcast_if_small(materialize(latest_keys)), EXPORT_KEY, "left_semi"
    )


def read_csv_export(
    spark: SparkSession, path: str, *, verbatim: bool = False
) -> DataFrame:
    """Read a CSV file or folder with a header as report 0, with string columns. ``line_no`` records the row order.

    ``verbatim`` preserves quoted line breaks and distinguishes ``""`` from null, but reads each file in a single task.
    """
    verbatim_options = (
        {"multiLine": True, "nullValue": uuid.uuid4().hex} if verbatim else {}
    )
    export_rows = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, **verbatim_options
    )
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return export_rows.withColumns(
        {"report_id": lit(0).cast("long"), "line_no": sort_key}
    )


def read_exports(spark: SparkSession, data_dir: str, csv: str | None) -> DataFrame:
    """Read the ``csv`` export if given, otherwise each report's latest export from ``metric_rows``."""
    return (
        read_csv_export(spark, csv)
        if csv
        else get_latest_exports(read_table(spark, data_dir, "metric_rows"))
    )


def diff_exports(
    old: DataFrame, new: DataFrame, key: tuple[str, ...], tolerance: float
) -> DataFrame:
    """Return the values that differ between two exports of each report, using the first row for duplicate keys."""
    return diff_tables(old, new, ["report_id", *key], tolerance, first_by=["line_no"])


def diff_latest_exports(
    export_rows: DataFrame, key: tuple[str, ...], tolerance: float
) -> DataFrame:
    """Diff each report's two latest exports. Reports with only one export produce no rows."""
    latest_two = top_per_key(
        export_rows.select(*EXPORT_KEY).distinct(),
        ["report_id"],
        [desc("export_no")],
        2,
    )
    pairs = latest_two.groupBy("report_id").agg(
        F.min("export_no").alias("old"), F.max("export_no").alias("new")
    )
    pairs = broadcast_if_small(materialize(pairs.filter(col("old") < col("new"))))

    def select_version(version: str) -> DataFrame:
        export_keys = pairs.select("report_id", col(version).alias("export_no"))
        return export_rows.join(export_keys, EXPORT_KEY, "left_semi").drop("export_no")

    return diff_exports(select_version("old"), select_version("new"), key, tolerance)


def metric_export_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    key: tuple[str, ...] = BUSINESS_KEY,
    tolerance: float = TOLERANCE,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """List the values that were added, removed or modified between each report's two latest exports.

    Pass ``old`` and ``new`` to compare two CSV exports instead.
    """
    if old and new:
        return diff_exports(
            read_csv_export(spark, old), read_csv_export(spark, new), key, tolerance
        )
    if old or new:
        raise ConfigError("give both the old and the new export, or neither")
    return diff_latest_exports(
        read_table(spark, data_dir, "metric_rows"), key, tolerance
    )

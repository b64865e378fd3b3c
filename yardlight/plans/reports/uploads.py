"""Validate and parse user-uploaded CSV exports, whose schemas vary by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
)

from yardlight.config.reports import Report, load_report
from yardlight.functions.branching import first_match
from yardlight.functions.casts import safe_number
from yardlight.functions.text import (
    format_missing_names,
    blank_to_null,
    split_fields,
    split_lines,
)
from yardlight.sources.landing import repartition_lines, read_channel


def _split_header(files: DataFrame) -> DataFrame:
    """Split each upload into its ``header`` column names and its non-empty ``data`` lines."""
    header = split_fields(blank_to_null(get("lines", 0)), lit(","))
    return files.withColumn("lines", split_lines(coalesce("body", lit("")))).select(
        "file_id",
        coalesce(header, array()).alias("header"),
        array_remove(F.slice("lines", 2, array_size("lines")), "").alias("data"),
    )


def validate_uploads(files: DataFrame, report: Report) -> DataFrame:
    """Return each upload's validation status, missing required columns and data row count."""
    results = _split_header(files).select(
        "file_id",
        format_missing_names(lit(report.required_columns), col("header")).alias(
            "missing_columns"
        ),
        array_size("data").cast("long").alias("data_rows"),
    )
    status = first_match(
        [
            (col("missing_columns") != "", "schema_error"),
            (col("data_rows") == 0, "no_data"),
        ],
        "ok",
    )
    return results.select(
        "file_id", status.alias("status"), "missing_columns", "data_rows"
    )


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode each upload into data lines numbered from 0. An upload with no data yields a single null line."""
    return _split_header(files).select(
        "file_id", "header", posexplode_outer("data").alias("line_no", "line")
    )


def parse_upload_cells(files: DataFrame) -> DataFrame:
    """Parse uploads into spreadsheet cells below the header row, each typed as int, float, text or empty."""
    lines = repartition_lines(_explode_data_lines(files))
    fields = F.slice(
        split_fields(col("line"), lit(",")), 1, array_size("header")
    ).alias("field")
    cells = lines.filter(isnotnull("line")).select(
        "file_id",
        "line_no",
        posexplode(arrays_zip("header", fields)).alias("column_index", "cell"),
    )
    text = blank_to_null(col("cell.field"))
    number = col("cell_number")
    type_rules = [
        (isnull("cell_text"), "empty"),
        (number.isNull(), "text"),
        (number % 1 == 0, "int"),
    ]
    return cells.select(
        "file_id",
        (col("line_no") + 2).alias("row_no"),
        (col("column_index") + 1).alias("col_no"),
        col("cell.header").alias("column_name"),
        text.alias("cell_text"),
        safe_number(col("cell.field")).alias("cell_number"),
    ).withColumn("cell_kind", first_match(type_rules, "float"))


def metric_csv_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Validate uploaded exports against the report configuration without building or writing anything."""
    return validate_uploads(
        read_channel(spark, data_dir, "metric", landing), load_report(config)
    )


def metric_csv_cells(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Load uploaded exports with any schema as typed cells for a report's raw data sheet."""
    return parse_upload_cells(read_channel(spark, data_dir, "metric", landing))

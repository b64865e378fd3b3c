"""Inspect carrier files in the landing zone without ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.functions.branching import first_match
from yardlight.functions.text import format_missing_names
from yardlight.sources.feeds import (
    LOAD_COLUMNS,
    TEXT_COLUMNS,
    build_feed_normalizers,
    normalize_lines,
    parse_loads,
    extract_text_fields,
    with_header_columns,
)
from yardlight.sources.landing import deduplicate_files, read_channel


def summarize_files(files: DataFrame, carriers: CarrierConfig) -> DataFrame:
    """Return each file's outcome and, for valid files, the accepted and rejected line counts and missing columns."""
    missing_columns = format_missing_names(col("expected"), col("header")).alias(
        "missing_columns"
    )
    lines = extract_text_fields(
        with_header_columns(files, carriers), missing_columns, keep_empty_files=True
    )
    line_counts = (
        normalize_lines(lines, build_feed_normalizers(carriers))
        .groupBy("file_id", col("carrier_code").alias("sender"), "missing_columns")
        .agg(
            (count("line_no") - count("reject_reason")).alias("accepted_rows"),
            count("reject_reason").alias("rejected_rows"),
        )
    )
    outcome_rules = [
        (isnull("file_name"), "duplicate_name"),
        (~col("sender").isin(*carriers.feeds), "unknown_carrier"),
        (isnull("missing_columns"), "no_header"),
    ]
    is_valid = col("outcome") == "ok"
    detail_columns = ("accepted_rows", "rejected_rows", "missing_columns")
    return (
        line_counts.join(
            deduplicate_files(files).select("file_id", "file_name"), "file_id", "left"
        )
        .withColumn("outcome", first_match(outcome_rules, "ok"))
        .select(
            "file_id",
            "sender",
            "outcome",
            *(when(is_valid, col(name)).alias(name) for name in detail_columns)
        )
    )


def carrier_feed_read(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Read all carrier files into one table of text fields, handling different delimiters and title lines."""
    files = read_channel(spark, data_dir, "feed", landing)
    lines = extract_text_fields(with_header_columns(files, load_carriers(config)))
    return lines.select("file_id", "line_no", "carrier_code", *TEXT_COLUMNS)


def carrier_feed_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Normalize carrier file lines to the common load schema, flagging those with unparseable dates."""
    loads = parse_loads(
        read_channel(spark, data_dir, "feed", landing), load_carriers(config)
    )
    return loads.select(
        "file_id",
        "line_no",
        *LOAD_COLUMNS,
        isnotnull("reject_reason").alias("rejected")
    )


def carrier_feed_file_report(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Report on every carrier file to detect schema drift and malformed files."""
    return summarize_files(
        read_channel(spark, data_dir, "feed", landing), load_carriers(config)
    )

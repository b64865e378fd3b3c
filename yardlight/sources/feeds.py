"""Parse carriers' delimited load reports from text and normalise them to a common load schema.

Line splitting and header detection run in the task that read the file. The lines are then repartitioned for parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    to_date,
    transform,
    when,
)

from yardlight.config.carriers import FEED_FIELDS, CarrierConfig, FeedConfig
from yardlight.functions.branching import evaluate_once, map_lookup
from yardlight.functions.casts import parse_date
from yardlight.functions.freight import AT_DESTINATION, IN_TRANSIT, facility_code
from yardlight.functions.text import blank_to_null, split_fields, split_lines, strip
from yardlight.sources.landing import repartition_lines

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
TEXT_COLUMNS = tuple(f"{field}_text" for field in FEED_FIELDS)
LOAD_COLUMNS = (
    "load_id",
    "carrier_code",
    "trailer_id",
    "origin_facility",
    "raw_destination",
    "next_facility",
    "pickup_date",
    "delivery_date",
    "current_stage",
    "load_date",
)

# Carrier-specific overrides for load columns, as expressions over TEXT_COLUMNS.
Normalizer = Mapping[str, Column]


def with_header_columns(files_df: DataFrame, carriers: CarrierConfig) -> DataFrame:
    """Add each file's ``lines``, ``header``, header line number (``header_no``) and ``expected`` column names.

    The header is the first line that contains the sender's load column. It is null if no line matches or the
    sender is not configured.
    """
    feeds = carriers.feeds.items()
    expected_headers = {
        code: lit([feed.headers[field] for field in FEED_FIELDS])
        for code, feed in feeds
    }
    body = col("body")
    delimiter = col("delimiter")
    load_header = get("expected", 0)

    def is_header(line: Column) -> Column:
        return line.contains(load_header) & array_contains(
            split_fields(line, delimiter), load_header
        )

    return (
        files_df.withColumns(
            {
                "delimiter": map_lookup(
                    "sender", {code: feed.delimiter for code, feed in feeds}
                ),
                "expected": map_lookup("sender", expected_headers),
                "lines": split_lines(
                    substr(body, when(body.startswith(BYTE_ORDER_MARK), 2).otherwise(1))
                ),
            }
        )
        .withColumn(
            "header_no", array_position(transform("lines", is_header), True).cast("int")
        )
        .withColumn(
            "header", split_fields(get("lines", col("header_no") - 1), delimiter)
        )
    )


def extract_text_fields(
    files_df: DataFrame, *file_columns: str | Column, keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per non-empty line after the header, extracting the eight fields by header name.

    With ``keep_empty_files``, a file with no data lines produces one row with a null ``line_no``.
    """
    header_no = col("header_no")
    numbered = transform(
        "lines",
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    data_lines = F.filter(
        numbered, lambda entry: (entry["line_no"] > header_no) & (entry["line"] != "")
    )
    indexes = transform(
        "expected", lambda name: array_position("header", name).cast("int") - 1
    )
    per_file_df = files_df.select(
        *file_columns,
        "file_id",
        "landed_at",
        col("sender").alias("carrier_code"),
        "delimiter",
        indexes.alias("indexes"),
        when(header_no > 0, data_lines).alias("data"),
    )
    lines_df = repartition_lines(
        per_file_df.select("*", inline_outer("data")).drop("data")
    )
    if not keep_empty_files:
        lines_df = lines_df.filter(isnotnull("line_no"))
    text_cols = {
        name: blank_to_null(get("fields", get("indexes", i)))
        for i, name in enumerate(TEXT_COLUMNS)
    }
    return (
        lines_df.withColumn(
            "fields", evaluate_once(split_fields(col("line"), col("delimiter")))
        )
        .withColumns(text_cols)
        .drop("delimiter", "indexes", "line", "fields")
    )


def build_feed_normalizer(feed: FeedConfig) -> Normalizer:
    """Build a normaliser from a carrier's feed configuration."""
    return {
        "pickup_date": parse_date(col("pickup_text"), feed.date_format),
        "delivery_date": parse_date(col("delivery_text"), feed.date_format),
        **{name: F.expr(rule) for name, rule in feed.rules.items()},
    }


def build_feed_normalizers(carriers: CarrierConfig) -> dict[str, Normalizer]:
    """Build a normaliser for each configured feed, keyed by carrier code."""
    return {code: build_feed_normalizer(feed) for code, feed in carriers.feeds.items()}


def normalize_lines(
    lines_df: DataFrame, normalizers: Mapping[str, Normalizer]
) -> DataFrame:
    """Add the load columns derived from the text fields, and a ``reject_reason`` for unparseable dates."""
    default_exprs = {
        "load_id": coalesce(strip(col("load_text")), lit("")),
        "trailer_id": coalesce(strip(col("trailer_text")), lit("")),
        "origin_facility": facility_code(col("origin_text")),
        "raw_destination": facility_code(col("destination_text")),
        "next_facility": facility_code(col("next_stop_text")),
        "pickup_date": lit(None).cast("date"),
        "delivery_date": lit(None).cast("date"),
        # A load with a next run is still between legs, even if it has a destination.
        "current_stage": when(isnotnull("next_run_text"), IN_TRANSIT).otherwise(
            AT_DESTINATION
        ),
        "load_date": to_date("landed_at"),
    }
    load_exprs = {
        name: map_lookup(
            "carrier_code",
            {code: cols[name] for code, cols in normalizers.items() if name in cols},
            expr,
        )
        for name, expr in default_exprs.items()
    }
    reject_reasons = [
        when(
            isnotnull(f"{name}_text") & isnull(f"{name}_date"),
            f"unreadable {name} date",
        )
        for name in ("pickup", "delivery")
    ]
    load_struct = evaluate_once(
        struct(*(expr.alias(name) for name, expr in load_exprs.items()))
    )
    return (
        lines_df.withColumn("record", load_struct)
        .select(*lines_df.columns, "record.*")
        .withColumn("reject_reason", coalesce(*reject_reasons))
    )


def parse_loads(df: DataFrame, carriers: CarrierConfig) -> DataFrame:
    """Parse feed files into one row per data line, with its text fields, load columns and ``reject_reason``."""
    return normalize_lines(
        extract_text_fields(with_header_columns(df, carriers)),
        build_feed_normalizers(carriers),
    )

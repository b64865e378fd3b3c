"""Landing zone readers that return one row per file, with the full file contents in ``body``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    element_at,
    floor,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    lit,
    make_valid_utf8,
    schema_of_variant,
    split,
    to_date,
    when,
    xxhash64,
)

from yardlight.functions.branching import evaluate_once
from yardlight.functions.times import in_date_range, to_utc_ntz
from yardlight.operators.joins import broadcast_if_small
from yardlight.operators.ranking import first_per_key
from yardlight.session import materialize
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table, stream_table

ARRIVAL_ORDER = ("landed_at", "file_id")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Number of consecutive lines of a delimited file that are parsed by the same task.
LINES_PER_CHUNK = 256

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_channel(
    spark: SparkSession, data_dir: str, channel: str, landing_dir: str | None = None
) -> DataFrame:
    """Read a channel's files from the ``landed_files`` table, or from ``landing_dir`` if given."""
    if landing_dir:
        return _to_landed_files(
            spark.read.load(landing_dir, "binaryFile", recursiveFileLookup=True),
            channel,
        )
    return read_table(spark, data_dir, "landed_files").filter(col("channel") == channel)


def stream_channel(
    spark: SparkSession,
    data_dir: str,
    channel: str,
    files_per_batch: int | None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream a channel's files from the ``landed_files`` table, or from ``landing_dir`` if given.

    A file stream never reprocesses a path, so every file delivered to that directory needs a unique name.
    """
    if landing_dir:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        df = spark.readStream.load(
            landing_dir,
            "binaryFile",
            BINARY_FILE_SCHEMA,
            recursiveFileLookup=True,
            **options,
        )
        return _to_landed_files(df, channel)
    return stream_table(spark, data_dir, "landed_files", files_per_batch).filter(
        col("channel") == channel
    )


def repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Repartition evenly by ``file_id`` and ``line_no`` chunk. Parsing a line costs far more than shuffling it."""
    return lines_df.repartition("file_id", floor(col("line_no") / LINES_PER_CHUNK))


def _to_landed_files(files_df: DataFrame, channel: str) -> DataFrame:
    """Convert files laid out as ``<folder>/<sender>/<file name>`` to the ``landed_files`` schema.

    ``landed_at`` is the modification time. ``file_id`` is a hash of the path, modification time and length, so a file
    overwritten under the same name counts as a new delivery.
    """
    path_parts = split("path", "/")
    sender = element_at(path_parts, -2)
    file_name = element_at(path_parts, -1)
    return files_df.select(
        xxhash64("path", "modificationTime", "length").alias("file_id"),
        lit(channel).alias("channel"),
        sender.alias("sender"),
        file_name.alias("file_name"),
        to_utc_ntz(col("modificationTime")).alias("landed_at"),
        lit(200 if channel == "api" else None).cast("int").alias("http_status"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Return the earliest file per file name, without its body. Later files with the same name are re-sends."""
    return first_per_key(
        files_df.select("file_name", "sender", *ARRIVAL_ORDER),
        ["file_name"],
        ARRIVAL_ORDER,
    )


def filter_unprocessed_files(files_df: DataFrame, processed_table: Table) -> DataFrame:
    """Return the files whose ``file_id`` is not in ``processed_table``.

    Pending ids are resolved first to avoid reading or shuffling the bodies of older files.
    """
    if not processed_table.exists:
        return files_df
    pending_df = materialize(
        processed_table.absent(files_df.select(*ARRIVAL_ORDER), ["file_id"])
    )
    (earliest_date,) = pending_df.agg(to_date(F.min("landed_at"))).first()
    recent_df = files_df.filter(in_date_range(col("landed_at"), earliest_date, None))
    return recent_df.join(
        broadcast_if_small(pending_df.select("file_id")), "file_id", "left_semi"
    )


def with_json_array(
    files_df: DataFrame, col_name: str, text: Column, element_type: str
) -> DataFrame:
    """Add ``col_name`` by parsing ``text``. It is null unless the whole text is one JSON array of ``element_type``.

    Spark's parser stops after the first value and would accept ``[1] junk``. The text is therefore parsed once inside
    braces and once inside brackets. Trailing content can close one of these wrappers, but never both.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return _with_first_json_array(
        files_df, col_name, when(is_single_value, text), element_type
    )


def _with_first_json_array(
    files_df: DataFrame, col_name: str, text: Column, element_type: str
) -> DataFrame:
    envelope = concat(lit('{"values":'), text, lit("}"))
    parsed = from_json(
        envelope, f"values array<{element_type}>, corrupt string", STRICT_JSON_OPTIONS
    )
    valid_array = when(col(col_name)["corrupt"].isNull(), col(col_name)["values"])
    return files_df.withColumn(col_name, evaluate_once(parsed)).withColumn(
        col_name, valid_array
    )


def with_json_rows(files_df: DataFrame) -> DataFrame:
    """Add ``rows`` by parsing the body as a JSON array of arrays with string cells. Any other body gives null."""
    parsed_df = with_json_array(files_df, "rows", col("body"), "array<string>")
    return parsed_df.withColumn("rows", when(forall("rows", isnotnull), col("rows")))


def with_typed_json_rows(files_df: DataFrame) -> DataFrame:
    """Like :func:`with_json_rows`, but each row is a struct of its cells as strings (``texts``) and ``variants``."""
    typed_df = _with_first_json_array(
        with_json_rows(files_df), "variants", col("body"), "array<variant>"
    )
    return typed_df.withColumn(
        "rows", arrays_zip(col("rows").alias("texts"), "variants")
    ).drop("variants")


def get_json_number(row: Column, index: Column | int) -> Column:
    """Return a typed row's cell at the zero-based ``index`` as a double, or null if it is not a JSON number."""
    is_number = schema_of_variant(get(row["variants"], index)).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return when(is_number, get(row["texts"], index).try_cast("double"))

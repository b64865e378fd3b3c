"""Dashboard datasets: JSON arrays of rows, the first of which is the header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    desc,
    get,
    lit,
    posexplode,
    when,
)

from yardlight.functions.branching import first_match
from yardlight.functions.casts import safe_number
from yardlight.operators.ranking import first_per_key, top_per_key
from yardlight.session import materialize
from yardlight.sources.landing import (
    ARRIVAL_ORDER,
    get_json_number,
    read_channel,
    with_json_rows,
    with_typed_json_rows,
)

TOP_ROWS = 10


def describe_datasets(files: DataFrame) -> DataFrame:
    """Return each file's status and row and column counts, flagging the latest valid file per dashboard."""
    has_data = array_size("rows") > 1
    file_stats = materialize(
        with_json_rows(files).select(
            "file_id",
            col("sender").alias("dashboard"),
            first_match([(has_data, "ok"), (~has_data, "no_data")], "ignored").alias(
                "status"
            ),
            when(has_data, array_size("rows") - 1).cast("long").alias("row_count"),
            when(has_data, array_size(get("rows", 0)))
            .cast("long")
            .alias("column_count"),
            "landed_at",
        )
    )
    latest_files = first_per_key(
        file_stats.filter(col("status") == "ok"),
        ["dashboard"],
        [*map(desc, ARRIVAL_ORDER)],
    )
    current_flags = latest_files.select("file_id", lit(True).alias("is_current"))
    return (
        file_stats.drop("landed_at")
        .join(current_flags, "file_id", "left")
        .fillna(False)
    )


def _extract_data_rows(
    datasets: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Explode the data rows into ``row`` and ``row_no``, with each of ``columns`` holding its index in the header.

    A name missing from the header falls back to its position in ``columns``.
    """
    index_columns = []
    for default_index, name in enumerate(columns):
        header_position = array_position(header, name).cast("int")
        index_columns.append(
            when(header_position > 0, header_position - 1)
            .otherwise(default_index)
            .alias(name)
        )
    indexed = datasets.select("file_id", "rows", *index_columns)
    return indexed.select(
        "file_id", *columns, posexplode("rows").alias("row_no", "row")
    ).filter(col("row_no") > 0)


def _top_rows_per_file(rows: DataFrame, text_values: Column, measure: str) -> DataFrame:
    """Return each file's top rows by ``measure``. Nulls rank as 0, and ties keep their order in the file."""
    parsed = rows.withColumns(
        {
            "facility": get(text_values, "facility"),
            measure: safe_number(get(text_values, measure)),
        }
    )
    order_by = [coalesce(measure, lit(0.0)).desc(), "row_no"]
    return top_per_key(parsed, ["file_id"], order_by, TOP_ROWS).select(
        "file_id", "position", "facility", measure
    )


def top_forecasts(files: DataFrame) -> DataFrame:
    """Return the facilities with the highest current-week forecast in each forecast file."""
    datasets = with_typed_json_rows(files.filter(col("sender") == "forecast"))
    rows = _extract_data_rows(
        datasets,
        get("rows", 0)["texts"],
        ["facility", "forecast_p50", "weeks_from_now"],
    )
    current_week_rows = rows.filter(
        get_json_number(col("row"), col("weeks_from_now")) == 0
    )
    return _top_rows_per_file(current_week_rows, col("row.texts"), "forecast_p50")


def top_delays(files: DataFrame) -> DataFrame:
    """Return the facilities with the highest push delay in each delay file."""
    datasets = with_json_rows(files.filter(col("sender") == "delay"))
    return _top_rows_per_file(
        _extract_data_rows(datasets, get("rows", 0), ["facility", "push_delay"]),
        col("row"),
        "push_delay",
    )


def dashboard_dataset_load(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Load the dashboard files and report their shapes and which are current, marking corrupt files as ignored."""
    return describe_datasets(read_channel(spark, data_dir, "dashboard", landing))


def dashboard_highest_forecasts(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Return the top ten facilities by current-week forecast from each forecast dataset."""
    return top_forecasts(read_channel(spark, data_dir, "dashboard", landing))


def dashboard_highest_delays(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Return the top ten facilities by push delay from each delay dataset."""
    return top_delays(read_channel(spark, data_dir, "dashboard", landing))

"""Equipment positions, derived from a table with many state updates per unit and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    struct,
    to_date,
)

from yardlight.functions.branching import prepend_key_hash, nulls_last_sort_key
from yardlight.functions.freight import equipment_owner, is_trailer
from yardlight.functions.text import equals_ignore_case
from yardlight.functions.times import day_start, descending_time_key
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.sources.warehouse import read_table

STATE_COLUMNS = (
    "equipment_visit_id",
    "appointment_id",
    "yard_building_codes",
    "is_empty",
    "visit_reason",
    "location_code",
)
POSITION_COLUMNS = ("snapshot_date", "trailer_id", "owner", *STATE_COLUMNS)


def filter_latest_day(updates: DataFrame) -> DataFrame:
    """Filter updates to the latest day with data. The lower bound is a scalar subquery, so it is pushed to the scan."""
    latest_day_start = updates.agg(
        day_start(to_date(F.max("updated_timestamp")))
    ).scalar()
    return updates.filter(col("updated_timestamp") >= latest_day_start)


def get_trailer_updates(updates: DataFrame) -> DataFrame:
    """Return timestamped trailer updates with the resolved owner and the reporting mark (raw owner plus ID)."""
    return updates.filter(
        isnotnull("updated_timestamp") & is_trailer(col("asset_type"))
    ).select(
        to_date("updated_timestamp").alias("snapshot_date"),
        col("equipment_id").alias("trailer_id"),
        equipment_owner(col("owner"), col("operator")).alias("owner"),
        *STATE_COLUMNS,
        "updated_timestamp",
        concat("owner", "equipment_id").alias("mark"),
    )


def _latest_per_unit_and_day(
    trailer_updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    order_by = [
        desc("updated_timestamp"),
        *asc_nulls_last("trailer_id", "owner", *STATE_COLUMNS),
    ]
    return first_per_key(
        trailer_updates, prepend_key_hash(*key_cols, "snapshot_date"), order_by
    ).drop("mark")


def positions_by_mark(updates: DataFrame) -> DataFrame:
    """Return the latest state per trailer and day, keyed by the concatenated owner and ID.

    This deduplicates marks that were split into owner and ID at the wrong character, but collapses all trailers
    with a null owner or ID into one row per day.
    """
    return _latest_per_unit_and_day(get_trailer_updates(updates), ["mark"])


def positions_by_owner_and_id(updates: DataFrame) -> DataFrame:
    """Return the latest state per trailer ID, owner and day. Null IDs are dropped; null owners are kept."""
    return _latest_per_unit_and_day(
        get_trailer_updates(updates).filter(isnotnull("trailer_id")),
        ["trailer_id", "owner"],
    )


def count_inventory(updates: DataFrame) -> DataFrame:
    """Count units per yard and day, assigning each unit to the yard in its last update of the day."""
    sortable_state = struct(
        descending_time_key(col("updated_timestamp")),
        *nulls_last_sort_key("yard_building_codes"),
        *nulls_last_sort_key("is_empty"),
    )
    latest_states = (
        updates.filter(isnotnull("equipment_id") & isnotnull("updated_timestamp"))
        .withColumn("snapshot_date", to_date("updated_timestamp"))
        .groupBy(*prepend_key_hash("equipment_id", "owner", "snapshot_date"))
        .agg(F.min(sortable_state).alias("last"), count("*").alias("updates"))
    )
    return latest_states.groupBy("snapshot_date", "last.yard_building_codes").agg(
        count("*").alias("units"),
        count_if(equals_ignore_case(col("last.is_empty"), "true")).alias("empty_units"),
        F.sum("updates").alias("source_rows"),
    )


def yard_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the most recent day's yard updates to the latest state of each trailer."""
    return positions_by_mark(
        filter_latest_day(read_table(spark, data_dir, "yard_snapshot_raw"))
    ).select(*POSITION_COLUMNS)


def yard_daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment per yard and day without double-counting units that have multiple updates."""
    return count_inventory(read_table(spark, data_dir, "yard_snapshot_raw"))

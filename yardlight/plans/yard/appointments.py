"""Dock appointments, ingested as versioned rows of unvalidated strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
)

from yardlight.functions.casts import safe_decimal, safe_int, safe_timestamp
from yardlight.functions.freight import ACTIVE_STATUSES
from yardlight.operators.joins import semi_join_keys
from yardlight.operators.ranking import asc_nulls_last, first_per_key, max_rows_per_key
from yardlight.session import materialize
from yardlight.sources.declared import RETYPED_COL
from yardlight.sources.warehouse import read_deliveries, read_table

CONVERSIONS = {
    "unit_count": safe_int,
    "record_version": safe_decimal,
    "creation_datetime": safe_timestamp,
    "arrival_datetime": safe_timestamp,
}


def _convert_column(name: str) -> Column:
    return CONVERSIONS[name](col(name))


def get_current_appointments(versions: DataFrame) -> DataFrame:
    """Return the latest version of each appointment with typed columns, keeping all ties."""
    return max_rows_per_key(
        versions, ["appointment_id"], _convert_column("record_version")
    ).select(
        "appointment_id",
        "facility_code",
        "carrier_code",
        "trailer_id",
        "status",
        _convert_column("unit_count").alias("unit_count"),
        _convert_column("arrival_datetime").alias("arrival_datetime"),
        _convert_column("creation_datetime").alias("created_at"),
        "scheduled_datetime",
        "checkin_datetime",
    )


def filter_active_appointments(appointments: DataFrame) -> DataFrame:
    """Keep appointments that have a trailer ID and an active status."""
    return appointments.filter(
        isnotnull("trailer_id") & col("status").isin(*ACTIVE_STATUSES)
    )


def prune_versions_to_positions(positions: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter appointment versions to those relevant to ``positions`` and materialize the result.

    All versions of an appointment are kept if a position references it, or if any active version matches a
    position's trailer. The history is scanned twice: once for the IDs (three columns only) and once for the versions.
    """
    trailer_matches = semi_join_keys(
        filter_active_appointments(versions), "trailer_id", positions
    )
    appointment_ids = positions.select("appointment_id").union(
        trailer_matches.select("appointment_id")
    )
    return materialize(semi_join_keys(versions, "appointment_id", appointment_ids))


def filter_booked_appointments(current: DataFrame) -> DataFrame:
    """Keep appointments that occupy a dock slot: not cancelled, with an ID, a facility and a scheduled time."""
    is_scheduled = (
        isnotnull("appointment_id")
        & isnotnull("facility_code")
        & isnotnull("scheduled_datetime")
    )
    return current.filter(is_scheduled & ~col("status").eqNullSafe("CANCELLED"))


def get_fallback_appointments(current: DataFrame) -> DataFrame:
    """Return each trailer's most recently created active appointment."""
    tiebreakers = asc_nulls_last(
        "appointment_id", "facility_code", "status", "unit_count", "carrier_code"
    )
    return first_per_key(
        filter_active_appointments(current),
        ["trailer_id"],
        [desc_nulls_last("created_at"), *tiebreakers],
    ).select(
        "trailer_id",
        "appointment_id",
        "facility_code",
        "status",
        "unit_count",
        "carrier_code",
        "created_at",
    )


def audit_conversions(versions: DataFrame) -> DataFrame:
    """Count null, empty, valid and invalid values per creation date and converted column."""

    def count_cast_outcomes(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("null_values"),
            count_if(col(name) == "").alias("empty_values"),
            count(_convert_column(name)).alias("valid_values"),
        )

    daily_counts = versions.groupBy(
        to_date(_convert_column("creation_datetime")).alias("created_date")
    ).agg(
        count("*").alias("rows"),
        array(*map(count_cast_outcomes, CONVERSIONS)).alias("tallies"),
    )
    return (
        daily_counts.select("created_date", "rows", inline("tallies"))
        .withColumn(
            "invalid_values", expr("rows - null_values - empty_values - valid_values")
        )
        .drop("rows")
    )


def appointment_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each appointment and safely cast its string columns."""
    current = get_current_appointments(
        read_table(spark, data_dir, "inbound_appointments")
    )
    return current.drop("scheduled_datetime", "checkin_datetime")


def trailer_fallback_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trailer's fallback appointment, used when its yard position has no appointment ID."""
    return get_fallback_appointments(
        get_current_appointments(read_table(spark, data_dir, "inbound_appointments"))
    )


def appointment_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that safe casts turn into null, to detect silent upstream changes."""
    return audit_conversions(read_table(spark, data_dir, "inbound_appointments"))


def appointment_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load appointment deliveries into one table, tolerating schema drift and listing columns whose type changed."""
    deliveries = read_deliveries(spark, data_dir, "inbound_appointments")
    return deliveries.select(
        *deliveries.drop(RETYPED_COL).columns,
        _convert_column("unit_count").alias("units"),
        RETYPED_COL
    )

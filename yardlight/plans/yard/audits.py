"""Yard data quality audits: late events, invalid visit sequences and defects in the established snapshot logic."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    to_date,
)

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import first_match
from yardlight.functions.times import hours_between, week_start
from yardlight.operators.comparison import overlap_counts
from yardlight.plans.yard.inputs import YardSources
from yardlight.plans.yard.snapshot import (
    SNAPSHOT_KEY,
    corrected_snapshot,
    live_snapshot,
)
from yardlight.plans.yard.visits import (
    CHECK_IN,
    EXIT_EVENT_TYPES,
    WINDOW_DAYS,
    event_time_if_type,
)
from yardlight.sources.warehouse import read_table

# Maximum delay per band, matching the cutoffs of the hourly snapshot, the daily jobs and the streaming jobs.
DELAY_BANDS = {
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_window": timedelta(days=WINDOW_DAYS),
}


def count_events_by_delay(events: DataFrame) -> DataFrame:
    """Count gate events per received date and delay band. Each event falls into exactly one band."""
    event_time = col("event_time")
    received_at = col("received_at")
    band_rules = [
        (received_at <= event_time + lit(delay), band)
        for band, delay in DELAY_BANDS.items()
    ]
    banded = events.withColumn(
        "band", first_match([(event_time.isNull(), "undated"), *band_rules], "too_late")
    )
    return banded.groupBy(to_date(received_at).alias("received_date")).agg(
        count("*").alias("events"),
        *(
            count_if(col("band") == band).alias(band)
            for band in (*DELAY_BANDS, "too_late", "undated")
        ),
        F.max(hours_between(event_time, received_at)).alias("max_delay_hours"),
    )


def _has_multiple_values(column: Column) -> Column:
    """Check whether a group has more than one distinct non-null value, without collecting a set."""
    return F.min(column) != F.max(column)


def audit_visits(events: DataFrame) -> DataFrame:
    """Count total visits and visits with each anomaly, grouped by the week of their first event."""
    event_time = col("event_time")
    checkin = event_time_if_type(CHECK_IN)
    checkout = event_time_if_type(*EXIT_EVENT_TYPES)
    checks = {
        "without_checkin": count(checkin) == 0,
        "without_checkout": count(checkout) == 0,
        "checked_in_twice": _has_multiple_values(checkin),
        "left_before_arriving": F.max(checkout) < F.min(checkin),
        # A null equipment number gets its own lifecycle, so wrap it in a struct to count it as a distinct value.
        "several_numbers": _has_multiple_values(struct("equipment_number")),
        "several_facilities": _has_multiple_values(col("facility_code")),
    }
    visits = (
        events.filter(isnotnull("equipment_visit_id") & event_time.isNotNull())
        .groupBy("equipment_visit_id")
        .agg(
            week_start(F.min(event_time)).alias("week_start"),
            *(check.alias(name) for name, check in checks.items()),
        )
    )
    return visits.groupBy("week_start").agg(
        count("*").alias("visits"), *(count_if(name).alias(name) for name in checks)
    )


def compare_snapshots(established: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare two snapshots per facility by row count, inbound count and trailer overlap."""
    combined = established.withColumn("is_new", lit(False)).unionByName(
        corrected.withColumn("is_new", lit(True))
    )
    is_old = ~col("is_new")
    is_new = col("is_new")
    is_inbound = col("inbound_check") == 1
    count_conditions = {
        "established_rows": is_old,
        "corrected_rows": is_new,
        "established_inbound": is_old & is_inbound,
        "corrected_inbound": is_new & is_inbound,
    }
    trailers = combined.groupBy(*SNAPSHOT_KEY).agg(
        bool_or(is_old).alias("in_left"),
        bool_or(is_new).alias("in_right"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    return trailers.groupBy("facility_code").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        *overlap_counts("both_trailers", "established_only", "corrected_only"),
    )


def gate_event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gate event lateness by day, showing how many events the hourly, daily and streaming jobs miss."""
    return count_events_by_delay(read_table(spark, data_dir, "yard_gate_events"))


def visit_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits whose gate events cause missing or negative dwell times or duplicate snapshot rows."""
    return audit_visits(read_table(spark, data_dir, "yard_gate_events"))


def snapshot_parallel_run(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Show how each facility's metrics would change after cutover to the corrected snapshot."""
    sources = YardSources.read(spark, data_dir)
    return compare_snapshots(
        live_snapshot(sources, as_of), corrected_snapshot(sources, as_of)
    )

"""Trailer visits, reconstructed from the gate system's event log."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    date_add,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import nulls_last_sort_key
from yardlight.functions.freight import HOME_REGION, YARD_TIME_ZONE
from yardlight.functions.times import (
    hours_between,
    timestamp_ntz_literal,
    is_on_any_date,
    utc_to_local,
)
from yardlight.sources.warehouse import read_table

VISIT_KEY = ("equipment_visit_id", "equipment_number")
WINDOW_DAYS = 8

# A day closes at 23:59:59. This is the sub-second remainder, which belongs to the next day's close.
AFTER_CLOSE = timedelta(seconds=1) - timedelta.resolution

# Gate event types that start a visit, end it, and record a move within the yard.
CHECK_IN = "CHECK_IN"
EXIT_EVENT_TYPES = ("CHECK_OUT", "REMOVE_EQUIPMENT")
MOVE = "LOCATION_AUDIT"


def is_event_type(*event_types: str) -> Column:
    """Return whether a gate event's type is in ``event_types`` (case-sensitive)."""
    return col("event_type").isin(*event_types)


def event_time_if_type(*event_types: str) -> Column:
    """Return a gate event's time if its type is in ``event_types``, otherwise null."""
    return when(is_event_type(*event_types), col("event_time"))


def filter_home_region_events(events: DataFrame) -> DataFrame:
    """Filter to gate events in the network's home region with a non-null event time."""
    return events.filter((col("region_id") == HOME_REGION) & isnotnull("event_time"))


def passages(events: DataFrame) -> DataFrame:
    """Filter to check-in and exit events with a non-null visit ID and event time."""
    return events.filter(
        is_event_type(CHECK_IN, *EXIT_EVENT_TYPES)
        & isnotnull("equipment_visit_id")
        & isnotnull("event_time")
    )


def to_partial_lifecycles(events: DataFrame, *extra_cols: Column) -> DataFrame:
    """Map each event to a partial lifecycle in yard-local time, to be aggregated by :func:`combine_lifecycles`."""
    local_time = utc_to_local(col("event_time"), YARD_TIME_ZONE)
    return events.select(
        *VISIT_KEY,
        *extra_cols,
        when(is_event_type(CHECK_IN), local_time).alias("checkin_time"),
        when(is_event_type(*EXIT_EVENT_TYPES), local_time).alias("checkout_time"),
        when(is_event_type(MOVE), 1)
        .otherwise(0)
        .cast("long")
        .alias("location_changes"),
    )


def combine_lifecycles(partial_lifecycles: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the first check-in, last check-out and move count per visit and trailer number."""
    return partial_lifecycles.groupBy(*VISIT_KEY, *extra_keys).agg(
        F.min("checkin_time").alias("checkin_time"),
        F.max("checkout_time").alias("checkout_time"),
        F.sum("location_changes").alias("location_changes"),
    )


def build_recent_lifecycles(
    events: DataFrame, as_of: datetime, window_days: int | None = WINDOW_DAYS
) -> DataFrame:
    """Build lifecycles from the last ``window_days`` of events (None for all). Earlier check-ins are excluded."""
    if window_days is not None:
        events = events.filter(
            col("event_time")
            > timestamp_ntz_literal(as_of - timedelta(days=window_days))
        )
    return combine_lifecycles(to_partial_lifecycles(filter_home_region_events(events)))


def first_open_day(as_of: datetime) -> date:
    """Return the first day that has not closed before ``as_of``. It and all later days use ``as_of`` as their cutoff."""
    return (as_of + AFTER_CLOSE).date()


def build_closing_lifecycles(
    events: DataFrame,
    requested_visits: DataFrame,
    as_of: datetime,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Build each requested visit's lifecycle as of its ``close_date``, the close of one of ``snapshot_dates``.

    Dates after :func:`first_open_day` share that day's close. Only events in the lookback windows of these closes
    are read. They are pre-aggregated per visit and day, then joined only to the close dates requested for that visit.
    """
    lookback = timedelta(days=WINDOW_DAYS)
    open_day = first_open_day(as_of)
    event_time = col("event_time")
    scan_dates = {
        min(day, open_day) - timedelta(days=offset)
        for day in snapshot_dates
        for offset in range(WINDOW_DAYS + 1)
    }
    in_scan_range = is_on_any_date(event_time, scan_dates) & (
        event_time <= timestamp_ntz_literal(as_of)
    )

    first_close_date = to_date(event_time + lit(AFTER_CLOSE))
    last_close_date = when(
        event_time > timestamp_ntz_literal(as_of - lookback), open_day
    ).otherwise(date_add(first_close_date, WINDOW_DAYS - 1))
    partial_lifecycles = to_partial_lifecycles(
        filter_home_region_events(events).filter(in_scan_range),
        first_close_date.alias("seen_from"),
        last_close_date.alias("seen_until"),
    )
    visit_close_dates = requested_visits.groupBy("equipment_visit_id").agg(
        collect_set("close_date").alias("closes")
    )
    matching_close_dates = F.filter(
        "closes",
        lambda close_date: close_date.between(col("seen_from"), col("seen_until")),
    )
    daily_lifecycles = combine_lifecycles(
        partial_lifecycles, "seen_from", "seen_until"
    ).join(visit_close_dates, "equipment_visit_id")
    return combine_lifecycles(
        daily_lifecycles.withColumn("close_date", explode(matching_close_dates)),
        "close_date",
    )


def build_full_lifecycles(events: DataFrame) -> DataFrame:
    """Build one lifecycle per visit from its full history, in UTC, deduplicating moves by event time."""
    return (
        filter_home_region_events(events)
        .groupBy("equipment_visit_id")
        .agg(
            F.min(event_time_if_type(CHECK_IN)).alias("checkin_time"),
            F.max(event_time_if_type(*EXIT_EVENT_TYPES)).alias("checkout_time"),
            count_distinct(event_time_if_type(MOVE)).alias("location_changes"),
        )
    )


def build_stays(events: DataFrame, *checkin_cols: str) -> DataFrame:
    """Return the first check-in and last check-out (UTC) of every visit that has a check-in.

    ``checkin_cols`` are additional columns to take from the check-in event; they also act as tiebreakers.
    """
    event_time = col("event_time")
    detail_fields = [
        field for col_name in checkin_cols for field in nulls_last_sort_key(col_name)
    ]
    checkin = struct(event_time, *detail_fields) if detail_fields else event_time
    visits = (
        passages(events)
        .groupBy("equipment_visit_id")
        .agg(
            F.min(when(is_event_type(CHECK_IN), checkin)).alias("checkin"),
            F.max(event_time_if_type(*EXIT_EVENT_TYPES)).alias("checkout_time"),
        )
    )
    return visits.filter(isnotnull("checkin")).select(
        "equipment_visit_id",
        *(f"checkin.{col_name}" for col_name in checkin_cols),
        col("checkin.event_time" if detail_fields else "checkin").alias("checkin_time"),
        "checkout_time",
    )


def build_facility_stays(events: DataFrame, *checkin_cols: str) -> DataFrame:
    """Return the stays from :func:`build_stays` whose check-in has a facility code."""
    return build_stays(events, "facility_code", *checkin_cols).filter(
        isnotnull("facility_code")
    )


def stay_hours() -> Column:
    """Return a stay's exact duration in hours: null while it is open, and negative if its events are out of order."""
    return hours_between(col("checkin_time"), col("checkout_time"))


def is_stale(as_of: datetime, checkin_col: str = "checkin_time") -> Column:
    """Return whether a stay began over a year before ``as_of``, indicating a stale record, not a trailer on site."""
    return col(checkin_col) < timestamp_ntz_literal(as_of) - expr("INTERVAL 1 YEAR")


def visit_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    window_days: int | None = WINDOW_DAYS,
) -> DataFrame:
    """Reconstruct each visit's check-in, check-out and move count from recent gate events."""
    return build_recent_lifecycles(
        read_table(spark, data_dir, "yard_gate_events"), as_of, window_days
    )

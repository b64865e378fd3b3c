"""The 107-column hourly wide table: a denormalized version of the live snapshot.

Each enrichment is reduced to one row per key before joining, so the table has exactly the snapshot's rows. All
added timestamps are in UTC.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    lit,
    substring_index,
    try_divide,
    upper,
    when,
)

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.freight import (
    FREE_HOURS,
    clamp_non_negative,
    risk_tier,
    yard_codes,
)
from yardlight.functions.text import equals_ignore_case
from yardlight.functions.times import hours_between, timestamp_ntz_literal, week_start
from yardlight.operators.joins import COPIES, lookup_join, semi_join_keys
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.plans.yard.appointments import (
    get_current_appointments,
    filter_booked_appointments,
)
from yardlight.plans.yard.inputs import YardSources
from yardlight.plans.yard.snapshot import (
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    build_live_details,
    publish_snapshot,
)
from yardlight.plans.yard.visits import (
    CHECK_IN,
    EXIT_EVENT_TYPES,
    MOVE,
    is_stale,
    is_event_type,
    passages,
    stay_hours,
    event_time_if_type,
)
from yardlight.session import materialize, resolve_output_folder
from yardlight.sources.warehouse import read_table

ACCOUNT_TYPES = ("VENDOR", "TRANSFER", "IMPORT", "PARCEL", "RETURNS")
DOCK_ASSIGNMENT = "DOCK_ASSIGN"
SEAL_CHECK = "SEAL_CHECK"


def _hours(start: str | Column, end: str | Column) -> Column:
    return hours_between(
        *(col(bound) if isinstance(bound, str) else bound for bound in (start, end))
    )


def position_facts(details: DataFrame, as_of: datetime) -> DataFrame:
    """Select the snapshot columns plus each trailer's exact location and appointment match details."""
    partner_facility = get(
        array_except(
            yard_codes(col("yard_building_codes")), array("facility_code", lit(""))
        ),
        0,
    )
    return details.select(
        *SNAPSHOT_COLUMNS,
        timestamp_ntz_literal(as_of).alias("snapshot_time"),
        week_start(col("snapshot_date")).alias("snapshot_week"),
        "country",
        "yard_building_codes",
        partner_facility.isNotNull().alias("is_shared_yard"),
        partner_facility.alias("partner_facility_code"),
        "location_code",
        upper(substring_index("location_code", "-", 1)).alias("location_kind"),
        "visit_reason",
        col("updated_timestamp").alias("position_updated_at"),
        _hours("updated_timestamp", timestamp_ntz_literal(as_of)).alias(
            "position_age_hours"
        ),
        col("appointment_id").alias("reported_appointment_id"),
        "match_type",
        col("matched_id").alias("appointment_id"),
        COPIES,
    )


def appointment_facts(
    current_appointments: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each appointment's timestamps from one of its latest versions, with rescheduling and timing metrics."""
    appointment_times = current_appointments.select(
        "appointment_id",
        col("facility_code").alias("booked_facility_code"),
        col("trailer_id").alias("booked_trailer_id"),
        col("created_at").alias("booked_at"),
        col("scheduled_datetime").alias("scheduled_at"),
        col("arrival_datetime").alias("arrived_at"),
        col("checkin_datetime").alias("dock_checkin_at"),
    )
    version_stats = (
        versions.distinct()
        .groupBy("appointment_id")
        .agg(
            count("*").alias("appointment_versions"),
            F.min("scheduled_datetime").alias("earliest_scheduled_at"),
        )
    )
    deduplicated_df = first_per_key(
        appointment_times,
        ["appointment_id"],
        asc_nulls_last(*appointment_times.columns),
    )
    return deduplicated_df.join(version_stats, "appointment_id").withColumns(
        {
            "booking_lead_hours": _hours("booked_at", "scheduled_at"),
            "postponed_hours": _hours("earliest_scheduled_at", "scheduled_at"),
            "arrival_delay_hours": _hours("scheduled_at", "arrived_at"),
            "checkin_delay_hours": _hours("scheduled_at", "dock_checkin_at"),
            "gate_wait_hours": _hours("arrived_at", "dock_checkin_at"),
            "arrived_late": col("arrived_at") > col("scheduled_at"),
        }
    )


def visit_facts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate each visit's full gate history into milestones, event counts, true dwell time and detention."""
    snapshot_time = timestamp_ntz_literal(as_of)
    visits = events.groupBy("equipment_visit_id").agg(
        F.min(event_time_if_type(CHECK_IN)).alias("gate_in_at"),
        F.max(event_time_if_type(*EXIT_EVENT_TYPES)).alias("gate_out_at"),
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(event_time_if_type(MOVE)).alias("first_move_at"),
        F.max(event_time_if_type(MOVE)).alias("last_move_at"),
        F.min(event_time_if_type(DOCK_ASSIGNMENT)).alias("dock_assigned_at"),
        F.max(event_time_if_type(SEAL_CHECK)).alias("seal_checked_at"),
        count("*").alias("gate_events"),
        count_if(is_event_type(CHECK_IN)).alias("checkin_events"),
        count_if(is_event_type(*EXIT_EVENT_TYPES)).alias("exit_events"),
        count_if(is_event_type(MOVE)).alias("move_events"),
        count_if(is_event_type(DOCK_ASSIGNMENT)).alias("dock_assignments"),
        count_if(is_event_type(SEAL_CHECK)).alias("seal_checks"),
    )
    dwell = col("true_dwell_hours")
    return visits.withColumn(
        "true_dwell_hours", _hours("gate_in_at", coalesce("gate_out_at", snapshot_time))
    ).withColumns(
        {
            "risk_tier": risk_tier(dwell),
            "is_on_site": isnotnull("gate_in_at") & isnull("gate_out_at"),
            "is_stale_entry": is_stale(as_of, "gate_in_at"),
            "free_time_ends_at": col("gate_in_at") + lit(timedelta(hours=FREE_HOURS)),
            "detention_hours": clamp_non_negative(dwell - FREE_HOURS),
            "hours_to_dock": _hours("gate_in_at", "dock_assigned_at"),
            "silent_hours": _hours("last_event_at", snapshot_time),
        }
    )


def trailer_facts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize each trailer's visits over the last year, with dwell statistics for completed visits."""
    return (
        passages(events)
        .groupBy("equipment_visit_id", "equipment_number")
        .agg(
            F.min(event_time_if_type(CHECK_IN)).alias("checkin_time"),
            F.max(event_time_if_type(*EXIT_EVENT_TYPES)).alias("checkout_time"),
        )
        .filter(~is_stale(as_of))
        .groupBy("equipment_number")
        .agg(
            count("*").alias("trailer_visits"),
            F.min("checkin_time").alias("trailer_first_seen_at"),
            avg(clamp_non_negative(stay_hours())).alias("trailer_avg_dwell_hours"),
            F.max(clamp_non_negative(stay_hours())).alias("trailer_max_dwell_hours"),
        )
    )


def capacity_facts(
    hourly_capacity: DataFrame, versions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute dock slots, bookings and utilization per facility over five time windows around ``as_of``."""
    hour_start = as_of.replace(minute=0, second=0, microsecond=0)
    midnight = datetime.combine(as_of.date(), time.min)
    one_day = timedelta(days=1)
    time_windows = {
        "this_hour": (hour_start, hour_start + timedelta(hours=1)),
        "rest_of_day": (hour_start, midnight + one_day),
        "today": (midnight, midnight + one_day),
        "next_24h": (hour_start, hour_start + one_day),
        "past_week": (midnight - 7 * one_day, midnight),
    }

    def is_in_window(start: datetime, end: datetime) -> Column:
        return (col("slot_hour") >= timestamp_ntz_literal(start)) & (
            col("slot_hour") < timestamp_ntz_literal(end)
        )

    overall_window = (midnight - 7 * one_day, hour_start + one_day)
    versions_in_window = versions.withColumnRenamed(
        "scheduled_datetime", "slot_hour"
    ).filter(is_in_window(*overall_window))
    current_appointments = get_current_appointments(
        semi_join_keys(versions, "appointment_id", versions_in_window)
    )
    bookings = filter_booked_appointments(current_appointments).select(
        "facility_code", "scheduled_datetime", "appointment_id"
    )
    dock_slots = coalesce("dock_slots", lit(0))
    slots = hourly_capacity.select(
        "facility_code", "slot_hour", dock_slots.alias("slots"), lit(0).alias("booked")
    )
    slots_and_bookings = slots.union(
        bookings.distinct().select(
            "facility_code", "scheduled_datetime", lit(0), lit(1)
        )
    )
    agg_exprs = []
    for name, bounds in time_windows.items():
        total_slots, booked_slots = (
            F.sum(when(is_in_window(*bounds), col(col_name)).otherwise(0))
            for col_name in ("slots", "booked")
        )
        utilization = try_divide(booked_slots, total_slots)
        agg_exprs += [
            total_slots.alias(f"slots_{name}"),
            booked_slots.alias(f"booked_{name}"),
            utilization.alias(f"utilization_{name}"),
        ]
    return (
        slots_and_bookings.filter(is_in_window(*overall_window))
        .groupBy("facility_code")
        .agg(*agg_exprs)
        .withColumn("overbooked_today", col("booked_today") > col("slots_today"))
    )


def load_facts(load_summaries: DataFrame) -> DataFrame:
    """Aggregate planned loads per facility. Summaries have no trailer ID, so the destination is the only join key."""
    loads = (
        load_summaries.filter(isnotnull("shipment_id"))
        .groupBy(col("final_destination").alias("facility_code"), "shipment_id")
        .agg(
            F.max("unit_count").alias("units"),
            (count("next_vrid") > 0).alias("multi_stop"),
            F.min("account_type").alias("account"),
        )
    )
    return loads.groupBy("facility_code").agg(
        count("*").alias("planned_loads"),
        F.sum("units").alias("planned_units"),
        avg("units").alias("planned_units_per_load"),
        count_if("multi_stop").alias("planned_multi_stop_loads"),
        *(
            count_if(col("account") == account_type).alias(
                f"planned_{account_type.lower()}_loads"
            )
            for account_type in ACCOUNT_TYPES
        ),
    )


def yard_facts(positions: DataFrame) -> DataFrame:
    """Aggregate trailer metrics per facility as a baseline for comparing individual trailers.

    Trailers with multiple snapshot rows are deduplicated, preferring inbound rows and then the longest dwell.
    """
    is_inbound = col("inbound_check") == 1
    dwell = clamp_non_negative(col("yard_dwell_hours"))
    order_by = [
        *map(
            desc_nulls_last,
            (
                "inbound_check",
                "yard_dwell_hours",
                "unit_count",
                "is_empty",
                "location_kind",
            ),
        )
    ]
    trailers = first_per_key(positions, SNAPSHOT_KEY, order_by)
    return trailers.groupBy("facility_code").agg(
        count("*").alias("yard_trailers"),
        count_if(is_inbound).alias("yard_inbound_trailers"),
        count_if(equals_ignore_case(col("is_empty"), "true")).alias(
            "yard_empty_trailers"
        ),
        count_if(col("location_kind") == "DOOR").alias("yard_trailers_at_doors"),
        F.sum(when(is_inbound, col("unit_count"))).alias("yard_inbound_units"),
        avg(dwell).alias("yard_avg_dwell_hours"),
        F.max(dwell).alias("yard_max_dwell_hours"),
    )


def build_wide_details(
    sources: YardSources, load_summaries: DataFrame, as_of: datetime
) -> DataFrame:
    """Enrich snapshot rows with appointment, visit, trailer, facility and load facts, keeping the ``copies`` count."""
    inputs = sources.live
    positions = materialize(position_facts(build_live_details(inputs, as_of), as_of))
    facility_metrics = (
        yard_facts(positions)
        .join(
            capacity_facts(sources.hourly, sources.appointments, as_of),
            "facility_code",
            "left",
        )
        .join(load_facts(load_summaries), "facility_code", "left")
    )
    versions = semi_join_keys(sources.appointments, "appointment_id", positions)
    trailer_metrics = trailer_facts(
        semi_join_keys(sources.events, "equipment_number", positions), as_of
    )
    enriched_df = lookup_join(
        positions, appointment_facts(inputs.appointments, versions), ["appointment_id"]
    )
    enriched_df = lookup_join(
        enriched_df, visit_facts(inputs.visit_events, as_of), ["equipment_visit_id"]
    )
    enriched_df = lookup_join(enriched_df, trailer_metrics, ["equipment_number"])
    return lookup_join(enriched_df, facility_metrics, ["facility_code"]).withColumns(
        {
            "is_at_booked_facility": col("facility_code")
            == col("booked_facility_code"),
            "is_booked_trailer": col("equipment_number") == col("booked_trailer_id"),
            "dwell_above_yard_avg_hours": col("yard_dwell_hours")
            - col("yard_avg_dwell_hours"),
            "yard_backlog_days": try_divide(
                col("yard_inbound_trailers") * 7, "slots_past_week"
            ),
        }
    )


def yard_snapshot_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    catalog_name: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish ``yard_wide``, the hourly snapshot enriched with appointment, gate, capacity and load planning data."""
    wide_df = build_wide_details(
        YardSources.read(spark, data_dir),
        read_table(spark, data_dir, "load_summary"),
        as_of,
    )
    return publish_snapshot(
        wide_df,
        f"{resolve_output_folder(spark, output)}/yard_wide",
        catalog_name,
        strict=strict,
    )

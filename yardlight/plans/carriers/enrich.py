"""Enrich recent loads with a destination, an appointment, dwell hours and a risk tier."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    to_date,
    when,
)

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import map_lookup
from yardlight.functions.freight import AT_DESTINATION, risk_tier
from yardlight.functions.times import hour_boundaries, timestamp_ntz_literal
from yardlight.operators.joins import (
    skewed_left_join,
    asof_join_forward,
    lookup_join,
    spell_out,
    semi_join_keys,
)
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.plans.yard.appointments import filter_active_appointments
from yardlight.session import resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table

WINDOW_DAYS = 7


def window_start(as_of: datetime) -> date:
    """Return the first load date of the refresh window."""
    return as_of.date() - timedelta(days=WINDOW_DAYS)


def _get_active_bookings(appointments: DataFrame) -> DataFrame:
    """Return the active, scheduled appointments across all versions, with their scheduled date."""
    bookings = filter_active_appointments(appointments).filter(
        isnotnull("scheduled_datetime")
    )
    return bookings.select(
        "trailer_id",
        to_date("scheduled_datetime").alias("scheduled_date"),
        "appointment_id",
        col("status").alias("appointment_status"),
        "scheduled_datetime",
        "checkin_datetime",
    )


def _hours_on_site(as_of: datetime) -> Column:
    return hour_boundaries(col("checkin_datetime"), timestamp_ntz_literal(as_of))


def _dwell() -> Column:
    """Return dwell hours for loads at their destination. Loads between legs get null regardless of appointments."""
    return when(col("current_stage") == AT_DESTINATION, col("hours_on_site"))


def _prune_to_loads(
    loads: DataFrame, summaries: DataFrame, appointments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter the summaries and appointments to the join keys in ``loads``, which should span only a few days."""
    return semi_join_keys(summaries, "shipment_id", loads, "load_id"), semi_join_keys(
        appointments, "trailer_id", loads
    )


def with_first_appointment(loads: DataFrame, appointments: DataFrame) -> DataFrame:
    """Join each load to its trailer's earliest active appointment on or after the pickup date."""
    order_by = asc_nulls_last(
        "scheduled_datetime", "checkin_datetime", "appointment_id", "appointment_status"
    )
    first_daily_bookings = first_per_key(
        _get_active_bookings(appointments), ["trailer_id", "scheduled_date"], order_by
    )
    return asof_join_forward(
        loads, first_daily_bookings, ["trailer_id"], "pickup_date", "scheduled_date"
    ).drop("scheduled_date")


def enrich_loads(
    loads: DataFrame,
    summaries: DataFrame,
    appointments: DataFrame,
    as_of: datetime,
    *,
    first_only: bool = False,
) -> DataFrame:
    """Enrich the refresh window's loads, with one row per planned destination and active appointment since pickup.

    If ``first_only``, only the earliest of these appointments is kept.
    """
    recent_loads = loads.filter(col("load_date") >= window_start(as_of))
    summaries, appointments = _prune_to_loads(recent_loads, summaries, appointments)
    destinations = summaries.select(
        col("shipment_id").alias("load_id"), "final_destination"
    )
    with_destination = skewed_left_join(recent_loads, destinations, ["load_id"])
    if first_only:
        joined = with_first_appointment(with_destination, appointments).withColumn(
            "hours_on_site", _hours_on_site(as_of)
        )
    else:
        bookings = _get_active_bookings(appointments).select(
            "trailer_id", "scheduled_date", _hours_on_site(as_of).alias("hours_on_site")
        )
        joined = skewed_left_join(
            with_destination,
            bookings,
            ["trailer_id"],
            col("scheduled_date") >= col("pickup_date"),
        )
    return spell_out(joined, "load_date").select(
        "load_id",
        "carrier_code",
        "trailer_id",
        "origin_facility",
        coalesce("final_destination", "raw_destination", "next_facility").alias(
            "destination_facility"
        ),
        "pickup_date",
        "delivery_date",
        "current_stage",
        "load_date",
        _dwell().alias("dwell_hours"),
        risk_tier(_dwell()).alias("risk_tier"),
    )


def open_enriched_table(spark: SparkSession, folder: str) -> Table:
    """Open the enriched load table, partitioned by load date."""
    return Table(
        spark, f"{folder}/carrier_enriched", partition_by="load_date", rebalance=False
    )


def refresh_window(
    table: Table,
    loads: DataFrame,
    summaries: DataFrame,
    appointments: DataFrame,
    as_of: datetime,
    *,
    first_only: bool = False,
) -> DataFrame:
    """Overwrite the refresh window's partitions with newly enriched rows stamped ``run_at``, and return those rows.

    Partitions in the window that no longer have source rows are dropped. Earlier partitions are unchanged.
    """
    enriched = enrich_loads(
        loads, summaries, appointments, as_of, first_only=first_only
    )
    return table.replace_dates(
        enriched.withColumn("run_at", timestamp_ntz_literal(as_of)),
        lambda day: day >= window_start(as_of),
    )


def get_max_dwell_per_load(
    loads: DataFrame, summaries: DataFrame, appointments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the maximum dwell per carrier and load, breaking ties by the smallest destination code.

    A load's enriched rows are the cross product of its destinations and appointments, so each side is
    aggregated before the join to avoid the fan-out.
    """
    summaries, appointments = _prune_to_loads(loads, summaries, appointments)
    destinations = summaries.groupBy(col("shipment_id").alias("load_id")).agg(
        F.min("final_destination").alias("planned"),
        bool_and(isnotnull("final_destination")).alias("always_planned"),
    )
    lookahead_window = Window.partitionBy("trailer_id").orderBy(desc("scheduled_date"))
    max_hours = (
        _get_active_bookings(appointments)
        .groupBy("trailer_id", "scheduled_date")
        .agg(F.max(_hours_on_site(as_of)).alias("hours_on_site"))
        .withColumn("hours_on_site", F.max("hours_on_site").over(lookahead_window))
    )
    joined = asof_join_forward(
        lookup_join(loads, destinations, ["load_id"]),
        max_hours,
        ["trailer_id"],
        "pickup_date",
        "scheduled_date",
    )
    fallback_destination = when(
        ~col("always_planned").eqNullSafe(True),
        coalesce("raw_destination", "next_facility"),
    )
    candidates = joined.select(
        "carrier_code",
        "load_id",
        least("planned", fallback_destination).alias("destination_facility"),
        _dwell().alias("dwell_hours"),
    )
    order_by = [desc_nulls_last("dwell_hours"), *asc_nulls_last("destination_facility")]
    return first_per_key(candidates, ["carrier_code", "load_id"], order_by)


def summarize_risk(max_dwell_per_load: DataFrame, carriers: CarrierConfig) -> DataFrame:
    """Count loads per carrier, destination and risk tier."""
    ownership = map_lookup(
        "carrier_code", {code: feed.ownership for code, feed in carriers.feeds.items()}
    )
    tier = risk_tier(col("dwell_hours")).alias("risk_tier")
    return max_dwell_per_load.groupBy("carrier_code", "destination_facility", tier).agg(
        ownership.alias("ownership"),
        count("*").alias("loads"),
        F.max("dwell_hours").alias("max_dwell_hours"),
    )


def read_enrichment_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw loads, load summaries and appointments."""
    return (
        read_table(spark, data_dir, "carrier_dwell_raw"),
        read_table(spark, data_dir, "load_summary"),
        read_table(spark, data_dir, "inbound_appointments"),
    )


def carrier_dwell_enrich(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    first_only: bool = False,
) -> DataFrame:
    """Enrich the past week's loads, overwrite them in ``carrier_enriched`` and return the table. Runs twice daily."""
    table = open_enriched_table(spark, resolve_output_folder(spark, output))
    refresh_window(
        table, *read_enrichment_sources(spark, data_dir), as_of, first_only=first_only
    )
    return table.read().drop("run_at")


def load_first_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every load to only its trailer's first active appointment on or after the pickup date."""
    reports = read_table(spark, data_dir, "carrier_dwell_raw")
    loads = reports.select(
        "carrier_code", "load_id", "trailer_id", "pickup_date"
    ).distinct()
    return with_first_appointment(
        loads, read_table(spark, data_dir, "inbound_appointments")
    )


def carrier_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    config: str | None = None,
) -> DataFrame:
    """Count today's loads by carrier, destination and risk tier, counting each load once at its maximum dwell."""
    loads, summaries, appointments = read_enrichment_sources(spark, data_dir)
    todays_loads = loads.filter(
        (col("load_date") == as_of.date()) & (col("load_id") != "")
    )
    return summarize_risk(
        get_max_dwell_per_load(todays_loads, summaries, appointments, as_of),
        load_carriers(config),
    )

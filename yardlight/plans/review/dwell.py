"""Trailer dwell time and detention metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
)

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.freight import (
    FREE_HOURS,
    NO_RISK,
    RISK_TIERS,
    equipment_owner,
    clamp_non_negative,
    risk_tier,
)
from yardlight.functions.times import week_start
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.plans.yard.inputs import YardSources
from yardlight.plans.yard.snapshot import corrected_snapshot
from yardlight.plans.yard.visits import (
    build_facility_stays,
    is_stale,
    stay_hours,
    build_stays,
)
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_dwell_averages(visits: DataFrame) -> DataFrame:
    """Compute the raw mean dwell per facility, plus two means with negative durations clamped to zero.

    ``floored_avg_hours`` counts open visits as zero; ``floored_known_avg_hours`` excludes them.
    """
    hours = col("hours")
    return (
        visits.withColumn("hours", stay_hours())
        .groupBy("facility_code")
        .agg(
            count("*").alias("visits"),
            count_if(hours < 0).alias("negative_visits"),
            avg(hours).alias("plain_avg_hours"),
            avg(coalesce(clamp_non_negative(hours), lit(0.0))).alias(
                "floored_avg_hours"
            ),
            avg(clamp_non_negative(hours)).alias("floored_known_avg_hours"),
        )
    )


def estimate_dwell_percentiles(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate dwell percentiles of completed visits per facility, using sketches that merge across tasks."""
    estimates = percentile_approx(
        clamp_non_negative(stay_hours()),
        [pct / 100 for pct in PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return (
        visits.filter(isnotnull("checkout_time") & ~is_stale(as_of))
        .groupBy("facility_code")
        .agg(
            count("*").alias("visits"),
            *(
                estimates[index].alias(f"p{pct}_hours")
                for index, pct in enumerate(PERCENTILES)
            ),
        )
    )


def count_open_visits(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Count visits with no check-out per facility, reporting stale visits separately."""
    stale = is_stale(as_of)
    return (
        visits.filter(isnull("checkout_time"))
        .groupBy("facility_code")
        .agg(
            count_if(~stale).alias("open_visits"),
            count_if(stale).alias("stale_visits"),
            F.min(when(~stale, col("checkin_time"))).alias("oldest_checkin"),
        )
    )


def summarize_inbound_dwell(snapshot: DataFrame) -> DataFrame:
    """Summarize on-site inbound trailers per facility: trailer and unit counts, risk tier counts and mean dwell."""
    hours = col("yard_dwell_hours")
    inbound_on_site = snapshot.filter(
        (col("inbound_check") == 1) & isnull("checkout_time")
    )
    return (
        inbound_on_site.withColumn("tier", risk_tier(hours))
        .groupBy("facility_code", "region")
        .agg(
            count("*").alias("trailers"),
            coalesce(F.sum("unit_count"), lit(0)).alias("units"),
            *(
                count_if(col("tier") == tier).alias(tier.lower())
                for tier in (*RISK_TIERS, NO_RISK)
            ),
            avg(clamp_non_negative(hours)).alias("avg_dwell_hours"),
        )
    )


def score_detention(
    events: DataFrame, updates: DataFrame, as_of: datetime, free_hours: float
) -> DataFrame:
    """Aggregate detention (dwell beyond ``free_hours``) for completed visits by owner and check-out week."""
    owner_updates = updates.filter(isnotnull("updated_timestamp")).select(
        "equipment_visit_id",
        "updated_timestamp",
        equipment_owner(col("owner"), col("operator")).alias("owner"),
    )
    owners = first_per_key(
        owner_updates,
        ["equipment_visit_id"],
        [desc("updated_timestamp"), *asc_nulls_last("owner")],
    )
    completed_visits = build_stays(events).filter(
        isnotnull("checkout_time") & ~is_stale(as_of)
    )
    return (
        completed_visits.join(owners, "equipment_visit_id", "left")
        .withColumn("detention", clamp_non_negative(stay_hours() - free_hours))
        .groupBy("owner", week_start(col("checkout_time")).alias("week_start"))
        .agg(
            count("*").alias("visits"),
            count_if(col("detention") > 0).alias("detained_visits"),
            F.sum("detention").alias("detention_hours"),
            avg("detention").alias("avg_detention_hours"),
        )
    )


def floored_dwell_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average dwell per facility with negative durations clamped to zero, alongside the raw average."""
    return compute_dwell_averages(
        build_facility_stays(read_table(spark, data_dir, "yard_gate_events"))
    )


def approx_dwell_percentiles(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate median and tail dwell per facility to expose long-dwell trailers that an average would hide."""
    return estimate_dwell_percentiles(
        build_facility_stays(read_table(spark, data_dir, "yard_gate_events")), as_of
    )


def open_visits_stale_guard(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Count open visits per yard from the gate log, reporting those over a year old separately as stale."""
    return count_open_visits(
        build_facility_stays(read_table(spark, data_dir, "yard_gate_events")), as_of
    )


def inbound_dwell_flash(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    table: str | None = None,
) -> DataFrame:
    """Build a flash report of on-site inbound trailers, units and dwell tiers per facility, counting each trailer once.

    ``table`` is the path of a stored corrected snapshot; if omitted, the snapshot is recomputed.
    """
    if table:
        return summarize_inbound_dwell(Table(spark, table).read())
    return summarize_inbound_dwell(
        corrected_snapshot(YardSources.read(spark, data_dir), as_of)
    )


def detention_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    free_hours: float = FREE_HOURS,
) -> DataFrame:
    """Build a weekly scorecard of detention hours (dwell beyond ``free_hours``) per trailer owner."""
    events = read_table(spark, data_dir, "yard_gate_events")
    updates = read_table(spark, data_dir, "yard_snapshot_raw")
    return score_detention(events, updates, as_of, free_hours)

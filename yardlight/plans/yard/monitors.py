"""Data quality checks for diagnosing unexpected yard metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    theta_sketch_estimate,
    to_date,
    try_divide,
)

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.sketches import distinct_sketch, sketch_jaccard_similarity
from yardlight.functions.times import in_date_range, week_start
from yardlight.operators.comparison import (
    overlap_counts,
    compare_row_presence,
    find_duplicate_keys,
)
from yardlight.operators.joins import lookup_join, spell_out
from yardlight.operators.trends import with_lagged_values
from yardlight.plans.yard.appointments import (
    filter_active_appointments,
    get_current_appointments,
    prune_versions_to_positions,
)
from yardlight.plans.yard.history import build_closing_details, get_reported_dates
from yardlight.plans.yard.inputs import YardSources
from yardlight.plans.yard.positions import filter_latest_day, positions_by_mark
from yardlight.plans.yard.snapshot import (
    SNAPSHOT_KEY,
    build_live_details,
    live_snapshot,
)
from yardlight.session import materialize
from yardlight.sinks.table import Table
from yardlight.sources.literals import create_empty_df
from yardlight.sources.warehouse import read_table

# A larger day-over-day change in inbound trailers indicates a classification error.
INBOUND_JUMP_THRESHOLD = 5000
# A facility with more inbound trailers than this does not drop to zero overnight unless a source is stale.
BUSY_FACILITY_THRESHOLD = 100
# Expected range of the network's average inbound dwell time, in days.
EXPECTED_DWELL_DAYS = (1.5, 4)

# Number of most recent snapshots whose totals are monitored.
MONITORED_SNAPSHOT_COUNT = 5


def compute_snapshot_totals(history: DataFrame) -> DataFrame:
    """Count rows and inbound trailers per snapshot date."""
    return history.groupBy("snapshot_date").agg(
        count("*").alias("total"), F.sum("inbound_check").alias("inbound")
    )


def get_latest_totals(
    sources: YardSources, as_of: datetime, min_snapshots: int
) -> DataFrame:
    """Return totals for at least the latest ``min_snapshots`` closing snapshots without building the full history.

    A day with updates may still have an empty snapshot, so the lookback grows until enough snapshots are found.
    """
    remaining_dates = get_reported_dates(sources.updates)
    batch_size = min_snapshots
    totals = create_empty_df(
        sources.updates.sparkSession, "snapshot_date date, total bigint, inbound bigint"
    )
    while remaining_dates and totals.count() < min_snapshots:
        history = spell_out(
            build_closing_details(
                sources.on(remaining_dates[-batch_size:]),
                as_of,
                remaining_dates[-batch_size:],
            )
        )
        totals = materialize(totals.union(compute_snapshot_totals(history)))
        remaining_dates = remaining_dates[:-batch_size]
        batch_size = batch_size * 2
    return totals


def detect_inbound_jumps(totals: DataFrame) -> DataFrame:
    """Return the latest totals with the day-over-day change in inbound trailers, flagging large changes."""
    inbound_change = col("inbound") - col("day_before")
    return (
        with_lagged_values(totals, [], "snapshot_date", "inbound", {"day_before": 1})
        .select(
            *totals.columns,
            inbound_change.alias("inbound_change"),
            coalesce(F.abs(inbound_change) > INBOUND_JUMP_THRESHOLD, lit(False)).alias(
                "jump"
            ),
        )
        .orderBy(desc("snapshot_date"))
        .limit(MONITORED_SNAPSHOT_COUNT)
    )


def build_day_over_day_snapshots(
    sources: YardSources, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build the live snapshot (empty unless dated today) and yesterday's closing snapshot, pruning the sources once."""
    today = as_of.date()
    yesterday = as_of.date() - timedelta(days=1)
    updated_at = col("updated_timestamp")
    live_updates = filter_latest_day(sources.updates).filter(
        in_date_range(updated_at, today, today)
    )
    combined_updates = live_updates.union(
        sources.updates.filter(in_date_range(updated_at, yesterday, yesterday))
    )
    inputs = sources.narrowed_to(materialize(combined_updates))
    return (
        spell_out(build_live_details(inputs, as_of)).filter(
            col("snapshot_date") == today
        ),
        spell_out(build_closing_details(inputs, as_of, [yesterday])),
    )


def facilities_without_inbound(
    today_df: DataFrame, yesterday_df: DataFrame
) -> DataFrame:
    """Return facilities in today's snapshot that have no inbound trailers, with yesterday's inbound count."""
    zero_inbound_df = (
        today_df.groupBy("facility_code")
        .agg(
            count("*").alias("today_rows"),
            F.sum("inbound_check").alias("today_inbound"),
        )
        .filter(col("today_inbound") == 0)
    )
    yesterday_counts = yesterday_df.groupBy("facility_code").agg(
        F.sum("inbound_check").alias("inbound")
    )
    yesterday_inbound = coalesce("inbound", lit(0))
    return zero_inbound_df.join(yesterday_counts, "facility_code", "left").select(
        "facility_code",
        "today_rows",
        yesterday_inbound.alias("yesterday_inbound"),
        (yesterday_inbound > BUSY_FACILITY_THRESHOLD).alias("alert"),
    )


def average_inbound_dwell(snapshot: DataFrame) -> DataFrame:
    """Compute the network's average inbound dwell time in days and flag it if outside the expected range."""
    # Sum integer hundredths of an hour so the result is exact regardless of row order.
    total_hundredths = F.sum(F.round(col("yard_dwell_hours") * 100).cast("long"))
    avg_dwell_df = snapshot.filter(
        (col("inbound_check") == 1) & (col("yard_dwell_hours") > 0)
    ).agg(
        (F.round(try_divide(total_hundredths, count("*") * 24)) / 100).alias(
            "avg_dwell_days"
        ),
        count("*").alias("trailer_count"),
    )
    return avg_dwell_df.withColumn(
        "investigate",
        ~col("avg_dwell_days").between(*EXPECTED_DWELL_DAYS).eqNullSafe(True),
    )


def match_coverage(positions: DataFrame, versions: DataFrame) -> DataFrame:
    """Count positions that match an appointment by appointment ID, by trailer ID, or not at all."""
    appointment_ids = versions.select(
        "appointment_id", lit(True).alias("by_id")
    ).distinct()
    booked_trailers = filter_active_appointments(
        get_current_appointments(versions)
    ).select("trailer_id", lit(True).alias("by_trailer"))
    primary_joined_df = lookup_join(positions, appointment_ids, ["appointment_id"])
    joined_df = lookup_join(
        primary_joined_df,
        booked_trailers.distinct(),
        ["trailer_id"],
        where=isnull("appointment_id"),
    )
    counts = joined_df.agg(
        count("*").alias("positions"),
        count("by_id").alias("primary"),
        count("by_trailer").alias("fallback"),
        count_if(isnull("by_id") & isnull("by_trailer")).alias("none"),
    )
    return counts.unpivot("positions", None, "match_type", "trailers").select(
        "match_type", "trailers", try_divide("trailers", "positions").alias("share")
    )


def _dated_visits(df: DataFrame, time_col: str) -> DataFrame:
    valid_df = df.filter(isnotnull("equipment_visit_id") & isnotnull(time_col))
    return valid_df.select(col(time_col).alias("time"), "equipment_visit_id")


def weekly_visit_overlap(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Count visits per week that appear in the gate log only, the yard updates only, or both."""
    gate_visits, yard_visits = (
        _dated_visits(df, time_col).select(
            week_start(col("time")).alias("week_start"), "equipment_visit_id"
        )
        for df, time_col in ((events, "event_time"), (updates, "updated_timestamp"))
    )
    return (
        compare_row_presence(gate_visits, yard_visits)
        .groupBy("week_start")
        .agg(*overlap_counts("both_keys", "gate_only", "snapshot_only"))
    )


def estimate_visit_overlap(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Estimate daily overlap with theta sketches, so each task shuffles one sketch per day instead of its visit IDs."""

    def build_daily_sketches(
        df: DataFrame, time_col: str, sketch_col: str
    ) -> DataFrame:
        by_day = _dated_visits(df, time_col).groupBy(
            to_date("time").alias("activity_date")
        )
        return by_day.agg(distinct_sketch("equipment_visit_id").alias(sketch_col))

    gate_sketches = build_daily_sketches(events, "event_time", "gate")
    yard_sketches = build_daily_sketches(updates, "updated_timestamp", "yard")
    return gate_sketches.join(yard_sketches, "activity_date", "full").select(
        "activity_date",
        coalesce(theta_sketch_estimate("gate"), lit(0)).alias("gate_keys"),
        coalesce(theta_sketch_estimate("yard"), lit(0)).alias("snapshot_keys"),
        sketch_jaccard_similarity("gate", "yard").alias("overlap"),
    )


def _read_or_build_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime, table: str | None
) -> DataFrame:
    return (
        Table(spark, table).read()
        if table
        else live_snapshot(YardSources.read(spark, data_dir), as_of)
    )


def snapshot_daily_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    history: str | None = None,
) -> DataFrame:
    """Check the last five snapshots for a jump in inbound trailers.

    ``history`` is the path of the history table. If omitted, the snapshots are computed from the sources.
    """
    if not history:
        return detect_inbound_jumps(
            get_latest_totals(
                YardSources.read(spark, data_dir), as_of, MONITORED_SNAPSHOT_COUNT + 1
            )
        )
    history_table = Table(spark, history)
    recent_snapshots = history_table.read().filter(
        col("snapshot_date").isin(
            history_table.dates[-(MONITORED_SNAPSHOT_COUNT + 1) :]
        )
    )
    return detect_inbound_jumps(compute_snapshot_totals(recent_snapshots))


def facility_zero_inbound(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    published: str | None = None,
) -> DataFrame:
    """List facilities without inbound trailers today, and alert on those that were busy yesterday.

    ``published`` is the parent directory of ``yard_live`` and ``yard_history``. If omitted, both days are computed
    from the sources.
    """
    if not published:
        return facilities_without_inbound(
            *build_day_over_day_snapshots(YardSources.read(spark, data_dir), as_of)
        )
    snapshot_date = col("snapshot_date")
    today = as_of.date()
    return facilities_without_inbound(
        Table(spark, f"{published}/yard_live").read().filter(snapshot_date == today),
        Table(spark, f"{published}/yard_history")
        .read()
        .filter(snapshot_date == today - timedelta(days=1)),
    )


def network_dwell_sanity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    table: str | None = None,
) -> DataFrame:
    """Check that average inbound dwell is within the expected range in ``table``, or in a fresh live snapshot."""
    return average_inbound_dwell(_read_or_build_snapshot(spark, data_dir, as_of, table))


def snapshot_grain_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    table: str | None = None,
    key: tuple[str, ...] = SNAPSHOT_KEY,
) -> DataFrame:
    """List duplicate values of ``key`` in the stored ``table``, or by default in a fresh live snapshot."""
    return find_duplicate_keys(
        _read_or_build_snapshot(spark, data_dir, as_of, table), key
    )


def appointment_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of trailers with a primary appointment match, a fallback match or no match."""
    positions = materialize(
        positions_by_mark(
            filter_latest_day(read_table(spark, data_dir, "yard_snapshot_raw"))
        )
    )
    return match_coverage(
        positions,
        prune_versions_to_positions(
            positions, read_table(spark, data_dir, "inbound_appointments")
        ),
    )


def weekly_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly overlap of visit IDs between the gate log and the yard updates."""
    return weekly_visit_overlap(
        read_table(spark, data_dir, "yard_gate_events"),
        read_table(spark, data_dir, "yard_snapshot_raw"),
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the daily overlap of visit IDs between the gate log and the yard updates."""
    return estimate_visit_overlap(
        read_table(spark, data_dir, "yard_gate_events"),
        read_table(spark, data_dir, "yard_snapshot_raw"),
    )

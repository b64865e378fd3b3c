"""Point-in-time counts from the disruption case event log, accounting for reopened cases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from yardlight.functions.times import (
    day_start,
    explode_date_range,
    hours_between,
    in_date_range,
    week_start,
)
from yardlight.operators.balances import (
    Shifts,
    compute_period_balances,
    spans_to_movements,
)
from yardlight.operators.intervals import build_open_intervals, get_state_changes
from yardlight.plans.disruptions.balance import CASES_SECTION, METRIC_COLUMNS
from yardlight.sources.literals import create_literal_df
from yardlight.sources.warehouse import read_table

QUEUES = ("Queue A", "Queue B", "Queue C", "Queue D")

# The event types that set a case's state.
OPENED = "OPENED"
REOPENED = "REOPENED"
RESOLVED = "RESOLVED"


def get_state_events(events: DataFrame) -> DataFrame:
    """Return the timestamped events that open or resolve a case, with their target state in ``is_open``."""
    state_events = events.filter(
        isnotnull("event_time") & col("event_type").isin(OPENED, REOPENED, RESOLVED)
    )
    return state_events.withColumn("is_open", col("event_type") != RESOLVED)


def build_case_intervals(events: DataFrame) -> DataFrame:
    """Build each case's open intervals, attributed to the queue in which the interval started."""
    state_events = get_state_events(events).select(
        "case_id", "event_time", "event_id", "is_open", "queue_name"
    )
    return build_open_intervals(state_events, "case_id").select(
        "case_id",
        "interval_no",
        "queue_name",
        col("event_time").alias("opened_at"),
        col("closed_at").alias("resolved_at"),
    )


def summarize_resolution_times(intervals: DataFrame) -> DataFrame:
    """Aggregate interval counts, reopen counts and resolution times by queue and week opened."""
    hours = hours_between(col("opened_at"), col("resolved_at"))
    return intervals.groupBy(
        "queue_name", week_start(col("opened_at")).alias("week_start")
    ).agg(
        count("*").alias("opened"),
        count_if(col("interval_no") > 1).alias("reopened"),
        count_if(isnull("resolved_at")).alias("still_open"),
        avg(hours).alias("avg_hours_to_resolve"),
        F.max(hours).alias("max_hours_to_resolve"),
    )


def compute_shift_metrics(events: DataFrame, shifts: Shifts) -> DataFrame:
    """Return tracker rows with the start-of-shift, new, resolved and end-of-shift case counts for each shift."""
    state_events = get_state_events(events).filter(
        in_date_range(col("event_time"), None, shifts.last)
    )
    movements = get_state_changes(
        state_events.select("case_id", "event_time", "event_id", "is_open"), "case_id"
    ).select(lit(CASES_SECTION), "event_time", when(col("is_open"), 1).otherwise(-1))
    # Seed a zero-change row so that the section reports zeros even if the event log is empty.
    seed_df = create_literal_df(
        events.sparkSession,
        [(CASES_SECTION, shifts.first, 0)],
        "section string, time timestamp_ntz, change int",
    )
    balances = compute_period_balances(
        seed_df.union(movements), ["section"], shifts
    ).toDF("section", "report_date", *METRIC_COLUMNS)
    return balances.unpivot(["report_date", "section"], None, "metric", "value")


def build_queue_date_spine(
    spark: SparkSession, first_date: date, last_date: date
) -> DataFrame:
    """Build a date spine with one row per ``snapshot_date`` in the range and queue (``section``)."""
    queues = create_literal_df(spark, [(queue,) for queue in QUEUES], "section string")
    return queues.select(
        explode_date_range(first_date, last_date).alias("snapshot_date"), "section"
    )


def count_open_cases(
    events: DataFrame, first_date: date, last_date: date, run_time: timedelta
) -> DataFrame:
    """Count open cases per queue as of ``run_time`` on each date, excluding events that arrived later.

    Events are pre-aggregated to one per case and run, so the number of dates bounds each window partition's size.
    """
    runs = Shifts(first_date, last_date, run_time, run_time)
    effective_date = greatest(runs.period_of(col("recorded_at")), lit(first_date))
    latest_per_run = (
        get_state_events(events)
        .filter(in_date_range(col("recorded_at"), None, last_date))
        .groupBy("case_id", day_start(effective_date).alias("since"))
        .agg(
            F.max(struct("event_time", "event_id", "is_open", "queue_name")).alias(
                "state"
            )
        )
    )
    case_window = Window.partitionBy("case_id").orderBy("since")
    state_history = latest_per_run.select(
        F.max("state").over(case_window).alias("state"),
        "since",
        lead("since").over(case_window).alias("until"),
    )
    open_spans = state_history.filter("state.is_open").withColumn(
        "section", col("state.queue_name")
    )
    counts = compute_period_balances(
        spans_to_movements(open_spans, "since", "until"), ["section"], runs
    ).select(
        col("period").alias("snapshot_date"),
        "section",
        col("closing").alias("open_count"),
    )
    return (
        build_queue_date_spine(events.sparkSession, first_date, last_date)
        .join(counts, ["snapshot_date", "section"], "left")
        .fillna(0)
    )


def case_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the case event log into open intervals per case, so that counts account for reopens."""
    return build_case_intervals(read_table(spark, data_dir, "case_events"))


def case_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case resolution times and reopen counts per queue and week."""
    return summarize_resolution_times(
        build_case_intervals(read_table(spark, data_dir, "case_events"))
    )

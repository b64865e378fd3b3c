"""Yard throughput metrics: trailer arrivals, departures and on-site counts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    extract,
    isnotnull,
    isnull,
    lit,
    row_number,
    theta_sketch_estimate,
    to_date,
    weekofyear,
    when,
)

from yardlight.config.clock import EXTRACT_TIME, HISTORY_START, SHIFT_END, SHIFT_START
from yardlight.functions.freight import clamp_non_negative
from yardlight.functions.sketches import distinct_sketch, union_sketches
from yardlight.functions.times import week_start
from yardlight.operators.balances import (
    Shifts,
    Weeks,
    compute_period_balances,
    spans_to_movements,
)
from yardlight.plans.yard.visits import build_facility_stays, is_stale, stay_hours
from yardlight.session import resolve_output_folder
from yardlight.sinks.exports import export_csv
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table

TOP_SITES = 20
TRAILING_WEEKS = 6


def compute_yard_balances(
    visits: DataFrame, periods: Shifts | Weeks, as_of: datetime
) -> DataFrame:
    """Count on-site trailers, arrivals and departures per facility and period.

    Excludes stale visits and visits whose check-out precedes their check-in.
    """
    is_valid_interval = isnull("checkout_time") | (
        col("checkout_time") >= col("checkin_time")
    )
    movements = spans_to_movements(
        visits.filter(~is_stale(as_of) & is_valid_interval),
        "checkin_time",
        "checkout_time",
    )
    return compute_period_balances(movements, ["facility_code"], periods)


def build_metric_cube(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate completed visit counts and mean dwell in days by ISO week, at site and network grain.

    Negative durations are clamped to zero. Sites are ranked after aggregation, so each week's window
    partition holds one row per facility.
    """
    checkout_date = to_date("checkout_time")
    completed_visits = visits.filter(
        isnotnull("checkout_time") & ~is_stale(as_of)
    ).select(
        extract(lit("YEAROFWEEK"), checkout_date).alias("year"),
        weekofyear(checkout_date).alias("week"),
        "facility_code",
        (clamp_non_negative(stay_hours()) / 24).alias("days"),
    )
    site_week_key = ["year", "week", "facility_code"]
    totals = completed_visits.groupingSets(
        [site_week_key, ["year", "week"]], *site_week_key
    ).agg(avg("days").alias("avg_metric"), count("*").alias("item_count"))
    is_site = isnotnull("facility_code")
    rank_window = Window.partitionBy("year", "week", is_site).orderBy(
        desc("item_count"), "facility_code"
    )
    return totals.withColumn(
        "site_rank", when(is_site, row_number().over(rank_window))
    ).select(
        "year",
        "week",
        when(is_site, "site").otherwise("network").alias("grain"),
        coalesce("facility_code", lit("Overall")).alias("node"),
        "site_rank",
        (col("site_rank") <= TOP_SITES).cast("int").alias("is_top_20"),
        "avg_metric",
        "item_count",
    )


def estimate_distinct_trailers(events: DataFrame) -> DataFrame:
    """Estimate distinct trailers per facility for each week and its trailing window, using weekly theta sketches."""
    valid_events = events.filter(
        isnotnull("facility_code")
        & isnotnull("equipment_number")
        & isnotnull("event_time")
    )
    weekly_sketches = valid_events.groupBy(
        "facility_code", week_start(col("event_time")).alias("week")
    ).agg(
        count("*").alias("events"), distinct_sketch("equipment_number").alias("sketch")
    )
    is_reporting_week = col("age") == 0
    return (
        weekly_sketches.withColumn("age", explode(lit(list(range(TRAILING_WEEKS)))))
        .groupBy("facility_code", date_add("week", col("age") * 7).alias("week_start"))
        .agg(
            F.max(when(is_reporting_week, col("events"))).alias("events"),
            F.max(when(is_reporting_week, theta_sketch_estimate("sketch"))).alias(
                "trailers"
            ),
            theta_sketch_estimate(union_sketches("sketch")).alias(
                f"trailers_{TRAILING_WEEKS}_weeks"
            ),
        )
        .filter(isnotnull("events"))
    )


def shift_yard_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    first_date: date = HISTORY_START,
) -> DataFrame:
    """Count on-site trailers at the start and end of each shift, plus arrivals and departures during the shift."""
    visits = build_facility_stays(read_table(spark, data_dir, "yard_gate_events"))
    balances = compute_yard_balances(
        visits, Shifts(first_date, as_of.date(), SHIFT_START, SHIFT_END), as_of
    )
    return balances.withColumnsRenamed(
        {"period": "report_date", "opening": "sos", "closing": "eos"}
    )


def weekly_review_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    first_date: date = HISTORY_START,
    output: str | None = None,
) -> DataFrame:
    """Weekly: overwrite ``weekly_bridge`` partitions from ``first_date`` on with opening-to-closing trailer balances."""
    weeks = Weeks.spanning(first_date, as_of.date())
    balances = compute_yard_balances(
        build_facility_stays(read_table(spark, data_dir, "yard_gate_events")),
        weeks,
        as_of,
    )
    bridge_table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/weekly_bridge",
        partition_by="week_start",
    )
    rows = balances.withColumnRenamed("period", "week_start")
    bridge_table.replace_dates(
        rows, lambda partition_date: weeks.first <= partition_date <= weeks.last
    )
    return bridge_table.read()


def weekly_metric_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
) -> DataFrame:
    """Weekly: write volume and dwell for the network and its ranked sites to ``weekly_cube``, and export it as CSV."""
    folder = resolve_output_folder(spark, output)
    visits = build_facility_stays(read_table(spark, data_dir, "yard_gate_events"))
    cube = Table(spark, f"{folder}/weekly_cube").replace(
        build_metric_cube(visits, as_of)
    )
    export_csv(cube, f"{folder}/weekly_cube_csv", as_of)
    return cube


def approx_distinct_trailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trailer counts per facility, weekly and over a trailing six-week window."""
    return estimate_distinct_trailers(read_table(spark, data_dir, "yard_gate_events"))

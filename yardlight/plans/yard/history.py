"""Daily tables of closing snapshots and departed trailers."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit, struct, to_date, when

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import nulls_last_sort_key
from yardlight.functions.freight import YARD_TIME_ZONE, dwell_hours
from yardlight.functions.times import (
    day_start,
    descending_time_key,
    timestamp_ntz_literal,
    is_on_any_date,
    utc_to_local,
)
from yardlight.operators.joins import broadcast_if_small, lookup_join, spell_out
from yardlight.plans.yard.inputs import SnapshotInputs, YardSources
from yardlight.plans.yard.positions import positions_by_mark
from yardlight.plans.yard.snapshot import (
    SNAPSHOT_COLUMNS,
    assemble_snapshot,
    with_appointments,
)
from yardlight.plans.yard.visits import (
    CHECK_IN,
    EXIT_EVENT_TYPES,
    build_closing_lifecycles,
    filter_home_region_events,
    is_event_type,
    passages,
    first_open_day,
)
from yardlight.session import cached, materialize, resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table

log = logging.getLogger(__name__)


def _collect_distinct_dates(dates_df: DataFrame) -> list[date]:
    """Collect the sorted, distinct values of a single date column. Low cardinality makes this safe for the driver."""
    return sorted(day for (day,) in dates_df.distinct().dropna().collect())


def get_reported_dates(updates: DataFrame, but: Iterable[date] = ()) -> list[date]:
    """Return the dates with yard updates, oldest first, excluding those in ``but``.

    The scan skips files that contain only excluded dates.
    """
    return _collect_distinct_dates(
        updates.filter(~is_on_any_date(col("updated_timestamp"), but)).select(
            to_date("updated_timestamp")
        )
    )


def build_closing_details(
    inputs: SnapshotInputs, as_of: datetime, dates: Sequence[date]
) -> DataFrame:
    """Build the rows of :func:`build_closing_snapshots`, including intermediate columns.

    Identical rows are collapsed into one, with their count in ``copies``.
    """
    updates = inputs.updates.filter(is_on_any_date(col("updated_timestamp"), dates))
    close_date = least(to_date("updated_timestamp"), lit(first_open_day(as_of)))
    enriched_positions = with_appointments(
        positions_by_mark(updates), inputs.appointments
    )
    end_of_day = day_start(col("close_date")) + lit(timedelta(days=1, seconds=-1))
    return assemble_snapshot(
        enriched_positions.withColumn("close_date", close_date),
        build_closing_lifecycles(
            inputs.events, updates.withColumn("close_date", close_date), as_of, dates
        ),
        inputs.facilities,
        least(end_of_day, timestamp_ntz_literal(as_of)),
        visit_key=["equipment_visit_id", "close_date"],
    )


def build_closing_snapshots(
    inputs: SnapshotInputs, as_of: datetime, dates: Sequence[date]
) -> DataFrame:
    """Reconstruct the live snapshot as of the end of each given date, in a single pass."""
    return spell_out(
        build_closing_details(inputs, as_of, dates), "snapshot_date"
    ).select(*SNAPSHOT_COLUMNS)


def append_history(
    history: Table, inputs: SnapshotInputs, dates: Sequence[date], as_of: datetime
) -> None:
    """Overwrite the history partitions for ``dates`` with their closing snapshots.

    Dates before the ``as_of`` date are marked as closed; the current date is recomputed on a later run.
    """
    snapshots = build_closing_snapshots(inputs, as_of, dates)
    closed_dates = set(history.notes.get("closed", ())) - set(map(str, dates))
    closed_dates.update(str(day) for day in dates if day < as_of.date())
    history.replace_dates(
        snapshots, lambda day: day in dates, closed=sorted(closed_dates)
    )
    log.info(
        "%s: stored %d dates from %s to %s",
        history.path,
        len(dates),
        min(dates),
        max(dates),
    )


def get_departed_trailers(events: DataFrame) -> DataFrame:
    """Return one row per checked-out visit and trailer number, with its departure facility and yard-local times."""
    yard_time = col("yard_time")
    exit_event = struct(
        descending_time_key(yard_time), *nulls_last_sort_key("facility_code"), yard_time
    )
    visits = (
        passages(filter_home_region_events(events))
        .withColumn("yard_time", utc_to_local(col("event_time"), YARD_TIME_ZONE))
        .groupBy("equipment_visit_id", "equipment_number")
        .agg(
            F.min(when(is_event_type(CHECK_IN), yard_time)).alias("checkin_time"),
            F.min(when(is_event_type(*EXIT_EVENT_TYPES), exit_event)).alias("exit"),
        )
    )
    checkout_time = col("exit.yard_time")
    return visits.filter(isnotnull("exit")).select(
        "equipment_visit_id",
        "equipment_number",
        "exit.facility_code",
        to_date(checkout_time).alias("checkout_date"),
        "checkin_time",
        checkout_time.alias("checkout_time"),
        dwell_hours(col("checkin_time"), checkout_time).alias("dwell_hours"),
    )


def correct_departures(
    table: Table, events: DataFrame, received_since: datetime
) -> None:
    """Recompute visits with events received since ``received_since``, rewriting only their old and new partitions."""
    visit_key = ["equipment_visit_id"]
    affected_visits = (
        passages(events)
        .filter(col("received_at") >= timestamp_ntz_literal(received_since))
        .select(*visit_key)
        .distinct()
    )
    affected_visits, existing = (
        broadcast_if_small(materialize(affected_visits)),
        table.read(),
    )

    def filter_affected_visits(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_visits, visit_key, "left_semi")

    with cached(get_departed_trailers(filter_affected_visits(events))) as corrected:
        dates = _collect_distinct_dates(
            filter_affected_visits(existing)
            .unionByName(corrected)
            .select("checkout_date")
        )
        unchanged = lookup_join(
            existing.filter(col("checkout_date").isin(*dates)),
            affected_visits,
            visit_key,
            "left_anti",
        )
        table.replace_dates(unchanged.unionByName(corrected), lambda day: day in dates)


def yard_history_append(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    dates_per_write: int = 92,
) -> DataFrame:
    """Daily job: add missing closing snapshots to ``yard_history`` and return the full history.

    Pass ``first_date``, ``last_date`` or both to recompute that date or range even if it already exists. Long
    backfills are written in batches of ``dates_per_write`` dates, so an interrupted run can resume.
    """
    sources = YardSources.read(spark, data_dir)
    path = f"{resolve_output_folder(spark, output)}/yard_history"
    history = Table(spark, path, partition_by="snapshot_date", rebalance=False)
    if first_date or last_date:
        first = first_date or last_date
        last = last_date or first_date
        dates = [
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        ]
    else:
        dates = get_reported_dates(
            sources.updates,
            but=map(date.fromisoformat, history.notes.get("closed", ())),
        )
    if history.exists and not dates:
        return history.read()
    inputs = sources.on(dates)
    for start in range(0, len(dates), dates_per_write):
        append_history(history, inputs, dates[start : start + dates_per_write], as_of)
    return (
        history.read()
        if history.exists
        else build_closing_snapshots(inputs, as_of, dates)
    )


def processed_trailers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    received_since: datetime | None = None,
) -> DataFrame:
    """Daily: keep ``processed_trailers``, the trailers that have left the yard, divided by day of check-out.

    With ``received_since`` an existing table is corrected for the events received from then on; otherwise it
    is rebuilt.
    """
    events = read_table(spark, data_dir, "yard_gate_events")
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output)}/processed_trailers",
        partition_by="checkout_date",
    )
    if not (received_since and table.exists):
        return table.replace(get_departed_trailers(events))
    correct_departures(table, events, received_since)
    return table.read()

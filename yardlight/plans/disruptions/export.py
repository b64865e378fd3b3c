"""Daily export of queue counts and shift metrics."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlight.config.clock import EXTRACT_TIME, HISTORY_START, SHIFT_END, SHIFT_START
from yardlight.errors import DataQualityError, ConfigError
from yardlight.functions.times import explode_date_range
from yardlight.operators.balances import Shifts
from yardlight.plans.disruptions.balance import find_unbalanced_dates
from yardlight.plans.disruptions.cases import (
    QUEUES,
    count_open_cases,
    build_queue_date_spine,
    compute_shift_metrics,
    get_state_events,
)
from yardlight.session import cached, materialize, resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.literals import create_literal_df
from yardlight.sources.warehouse import read_table

log = logging.getLogger(__name__)

TICKET_KEY = ("snapshot_date", "section")
TRACKER_KEY = ("report_date", "section", "metric")


def open_ticket_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of open-ticket counts per date and queue (first write wins)."""
    return Table(spark, f"{folder}/ticket_snapshot")


def has_missing_counts(table: Table, first_date: date, last_date: date) -> bool:
    """Return whether any queue's count is missing for a date from ``first_date`` to ``last_date``."""
    return (
        not table.exists
        or not table.absent(
            build_queue_date_spine(table.spark, first_date, last_date), TICKET_KEY
        ).isEmpty()
    )


def find_missing_shifts(
    tracker: Table, first_date: date, last_date: date
) -> Shifts | None:
    """Return the shifts from the tracker's first to last missing date in the range, or None if none is missing."""
    if tracker.exists:
        date_spine = tracker.spark.range(1).select(
            explode_date_range(first_date, last_date).alias("report_date")
        )
        first_date, last_date = (
            tracker.absent(date_spine, ["report_date"])
            .agg(F.min("report_date"), F.max("report_date"))
            .first()
        )
    return first_date and Shifts(first_date, last_date, SHIFT_START, SHIFT_END)


def build_manual_counts(
    spark: SparkSession, day: date, tickets: Sequence[int]
) -> DataFrame:
    """Build ticket snapshot rows from manually entered counts, one per queue."""
    if len(tickets) != len(QUEUES):
        raise ConfigError(f"give one ticket count for each of {', '.join(QUEUES)}")
    rows = [(day, queue, count) for queue, count in zip(QUEUES, tickets, strict=True)]
    return create_literal_df(
        spark, rows, "snapshot_date date, section string, open_count bigint"
    )


def require_balance(metrics: DataFrame) -> None:
    """Raise ``DataQualityError`` if any date's metrics do not balance, reporting the earliest such date."""
    if failure := find_unbalanced_dates(metrics).orderBy("report_date").first():
        raise DataQualityError(f"shift figures do not balance: {failure.asDict()}")


def append_metrics(tracker: Table, metrics: DataFrame) -> None:
    """Validate that all metrics balance, then append those missing from the tracker in a single write."""
    with cached(metrics):
        require_balance(metrics)
        tracker.insert_absent(metrics, TRACKER_KEY)


def ticket_snapshot_insert(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    first_date: date = HISTORY_START,
    output: str | None = None,
) -> DataFrame:
    """Insert each day's first open-ticket count per queue into ``ticket_snapshot``, and return that table.

    Counts are taken at the start and end of every shift up to ``as_of``. End-of-shift counts only fill in for
    missing start-of-shift counts, and are not computed if none are missing.
    """
    events = read_table(spark, data_dir, "case_events")
    table = open_ticket_table(spark, resolve_output_folder(spark, output))
    for run_time in (SHIFT_START, SHIFT_END):
        last_date = (as_of - run_time).date()
        if has_missing_counts(table, first_date, last_date):
            table.insert_absent(
                count_open_cases(events, first_date, last_date, run_time), TICKET_KEY
            )
    return table.read()


def disruption_shift_export(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    report_date: date | None = None,
    first_date: date = HISTORY_START,
    tickets: tuple[int, ...] = (),
    output: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Compute daily shift metrics up to ``report_date``, validate the balance and append them to ``case_tracker``.

    ``report_date`` defaults to the date of the last shift completed by ``as_of``. Its start-of-shift counts for the
    four queues are inserted into ``ticket_snapshot`` if missing, from ``tickets`` if given or else from the case log.
    An imbalance fails the run and appends nothing to the tracker. A dry run validates the metrics and returns the rows
    it would append. The case log is scanned once, or not at all if nothing is missing.
    """
    report_date = report_date or (as_of - SHIFT_END).date()
    folder = resolve_output_folder(spark, output)
    tracker = Table(spark, f"{folder}/case_tracker")
    ticket_table = open_ticket_table(spark, folder)
    shifts = find_missing_shifts(tracker, min(first_date, report_date), report_date)
    events = read_table(spark, data_dir, "case_events")
    if dry_run:
        metrics = (
            compute_shift_metrics(events, shifts) if shifts else tracker.read().limit(0)
        )
        require_balance(metrics)
        return tracker.absent(metrics, TRACKER_KEY)
    if tickets:
        ticket_table.insert_absent(
            build_manual_counts(spark, report_date, tickets), TICKET_KEY
        )
    elif has_missing_counts(ticket_table, report_date, report_date):
        events = materialize(get_state_events(events).drop("note", "facility_code"))
        ticket_table.insert_absent(
            count_open_cases(events, report_date, report_date, SHIFT_START), TICKET_KEY
        )
    if shifts:
        append_metrics(tracker, compute_shift_metrics(events, shifts))
    log.info("%s: complete up to %s", tracker.path, report_date)
    return tracker.read()

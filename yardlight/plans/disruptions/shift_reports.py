"""Ingestion of shift reports, which desks submit as JSON rows of ``[label, section, metric, date, value]``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    to_date,
    transform,
    try_divide,
    try_element_at,
    when,
)

from yardlight.functions.branching import first_match, evaluate_once
from yardlight.functions.casts import INTEGER, is_full_match, safe_date
from yardlight.operators.trends import with_lagged_values
from yardlight.plans.disruptions.balance import (
    CASES_SECTION,
    METRIC_COLUMNS,
    balance_outcome,
)
from yardlight.session import cached, resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.landing import (
    get_json_number,
    read_channel,
    filter_unprocessed_files,
    with_typed_json_rows,
)

log = logging.getLogger(__name__)

ROW_LENGTH = 5
DATE_LENGTH = len("yyyy-MM-dd")
TREND_DAYS = {"day": 1, "week": 7}


def _parse_entry(row: Column, index: Column) -> Column:
    """Parse a report row into a struct. Blank values become 0, decimals are truncated and other text becomes null."""
    label, section, metric, raw_date, raw_value = (
        get(row["texts"], i) for i in range(ROW_LENGTH)
    )
    value = first_match(
        [
            (raw_value.isNull() | (raw_value == ""), 0),
            (is_full_match(raw_value, INTEGER), raw_value.try_cast("long")),
        ],
        get_json_number(row, ROW_LENGTH - 1).try_cast("long"),
    )
    return struct(
        (index + 1).alias("position"),
        label.alias("run_label"),
        section.alias("section"),
        metric.alias("metric"),
        safe_date(substring(raw_date, 1, DATE_LENGTH)).alias("report_date"),
        value.alias("value"),
        raw_value.alias("value_text"),
    )


def _last_metric_value(metric: str) -> Column:
    """Return a report's last non-null value of a case metric for the date on which the report landed."""
    matching_entries = F.filter(
        "entries",
        lambda entry: (entry["metric"] == metric)
        & (entry["section"] == CASES_SECTION)
        & (entry["report_date"] == to_date("landed_at"))
        & entry["value"].isNotNull(),
    )
    return try_element_at(matching_entries, lit(-1))["value"]


def check_reports(files: DataFrame) -> DataFrame:
    """Return one row per report with its ``entries``, four metrics and validation ``outcome``, without a shuffle."""
    is_well_formed = forall("rows", lambda row: array_size(row["texts"]) == ROW_LENGTH)
    outcome_rules = [
        (isnull("entries"), "unreadable"),
        (array_size("entries") == 0, "empty"),
    ]
    return (
        with_typed_json_rows(files)
        .withColumn(
            "entries",
            evaluate_once(when(is_well_formed, transform("rows", _parse_entry))),
        )
        .withColumn(
            "figures",
            evaluate_once(
                struct(
                    *(
                        _last_metric_value(metric).alias(name)
                        for metric, name in METRIC_COLUMNS.items()
                    )
                )
            ),
        )
        .select("file_id", "sender", "entries", "figures.*")
        .withColumn("outcome", first_match(outcome_rules, balance_outcome()))
    )


def get_balanced_entries(reports: DataFrame) -> DataFrame:
    """Explode the entries of balanced reports; ``value`` is null where ``value_text`` could not be parsed."""
    return reports.filter(col("outcome") == "balanced").select(
        "file_id", "sender", inline("entries")
    )


def to_tracker_rows(entries: DataFrame) -> DataFrame:
    """Drop entries with a null value and project the rest to the tracker schema."""
    return entries.filter(isnotnull("value")).select(
        "file_id",
        "position",
        "sender",
        "run_label",
        "section",
        "metric",
        "report_date",
        "value",
    )


def compute_trends(tracker: DataFrame) -> DataFrame:
    """Compute each metric's daily total and its change from exactly one day and one week earlier."""
    series_keys = ["sender", "section", "metric"]
    dated_rows = tracker.filter(isnotnull("report_date"))
    totals = dated_rows.groupBy(*series_keys, "report_date").agg(
        F.sum("value").alias("total")
    )
    changes = {period: col("total") - col(period) for period in TREND_DAYS}
    return with_lagged_values(
        totals, series_keys, "report_date", "total", TREND_DAYS
    ).select(
        *totals.columns,
        *(change.alias(f"{period}_change") for period, change in changes.items()),
        *(
            try_divide(change, period).alias(f"{period}_change_ratio")
            for period, change in changes.items()
        ),
    )


def shift_balance_gate(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Validate every submitted shift report: start-of-shift cases + new - resolved must equal end-of-shift cases."""
    reports = check_reports(read_channel(spark, data_dir, "shift", landing))
    return reports.select("file_id", *METRIC_COLUMNS.values(), "outcome")


def shift_tracker_append(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    landing: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Idempotently append balanced shift reports to ``shift_tracker``, and return the tracker.

    Rows with an unparseable value go to ``shift_quarantine``. Each file's outcome is recorded in ``shift_files``, so
    no file is parsed twice. A dry run returns the rows it would append and logs their count.
    """
    folder = resolve_output_folder(spark, output)
    tracker = Table(spark, f"{folder}/shift_tracker")
    quarantine = Table(spark, f"{folder}/shift_quarantine")
    processed_files = Table(spark, f"{folder}/shift_files")
    reports = check_reports(
        filter_unprocessed_files(
            read_channel(spark, data_dir, "shift", landing), processed_files
        )
    )
    entries = get_balanced_entries(reports)
    new_rows = tracker.absent(to_tracker_rows(entries), ["file_id"])
    if dry_run:
        log.info("%s: would append %d rows", tracker.path, new_rows.count())
        return new_rows
    with cached(reports):
        quarantine.insert_absent(
            entries.filter(isnull("value")).drop("value"), ["file_id", "position"]
        )
        tracker.append(new_rows)
        processed_files.append(reports.select("file_id", "sender", "outcome"))
    return tracker.read()


def tracker_trends(
    spark: SparkSession, data_dir: str, *, tracker: str | None = None
) -> DataFrame:
    """Report the day-over-day and week-over-week change of every metric in the shift tracker.

    ``tracker`` is the path of the tracker table. If omitted, the rows are derived from the submitted reports.
    """
    if tracker:
        return compute_trends(Table(spark, tracker).read())
    return compute_trends(
        to_tracker_rows(
            get_balanced_entries(check_reports(read_channel(spark, data_dir, "shift")))
        )
    )

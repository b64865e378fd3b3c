"""Tests for shift metrics and the validation applied before tracker writes. All reports are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    parse_datetime,
    get_file_mtimes,
    make_df,
    make_landed_file,
    collect_sorted_rows,
    stopping_before,
    read_table_rows,
)
from yardlight.errors import DataQualityError, ConfigError
from yardlight.plans.disruptions.cases import case_open_intervals, case_resolution_times
from yardlight.plans.disruptions.export import (
    append_metrics,
    disruption_shift_export,
    find_missing_shifts,
    ticket_snapshot_insert,
)
from yardlight.plans.disruptions.shift_reports import (
    shift_tracker_append,
    tracker_trends,
)
from yardlight.sinks.table import Table
from yardlight.sources.landing import read_channel, filter_unprocessed_files

DAY = date(2026, 3, 12)


@pytest.fixture
def case_log(warehouse):
    """A warehouse with three cases: one reopened, one resolved at shift end and one opened late in the shift."""
    history_by_case = {
        1: [("OPENED", "01:00"), ("RESOLVED", "07:00"), ("REOPENED", "09:00")],
        2: [("OPENED", "06:30"), ("RESOLVED", "18:00")],
        3: [("OPENED", "17:00")],
    }
    transitions = [
        (case_id, event_type, parse_datetime(f"{DAY} {time}"))
        for case_id, history in history_by_case.items()
        for event_type, time in history
    ]
    events = [
        {
            "event_id": event_id,
            "case_id": case_id,
            "event_type": event_type,
            "event_time": time,
            "recorded_at": time,
        }
        for event_id, (case_id, event_type, time) in enumerate(transitions)
    ]
    return warehouse.add(
        "case_events", [{**event, "queue_name": "Queue A"} for event in events]
    )


def make_shift_report(
    file_id, day, start_count, new_count, resolved_count, end_count, *extra_rows
):
    metrics = {
        "SOS": start_count,
        "New": new_count,
        "Resolved": resolved_count,
        "EOS": end_count,
    }
    rows = [["run", "Cases", metric, day, value] for metric, value in metrics.items()]
    return make_landed_file(
        file_id, "shift", "desk", json.dumps([*rows, *extra_rows]), f"{day} 18:30"
    )


def test_export_counts_reopened_cases_and_is_idempotent(spark, case_log, output):
    for ticket_counts in ((1, 2, 3, 4), (9, 9, 9, 9)):
        tracker_df = disruption_shift_export(
            spark, case_log.path, first_date=DAY, tickets=ticket_counts, output=output
        )
        assert collect_sorted_rows(tracker_df, "metric", "value") == [
            ("EOS", 2),
            ("New", 3),
            ("Resolved", 2),
            ("SOS", 1),
        ]
        assert read_table_rows(spark, f"{output}/ticket_snapshot", "open_count") == [
            (1,),
            (2,),
            (3,),
            (4,),
        ]


def test_morning_ticket_counts_fall_back_to_case_log(spark, case_log, output):
    disruption_shift_export(spark, case_log.path, output=output)
    counts = read_table_rows(spark, f"{output}/ticket_snapshot")
    assert counts == [
        (DAY, "Queue A", 1),
        (DAY, "Queue B", 0),
        (DAY, "Queue C", 0),
        (DAY, "Queue D", 0),
    ]


def test_export_dry_run_writes_nothing(spark, case_log, output):
    metrics_df = disruption_shift_export(
        spark,
        case_log.path,
        first_date=DAY,
        tickets=(1, 2, 3, 4),
        output=output,
        dry_run=True,
    )
    assert metrics_df.count() == 4
    assert not Path(output).exists()


def test_export_requires_ticket_count_for_every_queue(spark, case_log, output):
    with pytest.raises(ConfigError, match="Queue D"):
        disruption_shift_export(spark, case_log.path, tickets=(1, 2), output=output)


@pytest.mark.parametrize(
    "figures",
    [{"SOS": 1, "New": 3, "Resolved": 2, "EOS": 3}, {"SOS": 0, "New": 0, "EOS": 0}],
)
def test_append_rejects_unbalanced_metrics(spark, output, figures):
    rows = [(DAY, "Cases", metric, value) for metric, value in figures.items()]
    metrics_df = make_df(
        spark, "report_date date, section string, metric string, value bigint", rows
    )
    with pytest.raises(DataQualityError, match="do not balance"):
        append_metrics(Table(spark, output), metrics_df)
    assert not Path(output).exists()


def test_ticket_snapshot_inserts_only_missing_counts(spark, case_log, output):
    existing_df = make_df(
        spark,
        "snapshot_date date, section string, open_count bigint",
        [(DAY, "Queue B", 7)],
    )
    Table(spark, f"{output}/ticket_snapshot").replace(existing_df)
    counts_df = ticket_snapshot_insert(
        spark, case_log.path, first_date=DAY, output=output
    )
    assert collect_sorted_rows(counts_df, "section", "open_count") == [
        ("Queue A", 1),
        ("Queue B", 7),
        ("Queue C", 0),
        ("Queue D", 0),
    ]

    mtimes_before = get_file_mtimes(output)
    ticket_snapshot_insert(spark, case_log.path, first_date=DAY, output=output)
    assert get_file_mtimes(output) == mtimes_before


def test_balanced_reports_are_appended_once(spark, warehouse, output, monkeypatch):
    malformed_row = ["run", "Yard", "Trailers", "2026-03-11", "many"]
    files = [
        make_shift_report(1, "2026-03-11", 4, "2", 1.9, 5, malformed_row),
        make_shift_report(2, "2026-03-11", 1, 1, 1, 2),
    ]
    warehouse.add("landed_files", files)
    assert (
        shift_tracker_append(spark, warehouse.path, output=output, dry_run=True).count()
        == 4
    )
    assert not Path(output).exists()

    with stopping_before(monkeypatch, "shift_tracker"), pytest.raises(Stopped):
        shift_tracker_append(spark, warehouse.path, output=output)
    shift_tracker_append(spark, warehouse.path, output=output)
    warehouse.add("landed_files", [make_shift_report(3, "2026-03-12", 5, None, "", 5)])
    tracker_df = shift_tracker_append(spark, warehouse.path, output=output)
    assert [
        value
        for *_, value in collect_sorted_rows(tracker_df, "file_id", "position", "value")
    ] == [4, 2, 1, 5, 5, 0, 0, 5]
    assert read_table_rows(
        spark, f"{output}/shift_quarantine", "file_id", "position", "value_text"
    ) == [(1, 5, "many")]

    trends_df = tracker_trends(
        spark, warehouse.path, tracker=f"{output}/shift_tracker"
    ).filter("metric = 'SOS'")
    assert collect_sorted_rows(
        trends_df, "total", "day_change", "day_change_ratio"
    ) == [(4, None, None), (5, 1, 0.25)]


def test_unbalanced_report_is_marked_as_processed(spark, warehouse, output):
    warehouse.add(
        "landed_files",
        [
            make_shift_report(1, "2026-03-01", 1, 1, 1, 2),
            make_shift_report(2, "2026-03-02", 1, 1, 1, 1),
        ],
    )
    shift_tracker_append(spark, warehouse.path, output=output)
    assert read_table_rows(spark, f"{output}/shift_files", "file_id", "outcome") == [
        (1, "unbalanced"),
        (2, "balanced"),
    ]
    assert filter_unprocessed_files(
        read_channel(spark, warehouse.path, "shift"),
        Table(spark, f"{output}/shift_files"),
    ).isEmpty()


def test_export_computes_only_missing_shifts(spark, case_log, output):
    first_date = date(2026, 3, 1)
    disruption_shift_export(
        spark,
        case_log.path,
        first_date=first_date,
        report_date=date(2026, 3, 10),
        output=output,
    )
    missing_shifts = find_missing_shifts(
        Table(spark, f"{output}/case_tracker"), first_date, DAY
    )
    assert (missing_shifts.first, missing_shifts.last) == (date(2026, 3, 11), DAY)
    assert (
        disruption_shift_export(
            spark, case_log.path, first_date=first_date, output=output
        ).count()
        == 4 * 12
    )

    mtimes_before = get_file_mtimes(output)
    for dry_run in (False, True):
        disruption_shift_export(
            spark, case_log.path, first_date=first_date, output=output, dry_run=dry_run
        )
    assert get_file_mtimes(output) == mtimes_before


def test_reopened_case_has_two_open_intervals(spark, case_log):
    assert collect_sorted_rows(
        case_open_intervals(spark, case_log.path).drop("queue_name")
    ) == [
        (1, 1, parse_datetime(f"{DAY} 01:00"), parse_datetime(f"{DAY} 07:00")),
        (1, 2, parse_datetime(f"{DAY} 09:00"), None),
        (2, 1, parse_datetime(f"{DAY} 06:30"), parse_datetime(f"{DAY} 18:00")),
        (3, 1, parse_datetime(f"{DAY} 17:00"), None),
    ]
    assert collect_sorted_rows(case_resolution_times(spark, case_log.path)) == [
        ("Queue A", date(2026, 3, 9), 4, 1, 2, 8.75, 11.5)
    ]

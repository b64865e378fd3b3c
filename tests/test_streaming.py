"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from datetime import timedelta
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    parse_datetime,
    run_sql_definition,
    get_file_mtimes,
    make_gate_event,
    make_landed_file,
    collect_sorted_rows,
    stopping_before,
    read_table_rows,
)
from yardlight.sinks.table import Table
from yardlight.streaming.alerts import stream_dwell_alerts
from yardlight.streaming.cases import stream_case_backlog
from yardlight.streaming.feeds import stream_carrier_feed_ingest
from yardlight.streaming.polls import stream_poll_heartbeat, stream_shipment_upsert
from yardlight.streaming.yard import stream_visit_state, stream_yard_positions

LANDING_SORT_KEY = itemgetter("landed_at", "file_id")

# Each entry is (job, source table, arrival-order sort key, last table written by a micro-batch).
STREAMS = [
    (stream_carrier_feed_ingest, "landed_files", LANDING_SORT_KEY, "carrier_files"),
    (stream_shipment_upsert, "landed_files", LANDING_SORT_KEY, "shipment_runs"),
    (stream_poll_heartbeat, "landed_files", LANDING_SORT_KEY, "poll_alarms"),
    (stream_visit_state, "yard_gate_events", itemgetter("received_at"), "visits"),
    (
        stream_dwell_alerts,
        "yard_gate_events",
        itemgetter("received_at"),
        "dwell_alerts",
    ),
    (stream_yard_positions, "yard_snapshot_raw", str, "positions"),
    (stream_case_backlog, "case_events", itemgetter("recorded_at"), "case_backlog"),
]


def add_rows_in_batches(warehouse, source, rows, max_batches):
    batch_size = len(rows) // max_batches + 1
    for start in range(0, len(rows), batch_size):
        warehouse.add(source, rows[start : start + batch_size])


@pytest.mark.parametrize(
    ("job", "source", "order", "table"),
    STREAMS,
    ids=[job.__name__ for job, *_ in STREAMS],
)
def test_stream_matches_sql_definition_after_mid_batch_crash(
    spark, awkward, warehouse, output, monkeypatch, job, source, order, table
):
    add_rows_in_batches(warehouse, source, sorted(awkward.rows(source), key=order), 3)
    with stopping_before(monkeypatch, table, write_no=2), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        job(spark, warehouse.path, output=output, files_per_batch=1)
    result_df = job(spark, warehouse.path, output=output, files_per_batch=1)
    assert_same_rows(
        collect_sorted_rows(result_df), run_sql_definition(awkward.path, job)
    )


def test_replaying_uncommitted_batch_is_idempotent(spark, warehouse, output, tmp_path):
    late_event = make_gate_event(
        "V", "CHECK_IN", "2026-03-01", received_at=parse_datetime("2026-03-09 00:00:01")
    )
    warehouse.add(
        "yard_gate_events",
        [make_gate_event("V", "LOCATION_AUDIT", "2026-03-02"), late_event],
    )
    stream_visit_state(spark, warehouse.path, output=output)
    # Simulate a crash after the last write but before the checkpoint commit.
    for commit_file in (
        tmp_path / "output" / "progress" / "visits" / "commits"
    ).iterdir():
        commit_file.unlink()
    visits_df = stream_visit_state(spark, warehouse.path, output=output)
    assert collect_sorted_rows(visits_df, "checkin_time", "location_changes") == [
        (None, 1)
    ]
    assert read_table_rows(spark, f"{output}/late_gate_events", "event_type") == [
        ("CHECK_IN",)
    ]


def test_visit_resumed_after_months_keeps_one_row(spark, warehouse, output):
    warehouse.add(
        "yard_gate_events", [make_gate_event("V", "CHECK_IN", "2026-01-01 20:00")]
    )
    stream_visit_state(spark, warehouse.path, output=output)
    warehouse.add(
        "yard_gate_events", [make_gate_event("V", "CHECK_OUT", "2026-03-12 20:00")]
    )
    visits_df = stream_visit_state(spark, warehouse.path, output=output)
    assert collect_sorted_rows(visits_df) == [
        (
            "V",
            "T1",
            parse_datetime("2026-01-01 12:00"),
            parse_datetime("2026-03-12 13:00"),
            0,
        )
    ]


def test_elapsed_time_triggers_alerts_and_late_events_correct_them(
    spark, warehouse, output
):
    def run_alerts_after(hours, *events):
        now = checkin_time + timedelta(hours=hours)
        if events:
            warehouse.add(
                "yard_gate_events", [{**event, "received_at": now} for event in events]
            )
        alerts_df = stream_dwell_alerts(spark, warehouse.path, as_of=now, output=output)
        alert_rows = collect_sorted_rows(alerts_df, "reached_at", "risk_tier")
        return [
            ((reached_at - checkin_time) / timedelta(hours=1), tier)
            for reached_at, tier in alert_rows
        ]

    checkin_time = parse_datetime("2026-03-05 12:00")
    assert run_alerts_after(23, make_gate_event("V", "CHECK_IN", checkin_time)) == []
    assert run_alerts_after(120) == [(24, "Watch"), (72, "High"), (120, "Critical")]
    assert run_alerts_after(
        130, make_gate_event("V", "CHECK_OUT", checkin_time + timedelta(hours=70))
    ) == [(24, "Watch")]
    assert run_alerts_after(
        140, make_gate_event("V", "CHECK_IN", checkin_time - timedelta(hours=2))
    ) == [(22, "Watch"), (70, "High")]


def test_polling_gap_is_reported_while_ongoing(spark, warehouse, output):
    def run_heartbeat_at(time):
        return collect_sorted_rows(
            stream_poll_heartbeat(
                spark,
                warehouse.path,
                as_of=parse_datetime(f"2026-03-12 {time}"),
                output=output,
            )
        )

    warehouse.add(
        "landed_files",
        [
            make_landed_file(
                1, "api", "CARRIER_A", None, "2026-03-12 08:10", http_status=None
            )
        ],
    )
    assert run_heartbeat_at("09:59") == []
    assert run_heartbeat_at("11:30") == [
        ("CARRIER_A", parse_datetime("2026-03-12 09:00"), 2, True)
    ]
    warehouse.add(
        "landed_files",
        [make_landed_file(2, "api", "CARRIER_A", "[]", "2026-03-12 12:05")],
    )
    assert run_heartbeat_at("12:30") == [
        ("CARRIER_A", parse_datetime("2026-03-12 09:00"), 3, False)
    ]


def test_backlog_group_is_removed_when_last_case_is_resolved(spark, warehouse, output):
    def process_event(event_id, event_type, event_time):
        event = {
            "event_id": event_id,
            "case_id": 1,
            "queue_name": "Queue A",
            "event_type": event_type,
        }
        warehouse.add(
            "case_events",
            [
                {
                    **event,
                    "event_time": parse_datetime(event_time),
                    "recorded_at": parse_datetime("2026-03-12"),
                }
            ],
        )
        return collect_sorted_rows(
            stream_case_backlog(spark, warehouse.path, output=output),
            "open_cases",
            "reopened_cases",
        )

    assert process_event(1, "OPENED", "2026-03-01") == [(1, 0)]
    assert process_event(2, "RESOLVED", "2026-03-05") == []
    assert process_event(3, "REOPENED", "2026-03-03") == []
    assert process_event(4, "REOPENED", "2026-03-06") == [(1, 1)]


def test_batch_writes_only_changed_cases_and_updates_oldest_open_case(
    spark, warehouse, output
):
    columns = "case_id event_id event_type event_time"
    common_fields = {"queue_name": "Queue A"}
    warehouse.fill(
        "case_events",
        columns,
        *((n, n, "OPENED", parse_datetime(f"2026-03-0{n}")) for n in range(1, 9)),
        **common_fields,
    )
    stream_case_backlog(spark, warehouse.path, output=output)
    warehouse.fill(
        "case_events",
        columns,
        (1, 9, "RESOLVED", parse_datetime("2026-03-02")),
        **common_fields,
    )
    backlog_df = stream_case_backlog(spark, warehouse.path, output=output)
    assert collect_sorted_rows(backlog_df) == [
        ("Queue A", None, 7, 0, parse_datetime("2026-03-02"))
    ]
    assert [
        Table(spark, f"{output}/{name}").parts().count()
        for name in ("case_states", "open_case_counts")
    ] == [9, 9]
    assert not list(Path(output).rglob("state"))


def test_alerts_are_written_once_and_advancing_time_updates_only_alerts(
    spark, warehouse, output
):
    warehouse.add("yard_gate_events", [make_gate_event("V", "CHECK_IN", "2026-03-05")])
    stream_dwell_alerts(
        spark, warehouse.path, as_of=parse_datetime("2026-03-06"), output=output
    )
    assert len(list(Path(output, "dwell_alerts", "versions").glob("*.json"))) == 1

    mtimes_before = get_file_mtimes(output)
    assert (
        stream_dwell_alerts(
            spark, warehouse.path, as_of=parse_datetime("2026-03-08"), output=output
        ).count()
        == 2
    )
    assert {
        path.relative_to(output).parts[0]
        for path in get_file_mtimes(output).keys() - mtimes_before
    } == {"dwell_alerts"}


def test_visits_and_positions_have_one_row_per_key_for_every_reader(
    spark, warehouse, output, database
):
    for day, event_type in enumerate(["CHECK_IN", "CHECK_OUT"], 1):
        warehouse.add(
            "yard_gate_events", [make_gate_event("V", event_type, f"2026-03-0{day}")]
        )
        warehouse.fill(
            "yard_snapshot_raw",
            "equipment_id updated_timestamp",
            ("T1", parse_datetime(f"2026-03-0{day}")),
        )
        visits_df = stream_visit_state(
            spark, warehouse.path, output=output, catalog_name="freight.visits"
        )
        positions_df = stream_yard_positions(
            spark, warehouse.path, output=output, catalog_name="freight.positions"
        )
    for name, df in (("visits", visits_df), ("positions", positions_df)):
        (current_row,) = collect_sorted_rows(df)
        assert (
            read_table_rows(spark, f"{output}/{name}")
            == collect_sorted_rows(spark.table(f"freight.{name}"))
            == [current_row]
        )

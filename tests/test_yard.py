"""Tests for publishing the yard snapshot and maintaining the daily and weekly tables."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    parse_datetime,
    connect_duckdb,
    make_gate_event,
    collect_single_row,
    collect_sorted_rows,
    read_table_rows,
)
from yardlight.config.clock import EXTRACT_TIME
from yardlight.errors import DataQualityError
from yardlight.plans.governance.preview import query_preview
from yardlight.plans.review.dwell import detention_scorecard, inbound_dwell_flash
from yardlight.plans.review.throughput import weekly_review_bridge
from yardlight.plans.yard.history import processed_trailers, yard_history_append
from yardlight.plans.yard.monitors import (
    facility_zero_inbound,
    network_dwell_sanity,
    snapshot_daily_totals,
    snapshot_grain_violations,
)
from yardlight.plans.yard.snapshot import (
    publish_snapshot,
    yard_snapshot_corrected,
    yard_snapshot_publish,
)
from yardlight.plans.yard.wide import yard_snapshot_wide
from yardlight.sinks.table import Table


def make_yard_position(trailer_id, updated_at="2026-03-12 12:00", **fields):
    defaults = {
        "owner": "FLEET",
        "yard_building_codes": "AAA1",
        "equipment_visit_id": f"V-{trailer_id}",
    }
    return {
        "equipment_id": trailer_id,
        "updated_timestamp": parse_datetime(updated_at),
        **defaults,
        **fields,
    }


def make_appointment(appointment_id, trailer_id, status="ARRIVED", **fields):
    defaults = {"record_version": "1", "unit_count": "40", "facility_code": "AAA1"}
    return {
        "appointment_id": appointment_id,
        "trailer_id": trailer_id,
        "status": status,
        **defaults,
        **fields,
    }


@pytest.fixture
def network(warehouse):
    """Return a warehouse with two empty facilities."""
    nodes = [
        {"node_code": code, "scope": "US", "region_id": 1} for code in ("AAA1", "BBB2")
    ]
    return warehouse.add("facility_nodes", nodes)


@pytest.fixture
def yard(network):
    """Add three trailers checked in 12 hours ago, with valid (T1), null (T2) and unknown (T3) appointment IDs."""
    trailer_ids = ("T1", "T2", "T3")
    network.add(
        "inbound_appointments",
        [make_appointment(f"A-{trailer_id}", trailer_id) for trailer_id in trailer_ids],
    )
    network.add(
        "yard_gate_events",
        [
            make_gate_event(f"V-{trailer_id}", "CHECK_IN", "2026-03-12 08:30")
            for trailer_id in trailer_ids
        ],
    )
    appointment_ids = ("A-T1", None, "A-lost")
    return network.add(
        "yard_snapshot_raw",
        [
            make_yard_position(t, appointment_id=a)
            for t, a in zip(trailer_ids, appointment_ids)
        ],
    )


def test_original_and_corrected_snapshot_rules(spark, yard):
    columns = (
        "equipment_number",
        "appointment_status",
        "inbound_check",
        "yard_dwell_hours",
    )
    assert collect_sorted_rows(yard_snapshot_publish(spark, yard.path), *columns) == [
        ("T1", "ARRIVED", 1, 19.0),
        ("T2", "ARRIVED", 0, 19.0),
        ("T3", None, 0, 19.0),
    ]
    assert collect_sorted_rows(yard_snapshot_corrected(spark, yard.path), *columns) == [
        (trailer_id, "ARRIVED", 1, 12.0) for trailer_id in ("T1", "T2", "T3")
    ]


def test_empty_snapshot_is_not_published(spark, yard, output):
    previous_rows = collect_sorted_rows(
        yard_snapshot_publish(spark, yard.path, output=output)
    )
    yard.add(
        "yard_snapshot_raw",
        [make_yard_position("T1", "2026-03-13 01:00", yard_building_codes="nowhere")],
    )
    assert (
        collect_sorted_rows(yard_snapshot_publish(spark, yard.path, output=output))
        == previous_rows
    )
    with pytest.raises(DataQualityError, match="empty"):
        yard_snapshot_publish(spark, yard.path, output=output, strict=True)


def test_catalog_exposes_latest_published_snapshot(spark, yard, output, database):
    def publish_and_count_trailers(update):
        yard.add("yard_snapshot_raw", [update])
        yard_snapshot_publish(
            spark, yard.path, output=output, catalog_name="freight.yard_live"
        )
        return spark.table("freight.yard_live").count()

    assert publish_and_count_trailers(make_yard_position("T4")) == 4
    assert publish_and_count_trailers(make_yard_position("T5")) == 5
    assert (
        publish_and_count_trailers(
            make_yard_position("T1", "2026-03-13 01:00", yard_building_codes="nowhere")
        )
        == 5
    )


def test_duplicate_keys_are_reported_and_can_block_publishing(spark, yard, output):
    yard.add(
        "inbound_appointments",
        [make_appointment("A-T1", "T1", record_version="1.0", unit_count="41")],
    )
    snapshot_df = yard_snapshot_publish(spark, yard.path, output=output)
    assert read_table_rows(spark, f"{output}/yard_live_repeated_keys") == [
        ("AAA1", "FLEET", "T1", 2, 2)
    ]
    owner_violations_df = snapshot_grain_violations(
        spark, yard.path, table=f"{output}/yard_live", key=("owner",)
    )
    assert collect_sorted_rows(owner_violations_df) == [("FLEET", 4, 4)]

    with pytest.raises(DataQualityError, match="not unique"):
        publish_snapshot(snapshot_df, f"{output}/unique", unique=True, strict=True)
    assert not Table(spark, f"{output}/unique").exists


def test_live_snapshot_files_are_sorted_by_facility(spark, awkward, output):
    yard_snapshot_publish(spark, awkward.path, output=output)
    files = sorted(Path(output, "yard_live").rglob("*.parquet"))
    facility_codes = [
        code
        for path in files
        for code in pq.read_table(path)["facility_code"].to_pylist()
    ]
    assert len(set(facility_codes)) > 1
    assert facility_codes == sorted(facility_codes)


def test_current_day_is_recomputed_after_it_closes(spark, yard, output):
    yard_history_append(spark, yard.path, output=output)
    history_df = yard_history_append(
        spark, yard.path, output=output, as_of=EXTRACT_TIME + timedelta(days=1)
    )
    assert collect_sorted_rows(history_df, "yard_dwell_hours") == [(22.5,)] * 3


def test_late_arriving_date_is_backfilled_between_closed_partitions(
    spark, network, output
):
    network.add(
        "yard_snapshot_raw",
        [
            make_yard_position("T1", "2026-03-01 12:00"),
            make_yard_position("T1", "2026-03-03 12:00"),
        ],
    )
    yard_history_append(spark, network.path, output=output)
    closed_partitions = Table(spark, f"{output}/yard_history").folders
    network.add("yard_snapshot_raw", [make_yard_position("T1", "2026-03-02 12:00")])
    history_df = yard_history_append(spark, network.path, output=output)
    assert [day.day for (day,) in collect_sorted_rows(history_df, "snapshot_date")] == [
        1,
        2,
        3,
    ]
    assert Table(spark, f"{output}/yard_history").folders[:2] == closed_partitions


def test_late_checkout_moves_processed_trailer_to_new_partition(
    spark, warehouse, output
):
    warehouse.add(
        "yard_gate_events",
        [
            make_gate_event("moved", "CHECK_IN", "2026-03-01 20:00"),
            make_gate_event("moved", "CHECK_OUT", "2026-03-02 20:00"),
            make_gate_event("same day", "CHECK_OUT", "2026-03-02 21:00"),
            make_gate_event("other day", "CHECK_OUT", "2026-03-05 20:00"),
        ],
    )
    processed_trailers(spark, warehouse.path, output=output)
    *_, unchanged_partition = Table(spark, f"{output}/processed_trailers").folders

    late_event = make_gate_event(
        "moved",
        "REMOVE_EQUIPMENT",
        "2026-03-03 20:00",
        received_at=parse_datetime("2026-03-12"),
    )
    warehouse.add("yard_gate_events", [late_event])
    for _ in range(2):
        processed_df = processed_trailers(
            spark,
            warehouse.path,
            output=output,
            received_since=parse_datetime("2026-03-11"),
        )
        assert collect_sorted_rows(
            processed_df, "equipment_visit_id", "checkout_date", "dwell_hours"
        ) == [
            ("moved", date(2026, 3, 3), 48.0),
            ("other day", date(2026, 3, 5), None),
            ("same day", date(2026, 3, 2), None),
        ]
    assert unchanged_partition in Table(spark, f"{output}/processed_trailers").folders


def test_zero_inbound_alerts_when_previous_day_exceeds_threshold(
    spark, network, output
):
    inbound_counts = {"AAA1": 101, "BBB2": 100}
    previous_day_positions = [
        make_yard_position(
            f"{code}-{index}",
            "2026-03-11 12:00",
            yard_building_codes=code,
            appointment_id="A",
        )
        for code, count in inbound_counts.items()
        for index in range(count)
    ]
    network.add("inbound_appointments", [make_appointment("A", "other")])
    network.add(
        "yard_snapshot_raw",
        [
            *previous_day_positions,
            make_yard_position("T1", yard_building_codes="AAA1/BBB2"),
        ],
    )
    expected = [("AAA1", 1, 101, True), ("BBB2", 1, 100, False)]
    assert collect_sorted_rows(facility_zero_inbound(spark, network.path)) == expected

    for job in (yard_snapshot_publish, yard_history_append):
        job(spark, network.path, output=output)
    network.add("yard_snapshot_raw", [make_yard_position("T1", "2026-03-13 01:00")])
    assert (
        collect_sorted_rows(
            facility_zero_inbound(spark, network.path, published=output)
        )
        == expected
    )
    assert collect_sorted_rows(facility_zero_inbound(spark, network.path)) == []


def test_latest_daily_totals_skip_empty_snapshots(spark, network):
    updates = [
        make_yard_position(
            "T1",
            f"2026-02-{day:02} 12:00",
            yard_building_codes="AAA1" if day < 9 or day == 18 else "nowhere",
        )
        for day in range(1, 21)
    ]
    network.add("yard_snapshot_raw", updates)
    totals_df = snapshot_daily_totals(spark, network.path)
    changes = [
        (day.day, change)
        for day, change in collect_sorted_rows(
            totals_df, "snapshot_date", "inbound_change"
        )
    ]
    assert changes == [(5, 0), (6, 0), (7, 0), (8, 0), (18, None)]


def test_checks_and_previews_can_use_a_published_snapshot(spark, yard, output):
    yard_snapshot_corrected(spark, yard.path, output=output)
    yard.add("yard_snapshot_raw", [make_yard_position("T9", "2026-03-13 01:00")])
    table_path = f"{output}/yard_corrected"
    assert collect_sorted_rows(
        network_dwell_sanity(spark, yard.path, table=table_path)
    ) == [(0.5, 3, True)]
    assert collect_sorted_rows(
        inbound_dwell_flash(spark, yard.path, table=table_path), "trailers", "units"
    ) == [(3, 120)]
    sql = "SELECT sum(inbound_check) AS inbound FROM yard_corrected"
    assert (
        collect_single_row(query_preview(spark, yard.path, sql=sql, published=output))[
            "inbound"
        ]
        == 3
    )


def test_wide_table_adds_appointment_gate_capacity_and_load_data(spark, network):
    slot_time = parse_datetime("2026-03-12 09:00")
    versions = [
        make_appointment(
            "A", "T1", "NEW", scheduled_datetime=slot_time - timedelta(days=1)
        ),
        make_appointment(
            "A",
            "T1",
            record_version="2",
            scheduled_datetime=slot_time,
            arrival_datetime="2026-03-12 10:30:00",
        ),
    ]
    events = [
        make_gate_event("V-T1", "CHECK_IN", "2026-03-09 08:30"),
        make_gate_event("V-T1", "DOCK_ASSIGN", "2026-03-09 10:30"),
    ]
    planned_load = {
        "shipment_id": "L1",
        "final_destination": "AAA1",
        "account_type": "TRANSFER",
        "unit_count": 70,
    }
    network.add("inbound_appointments", versions).add("yard_gate_events", events).add(
        "load_summary", [planned_load, planned_load]
    )
    network.add(
        "appointments_hourly",
        [{"facility_code": "AAA1", "slot_hour": slot_time, "dock_slots": 4}],
    )
    network.add(
        "yard_snapshot_raw",
        [
            make_yard_position(
                "T1", yard_building_codes="AAA1/ZZZ9", location_code="door-7"
            )
        ],
    )
    expected = {
        "match_type": "fallback",
        "appointment_id": "A",
        "partner_facility_code": "ZZZ9",
        "position_age_hours": 8.5,
        "appointment_versions": 2,
        "postponed_hours": 24.0,
        "arrival_delay_hours": 1.5,
        "true_dwell_hours": 84.0,
        "detention_hours": 36.0,
        "risk_tier": "High",
        "hours_to_dock": 2.0,
        "trailer_visits": 1,
        "utilization_today": 0.25,
        "booked_past_week": 0,
        "planned_transfer_loads": 1,
        "planned_units": 70,
        "yard_trailers_at_doors": 1,
    }
    assert (
        collect_single_row(yard_snapshot_wide(spark, network.path).select(*expected))
        == expected
    )


def test_wide_table_counts_each_trailer_once_despite_join_fanout(spark, yard):
    yard.add(
        "inbound_appointments",
        [
            make_appointment("A-T1", "T1"),
            make_appointment("A-T1", "T1", unit_count="41"),
        ],
    )
    wide_df = yard_snapshot_wide(spark, yard.path).filter("equipment_number = 'T1'")
    count_columns = (
        "yard_trailers",
        "yard_inbound_trailers",
        "yard_inbound_units",
        "appointment_versions",
    )
    assert collect_sorted_rows(wide_df, *count_columns) == [(3, 1, 41, 2)] * 3


def test_weekly_bridge_overwrites_only_weeks_covered_by_run(spark, warehouse, output):
    warehouse.add(
        "yard_gate_events", [make_gate_event("early", "CHECK_IN", "2026-02-24")]
    )
    weekly_review_bridge(
        spark, warehouse.path, output=output, first_date=date(2026, 2, 23)
    )
    warehouse.add(
        "yard_gate_events", [make_gate_event("late", "CHECK_IN", "2026-02-25")]
    )
    bridge_df = weekly_review_bridge(
        spark, warehouse.path, output=output, first_date=date(2026, 3, 11)
    )
    assert collect_sorted_rows(bridge_df, "week_start", "opening", "closing") == [
        (date(2026, 2, 23), 0, 1),
        (date(2026, 3, 2), 1, 1),
        (date(2026, 3, 9), 2, 2),
    ]


def test_detention_free_hours_are_configurable(spark, warehouse):
    visit_events = [
        make_gate_event("V", "CHECK_IN", "2026-03-02 00:00"),
        make_gate_event("V", "CHECK_OUT", "2026-03-03 06:00"),
    ]
    warehouse.add("yard_gate_events", visit_events)
    assert (
        collect_single_row(detention_scorecard(spark, warehouse.path))[
            "detention_hours"
        ]
        == 0
    )
    assert (
        collect_single_row(detention_scorecard(spark, warehouse.path, free_hours=24))[
            "detention_hours"
        ]
        == 6
    )

"""Tests for yard dimensions, audits and counts, using datasets small enough to verify by hand."""

from datetime import date

from tests.support import parse_datetime, make_gate_event, collect_sorted_rows
from yardlight.plans.dashboards.scheduling import dock_capacity_use
from yardlight.plans.review.dwell import floored_dwell_average, open_visits_stale_guard
from yardlight.plans.review.throughput import shift_yard_counts
from yardlight.plans.yard.appointments import (
    appointment_cast_audit,
    trailer_fallback_appointment,
)
from yardlight.plans.yard.audits import (
    gate_event_lateness,
    snapshot_parallel_run,
    visit_sequence_audit,
)
from yardlight.plans.yard.facilities import (
    facility_dimension,
    facility_master_audit,
    shared_yard_campuses,
)
from yardlight.plans.yard.monitors import appointment_match_coverage, weekly_key_overlap
from yardlight.plans.yard.positions import yard_daily_inventory
from yardlight.plans.yard.visits import visit_lifecycle

MONDAY = date(2026, 3, 9)
TODAY = date(2026, 3, 12)
NOON = parse_datetime("2026-03-12 12:00")


def add_master_data(warehouse):
    nodes = [
        ("A", "Old", MONDAY, 1),
        ("A", "Undated", None, 1),
        ("B", None, MONDAY, 1),
        ("F", "Far", MONDAY, 2),
    ]
    facilities = [
        ("A", "Sort", "East", "US"),
        ("C", "Sort", None, "CA"),
        ("C", "Hub", None, "CA"),
        ("D", "", "", "USA"),
    ]
    warehouse.fill(
        "facility_nodes",
        "node_code node_group snapshot_date region_id",
        *nodes,
        scope="US",
    )
    return warehouse.fill(
        "appointments_hourly",
        "facility_code facility_type facility_region country",
        *facilities * 2,
    )


def test_facility_dimension_reconciles_master_tables(spark, warehouse):
    assert collect_sorted_rows(
        facility_dimension(spark, add_master_data(warehouse).path)
    ) == [
        ("A", "Undated", "East", "US"),
        ("B", None, "unassigned", "US"),
        ("C", "Hub", "unassigned", "CA"),
        ("C", "Sort", "unassigned", "CA"),
    ]


def test_master_audit_classifies_each_facility_code(spark, warehouse):
    add_master_data(warehouse).fill(
        "yard_snapshot_raw", "yard_building_codes", ("A/A",), ("A/C/B",), ("a/",)
    )
    assert collect_sorted_rows(facility_master_audit(spark, warehouse.path)) == [
        ("A", True, 1, 2, "ok"),
        ("B", True, 0, 0, "nodes_only"),
        ("C", False, 2, 1, "ambiguous"),
        ("D", False, 0, 0, "unknown"),
        ("F", False, 0, 0, "unknown"),
        ("a", False, 0, 1, "unknown"),
    ]


def test_campus_groups_transitively_shared_yards(spark, warehouse):
    updates = [("C/B", "V1"), ("B/A", "V1"), ("C", "V2"), ("D//A", None)]
    warehouse.fill(
        "yard_snapshot_raw", "yard_building_codes equipment_visit_id", *updates
    )
    campuses = shared_yard_campuses(spark, warehouse.path)
    assert collect_sorted_rows(campuses) == [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
    ]


def test_visit_lifecycle_uses_yard_time_zone_and_eight_day_lookback(spark, warehouse):
    move = make_gate_event("V", "LOCATION_AUDIT", "2026-03-06")
    events = [
        make_gate_event("V", "CHECK_IN", "2026-03-04 20:30"),
        make_gate_event("V", "CHECK_IN", "2026-03-05 20:00"),
    ]
    warehouse.add(
        "yard_gate_events",
        [
            *events,
            move,
            move,
            make_gate_event("V", "REMOVE_EQUIPMENT", "2026-03-09 20:00"),
        ],
    )
    lifecycles = visit_lifecycle(spark, warehouse.path)
    assert collect_sorted_rows(lifecycles) == [
        (
            "V",
            "T1",
            parse_datetime("2026-03-05 12:00"),
            parse_datetime("2026-03-09 13:00"),
            2,
        )
    ]


def add_appointments(warehouse):
    """Add three appointments for T1: the latest (cancelled), an older active one and an undated active one."""
    versions = [
        ("cancelled", "9", "NEW", "2026-03-03 00:00:00"),
        ("cancelled", "10", "CANCELLED", "2026-03-03 00:00:00"),
        ("older", "1", "ARRIVED", "2026-03-02 00:00:00"),
        ("undated", "v1", "NEW", ""),
    ]
    columns = "appointment_id record_version status creation_datetime"
    return warehouse.fill(
        "inbound_appointments", columns, *versions, trailer_id="T1", unit_count=" 7 "
    )


def test_fallback_selects_latest_active_appointment(spark, warehouse):
    fallback = trailer_fallback_appointment(spark, add_appointments(warehouse).path)
    assert collect_sorted_rows(fallback) == [
        ("T1", "older", None, "ARRIVED", 7, None, parse_datetime("2026-03-02"))
    ]


def test_cast_audit_counts_null_empty_valid_and_invalid_values(spark, warehouse):
    audit = appointment_cast_audit(spark, add_appointments(warehouse).path)
    assert audit.count() == 12
    assert collect_sorted_rows(
        audit.filter("created_date IS NULL").drop("created_date")
    ) == [
        ("arrival_datetime", 1, 0, 0, 0),
        ("creation_datetime", 0, 1, 0, 0),
        ("record_version", 0, 0, 0, 1),
        ("unit_count", 0, 0, 1, 0),
    ]


def add_yard_positions(warehouse):
    updates = [
        ("P", "T1", None),
        ("Q", "T1", "lost"),
        ("P", "T2", "cancelled"),
        ("P", "T3", None),
    ]
    defaults = {"updated_timestamp": NOON, "yard_building_codes": "C"}
    return add_appointments(warehouse).fill(
        "yard_snapshot_raw", "owner equipment_id appointment_id", *updates, **defaults
    )


def test_unmatched_appointment_id_does_not_use_fallback(spark, warehouse):
    coverage = appointment_match_coverage(spark, add_yard_positions(warehouse).path)
    assert collect_sorted_rows(coverage) == [
        ("fallback", 1, 0.25),
        ("none", 2, 0.5),
        ("primary", 1, 0.25),
    ]


def test_parallel_run_reports_duplicate_rows_and_missed_inbound_trailers(
    spark, warehouse
):
    comparison = snapshot_parallel_run(
        spark, add_master_data(add_yard_positions(warehouse)).path
    )
    assert collect_sorted_rows(comparison) == [("C", 8, 4, 0, 2, 4, 0, 0, 1.0)]


def test_key_overlap_matches_visits_only_within_same_week(spark, warehouse):
    events = [
        make_gate_event(visit_id, "CHECK_IN", MONDAY)
        for visit_id in ("both", "both", "gate", None)
    ]
    warehouse.add(
        "yard_gate_events",
        [*events, make_gate_event("yard", "CHECK_IN", "2026-03-08 23:59:59")],
    )
    warehouse.fill(
        "yard_snapshot_raw",
        "equipment_visit_id",
        ("both",),
        ("yard",),
        updated_timestamp=NOON,
    )
    overlap = weekly_key_overlap(spark, warehouse.path)
    assert collect_sorted_rows(overlap) == [
        (date(2026, 3, 2), 0, 1, 0, 0.0),
        (MONDAY, 1, 1, 1, 1 / 3),
    ]


def test_daily_inventory_counts_equipment_at_latest_location(spark, warehouse):
    updates = [
        ("T1", "A", "false", parse_datetime("2026-03-12 08:00")),
        ("T1", "B", "TRUE", NOON),
        ("T2", "B", None, NOON),
    ]
    warehouse.fill(
        "yard_snapshot_raw",
        "equipment_id yard_building_codes is_empty updated_timestamp",
        *updates,
    )
    assert collect_sorted_rows(yard_daily_inventory(spark, warehouse.path)) == [
        (TODAY, "B", 2, 1, 3)
    ]


def add_visits(warehouse):
    """Add three visits: one with a -3 hour dwell, one still open and one with a 5 hour dwell."""
    checkins = [
        make_gate_event(visit_id, "CHECK_IN", "2026-03-12 06:00")
        for visit_id in ("reversed", "open", "usual")
    ]
    checkouts = [
        make_gate_event("reversed", "CHECK_OUT", f"{TODAY} 03:00"),
        make_gate_event("usual", "CHECK_OUT", f"{TODAY} 11:00"),
    ]
    return warehouse.add("yard_gate_events", checkins + checkouts)


def test_floored_dwell_average_differs_from_raw_average(spark, warehouse):
    assert collect_sorted_rows(
        floored_dwell_average(spark, add_visits(warehouse).path)
    ) == [("AAA1", 3, 1, 1.0, 5 / 3, 2.5)]


def test_open_visit_older_than_one_year_counts_as_stale(spark, warehouse):
    add_visits(warehouse).add(
        "yard_gate_events",
        [make_gate_event("stale", "CHECK_IN", "2025-03-12 20:29:59")],
    )
    assert collect_sorted_rows(open_visits_stale_guard(spark, warehouse.path)) == [
        ("AAA1", 1, 1, parse_datetime("2026-03-12 06:00"))
    ]


def test_shift_window_excludes_start_and_includes_end(spark, warehouse):
    add_visits(warehouse).add(
        "yard_gate_events", [make_gate_event("last", "CHECK_IN", "2026-03-12 18:00")]
    )
    counts = shift_yard_counts(spark, warehouse.path, first_date=date(2026, 3, 11))
    assert collect_sorted_rows(counts) == [
        ("AAA1", date(2026, 3, 11), 0, 0, 0, 0),
        ("AAA1", TODAY, 2, 1, 1, 2),
    ]


def test_dock_utilization_compares_bookings_to_slots(spark, warehouse):
    bookings = [
        ("A1", "A", None),
        ("A1", "A", None),
        ("A2", "A", "CANCELLED"),
        ("A3", "B", "NEW"),
    ]
    warehouse.fill(
        "inbound_appointments",
        "appointment_id facility_code status",
        *bookings,
        scheduled_datetime=NOON,
    )
    warehouse.fill(
        "appointments_hourly",
        "facility_code dock_slots",
        ("A", 2),
        ("A", 2),
        ("C", None),
        slot_hour=NOON,
    )
    assert collect_sorted_rows(dock_capacity_use(spark, warehouse.path)) == [
        ("A", TODAY, 1, 4, 0.25, False),
        ("B", TODAY, 1, 0, None, True),
        ("C", TODAY, 0, 0, None, False),
    ]


def test_each_event_is_assigned_to_one_lateness_bucket(spark, warehouse):
    event_times = [
        "2026-03-12 11:00",
        "2026-03-12 10:59",
        "2026-03-11 12:00",
        "2026-03-04 12:00",
        "2026-03-04 11:00",
    ]
    warehouse.fill(
        "yard_gate_events",
        "event_time",
        *zip(map(parse_datetime, event_times)),
        (None,),
        received_at=NOON,
    )
    assert collect_sorted_rows(gate_event_lateness(spark, warehouse.path)) == [
        (TODAY, 6, 1, 2, 1, 1, 1, 193.0)
    ]


def test_null_trailer_number_counts_as_distinct_value(spark, warehouse):
    null_trailer_checkin = make_gate_event(
        "open", "CHECK_IN", NOON, equipment_number=None
    )
    null_trailer_checkout = make_gate_event(
        "ghost", "CHECK_OUT", NOON, equipment_number=None
    )
    add_visits(warehouse).add(
        "yard_gate_events",
        [null_trailer_checkin, null_trailer_checkout, null_trailer_checkout],
    )
    assert collect_sorted_rows(visit_sequence_audit(spark, warehouse.path)) == [
        (MONDAY, 4, 1, 1, 1, 1, 1, 0)
    ]

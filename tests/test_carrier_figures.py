"""Tests for the carrier load reports, using cases small enough to verify by hand."""

from datetime import date

from tests.support import parse_datetime, make_landed_file, collect_sorted_rows
from yardlight.plans.carriers.enrich import carrier_risk_summary, load_first_appointment
from yardlight.plans.carriers.files import carrier_feed_read
from yardlight.plans.carriers.mapping import (
    carrier_destination_mapping,
    carrier_unmapped_destinations,
)
from yardlight.plans.carriers.quality import (
    carrier_blank_history,
    carrier_duplicate_report,
)
from yardlight.plans.carriers.routes import multi_stop_final_run
from yardlight.plans.carriers.transfers import warehouse_transfer_lanes

MONDAY = date(2026, 3, 9)
TODAY = date(2026, 3, 12)


def add_dwell_report(warehouse, columns, *rows, **overrides):
    defaults = {
        "carrier_code": "CARRIER_A",
        "load_date": TODAY,
        "pickup_date": MONDAY,
        "current_stage": "AT_DESTINATION",
    }
    return warehouse.fill("carrier_dwell_raw", columns, *rows, **defaults | overrides)


def test_skips_title_lines_and_maps_fields_by_header(spark, warehouse):
    body = 'Daily report\r\nUnit,Remark,ShipRef\r\n T1 ,x,"L,1"\r\n\r\n,,L2'
    warehouse.add(
        "landed_files",
        [
            make_landed_file(1, "feed", "CARRIER_D", body),
            make_landed_file(2, "feed", "CARRIER_F", body),
        ],
    )
    assert collect_sorted_rows(carrier_feed_read(spark, warehouse.path)) == [
        (1, 3, "CARRIER_D", "L,1", " T1 ", *[None] * 6),
        (1, 5, "CARRIER_D", "L2", None, *[None] * 6),
    ]


def add_appointments(warehouse):
    appointments = [
        (
            "before pickup",
            "NEW",
            parse_datetime("2026-03-08 23:59"),
            parse_datetime("2026-03-01"),
        ),
        ("cancelled", "CANCELLED", parse_datetime("2026-03-09"), None),
        (
            "first",
            "ARRIVED",
            parse_datetime("2026-03-09"),
            parse_datetime("2026-03-12 19:59"),
        ),
        (
            "second",
            "ARRIVED",
            parse_datetime("2026-03-10"),
            parse_datetime("2026-03-09 20:00"),
        ),
    ]
    columns = "appointment_id status scheduled_datetime checkin_datetime"
    warehouse.fill("inbound_appointments", columns, *appointments, trailer_id="T1")
    return add_dwell_report(
        warehouse,
        "load_id trailer_id",
        ("L1", "T1"),
        ("L1", "T1"),
        ("L2", None),
        raw_destination="AAA1",
    )


def test_matches_load_to_first_active_appointment_on_or_after_pickup(spark, warehouse):
    matched_df = load_first_appointment(spark, add_appointments(warehouse).path)
    assert collect_sorted_rows(matched_df, "load_id", "appointment_id") == [
        ("L1", "first"),
        ("L2", None),
    ]


def test_counts_each_load_once_at_max_dwell_time(spark, warehouse):
    assert collect_sorted_rows(
        carrier_risk_summary(spark, add_appointments(warehouse).path)
    ) == [
        ("CARRIER_A", "AAA1", "High", "1P", 1, 72),
        ("CARRIER_A", "AAA1", "Normal", "1P", 1, None),
    ]


def test_distinguishes_blanks_between_legs_from_unexpected_blanks(spark, warehouse):
    loads = [("L", "IN_TRANSIT")] * 10 + [("L", None), ("planned", None)]
    add_dwell_report(
        warehouse, "load_id current_stage", *loads, carrier_code="CARRIER_B"
    )
    warehouse.fill(
        "load_summary",
        "shipment_id final_destination",
        ("planned", "AAA1"),
        ("planned", ""),
    )
    assert collect_sorted_rows(carrier_blank_history(spark, warehouse.path)) == [
        ("CARRIER_B", TODAY, 12, 10, 1, 11 / 12, True)
    ]


def add_unknown_facility_codes(warehouse):
    """Add loads for OLD1 (alias of AAA1), LOT (relay to two facilities) and NEW9 (planned but not in master data)."""
    destinations_by_code = {
        "OLD1": ["AAA1", "AAA1", "BBB2", "OLD1"],
        "LOT": ["AAA1", "BBB2"] * 2,
        "NEW9": ["NEW9"],
        "AAA1": ["AAA1"],
    }
    loads = [
        (f"{code}{i}", code, destination)
        for code, destinations in destinations_by_code.items()
        for i, destination in enumerate(destinations)
    ]
    warehouse.fill("facility_nodes", "node_code", ("AAA1",)).fill(
        "appointments_hourly", "facility_code", ("BBB2",)
    )
    warehouse.fill(
        "load_summary",
        "shipment_id final_destination",
        *((load_id, destination) for load_id, _, destination in loads),
    )
    add_dwell_report(
        warehouse,
        "load_id next_facility",
        ("", "LOT"),
        ("LOT0", "LOT"),
        load_date=MONDAY,
    )
    return add_dwell_report(
        warehouse,
        "load_id raw_destination",
        *((load_id, code) for load_id, code, _ in loads),
    )


def test_lists_codes_missing_from_both_master_tables(spark, warehouse):
    assert collect_sorted_rows(
        carrier_unmapped_destinations(spark, add_unknown_facility_codes(warehouse).path)
    ) == [
        ("CARRIER_A", "LOT", 6, 4, MONDAY, TODAY),
        ("CARRIER_A", "NEW9", 1, 1, TODAY, TODAY),
        ("CARRIER_A", "OLD1", 4, 4, TODAY, TODAY),
    ]


def test_suggests_only_known_facilities_and_does_not_map_relays(spark, warehouse):
    assert collect_sorted_rows(
        carrier_destination_mapping(spark, add_unknown_facility_codes(warehouse).path)
    ) == [
        ("CARRIER_A", "LOT", "AAA1", 2, 4, 0.5, "relay"),
        ("CARRIER_A", "OLD1", "AAA1", 2, 3, 2 / 3, "map"),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_records(spark, warehouse):
    add_dwell_report(
        warehouse,
        "load_id raw_destination",
        ("L1", "A"),
        ("L1", "A"),
        ("L1", "A"),
        ("L2", "A"),
        ("L2", "B"),
    )
    assert collect_sorted_rows(carrier_duplicate_report(spark, warehouse.path)) == [
        ("CARRIER_A", TODAY, 5, 2, 2, 1)
    ]


def test_resolves_multi_stop_route_to_final_run(spark, warehouse):
    runs = [
        ("R1", "R2"),
        ("R1", "R9"),
        ("R2", "R3"),
        ("R3", None),
        ("R4", "gone"),
        ("R5", "R6"),
        ("R6", "R6"),
    ]
    warehouse.fill("load_summary", "active_vrid next_vrid", *runs)
    assert collect_sorted_rows(multi_stop_final_run(spark, warehouse.path)) == [
        ("R1", "R3", 2, "complete"),
        ("R2", "R3", 1, "complete"),
        ("R3", "R3", 0, "complete"),
        ("R4", "R4", 0, "dangling"),
        ("R5", None, None, "cycle"),
        ("R6", None, None, "cycle"),
    ]


def test_transfers_are_deduplicated_and_have_non_blank_destinations(spark, warehouse):
    loads = [
        ("L1", "CARRIER_A"),
        ("L1", "CARRIER_B"),
        ("UNKNOWN", "CARRIER_A"),
        ("vendor", "CARRIER_A"),
    ]
    add_dwell_report(
        warehouse,
        "load_id carrier_code",
        *loads,
        origin_facility="A",
        raw_destination="B",
        delivery_date=TODAY,
    )
    shipments = [("L1", "TRANSFER"), ("UNKNOWN", "TRANSFER"), ("vendor", "VENDOR")]
    warehouse.fill(
        "load_summary",
        "shipment_id account_type",
        *shipments,
        final_destination="",
        unit_count=70,
    )
    assert collect_sorted_rows(warehouse_transfer_lanes(spark, warehouse.path)) == [
        ("A", "B", MONDAY, 1, 70, 1, 3.0)
    ]

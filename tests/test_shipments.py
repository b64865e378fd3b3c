"""Tests for upserting poll responses into the shipments table. All responses, including malformed ones, are synthetic."""

import json
import os
from datetime import date

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    parse_datetime,
    run_sql_definition,
    get_file_mtimes,
    make_landed_file,
    collect_sorted_rows,
    stopping_before,
    read_table_rows,
)
from yardlight.plans.governance.preview import query_preview
from yardlight.plans.shipments.agreement import shipment_feed_agreement
from yardlight.plans.shipments.drift import shipment_eta_drift
from yardlight.plans.shipments.outages import shipment_poll_outages
from yardlight.plans.shipments.upsert import (
    shipment_payload_normalize,
    shipment_poll_report,
    shipment_poll_upsert,
    shipment_upsert_dry_run,
)


def make_poll_response(file_id, hour, *records, sender="CARRIER_A", **fields):
    return make_landed_file(
        file_id,
        "api",
        sender,
        json.dumps(records),
        f"2026-03-12 {hour:02}:00",
        **fields,
    )


def make_shipment(shipment_id, status, origin="AAA1"):
    return {"shipment_id": shipment_id, "status": status, "origin": origin}


def test_upsert_keeps_first_lane_and_latest_status(spark, warehouse, output):
    warehouse.add(
        "landed_files",
        [
            make_poll_response(
                9, 1, make_shipment("S1", "booked", None), make_shipment("S1", "loaded")
            )
        ],
    )
    shipment_poll_upsert(spark, warehouse.path, output=output)
    warehouse.add(
        "landed_files",
        [make_poll_response(1, 2, {"ref": "S1", "from": "BBB2"}, sender="CARRIER_B")],
    )
    assert collect_sorted_rows(
        shipment_poll_upsert(spark, warehouse.path, output=output)
    ) == [
        ("S1", "CARRIER_A", None, None, None, None, parse_datetime("2026-03-12 02:00"))
    ]


def test_failed_poll_is_skipped_without_blocking_other_polls(spark, warehouse, output):
    polls = [
        make_poll_response(1, 1, make_shipment("good", "booked")),
        make_poll_response(
            2, 2, make_shipment("good", "lost"), make_shipment(None, "booked")
        ),
        make_poll_response(3, 3, make_shipment("refused", "booked"), http_status=503),
        make_poll_response(
            4, 4, make_shipment("foreign", "booked"), sender="CARRIER_X"
        ),
        make_landed_file(5, "api", "CARRIER_A", '[{"shipment_id": "cut off"'),
        make_poll_response(6, 6),
    ]
    shipments_df = shipment_poll_upsert(
        spark, warehouse.add("landed_files", polls).path, output=output
    )
    assert collect_sorted_rows(shipments_df, "shipment_id", "status") == [
        ("good", "booked")
    ]
    assert read_table_rows(
        spark,
        f"{output}/shipment_runs",
        "file_id",
        "status",
        "error_kind",
        "record_count",
    ) == [
        (1, "ok", None, 1),
        (2, "failed", "bad_record", None),
        (3, "failed", "http_error", None),
        (4, "failed", "unknown_carrier", None),
        (5, "failed", "not_a_list", None),
        (6, "ok", None, 0),
    ]


@pytest.mark.parametrize("table", ["shipments", "shipment_runs"])
def test_incremental_runs_and_restarts_match_sql_definition(
    spark, awkward, warehouse, output, monkeypatch, table
):
    files = awkward.rows("landed_files")
    shipment_poll_upsert(
        spark, warehouse.add("landed_files", files[::2]).path, output=output
    )
    warehouse.add("landed_files", files[1::2])
    with stopping_before(monkeypatch, table), pytest.raises(Stopped):
        shipment_poll_upsert(spark, warehouse.path, output=output)
    shipments_df = shipment_poll_upsert(spark, warehouse.path, output=output)
    assert_same_rows(
        collect_sorted_rows(shipments_df),
        run_sql_definition(awkward.path, shipment_poll_upsert),
    )
    assert_same_rows(
        read_table_rows(spark, f"{output}/shipment_runs"),
        run_sql_definition(awkward.path, shipment_poll_report),
    )


def test_every_poll_is_reported_once(spark, warehouse, output):
    shipment_poll_report(
        spark,
        warehouse.add("landed_files", [make_poll_response(1, 1)]).path,
        output=output,
    )
    report_df = shipment_poll_report(
        spark,
        warehouse.add("landed_files", [make_poll_response(2, 2)]).path,
        output=output,
    )
    assert collect_sorted_rows(report_df, "file_id") == [(1,), (2,)]


def test_dry_run_previews_pending_polls_without_writing(spark, warehouse, output):
    warehouse.add(
        "landed_files",
        [
            make_poll_response(
                1, 1, make_shipment("same", "booked"), make_shipment("moved", "booked")
            )
        ],
    )
    shipment_poll_upsert(spark, warehouse.path, output=output)
    pending_poll = make_poll_response(
        2,
        2,
        make_shipment("same", "booked", "BBB2"),
        make_shipment("moved", "loaded"),
        make_shipment("new", None),
    )
    mtimes_before = get_file_mtimes(output)
    preview_df = shipment_upsert_dry_run(
        spark, warehouse.add("landed_files", [pending_poll]).path, output=output
    )
    assert collect_sorted_rows(preview_df, "shipment_id", "action") == [
        ("moved", "update"),
        ("new", "insert"),
        ("same", "unchanged"),
    ]
    assert get_file_mtimes(output) == mtimes_before


def test_poll_with_reused_file_name_is_applied(spark, warehouse, output, tmp_path):
    path = tmp_path / "landing" / "CARRIER_A" / "poll.json"
    path.parent.mkdir(parents=True)
    for hour, status in enumerate(["booked", "loaded"]):
        path.write_text(json.dumps([make_shipment("S1", status)]))
        os.utime(path, (hour * 3600, hour * 3600))
        shipments_df = shipment_poll_upsert(
            spark, warehouse.path, output=output, landing=str(path.parents[1])
        )
        assert collect_sorted_rows(shipments_df, "status") == [(status,)]


def test_parser_rejects_trailing_text_after_json_array(spark, warehouse):
    suffixes = ['],"x":[1', ',"x":1', "} junk", "] junk", ',"values":[]', ",[]", "]"]
    polls = [
        make_landed_file(file_id, "api", "CARRIER_A", '[{"shipment_id":"X"}]' + suffix)
        for file_id, suffix in enumerate(suffixes)
    ]
    report_df = shipment_poll_report(spark, warehouse.add("landed_files", polls).path)
    assert collect_sorted_rows(report_df, "error_kind") == [("not_a_list",)] * len(
        suffixes
    )


def test_json_strings_are_not_coerced_to_numbers_or_objects(spark, warehouse):
    epoch_poll = make_poll_response(
        1,
        1,
        {"ref": "A", "eta_epoch": 60},
        {"ref": "B", "eta_epoch": "60"},
        sender="CARRIER_B",
    )
    lane = {"start": "AAA1"}
    lane_poll = make_poll_response(
        2,
        1,
        {"id": "C", "lane": lane},
        {"id": "D", "lane": json.dumps(lane)},
        sender="CARRIER_E",
    )
    normalized_df = shipment_payload_normalize(
        spark, warehouse.add("landed_files", [epoch_poll, lane_poll]).path
    )
    assert collect_sorted_rows(normalized_df, "shipment_id", "origin", "eta") == [
        ("A", None, parse_datetime("1970-01-01 00:01")),
        ("B", None, None),
        ("C", "AAA1", None),
        ("D", None, None),
    ]


def test_every_reader_sees_one_row_per_shipment(spark, warehouse, output, database):
    for hour, status in enumerate(["booked", "delivered"]):
        warehouse.add(
            "landed_files",
            [make_poll_response(hour, hour, make_shipment("S1", status))],
        )
        shipment_poll_upsert(
            spark, warehouse.path, output=output, catalog_name="freight.shipments"
        )
        assert collect_sorted_rows(
            spark.newSession().table("freight.shipments"), "status"
        ) == [(status,)]
    preview_df = query_preview(
        spark, warehouse.path, sql="SELECT status FROM shipments", published=output
    )
    assert collect_sorted_rows(preview_df, "status", "total_rows") == [("delivered", 1)]


def test_outages_include_only_configured_carriers(spark, warehouse):
    polls = [
        make_poll_response(1, 1, http_status=503),
        make_poll_response(2, 3),
        make_poll_response(3, 3, http_status=500),
        make_poll_response(4, 4, make_shipment(None, "lost")),
    ]
    warehouse.add(
        "landed_files", [*polls, make_poll_response(5, 1, sender="CARRIER_F")]
    )
    outages_df = shipment_poll_outages(spark, warehouse.path)
    assert collect_sorted_rows(
        outages_df, "carrier", "poll_hour", "last_error", "hours_to_recover"
    ) == [
        ("CARRIER_A", parse_datetime("2026-03-12 01:00"), "http_error", 2.0),
        ("CARRIER_A", parse_datetime("2026-03-12 04:00"), "bad_record", None),
    ]


def test_drift_is_measured_from_first_to_latest_eta(spark, warehouse):
    def make_eta_record(shipment_id, hour):
        return {"shipment_id": shipment_id, "eta": hour and f"2026-03-13T{hour}:00:00Z"}

    polls = [
        make_poll_response(1, 1, make_eta_record("S1", 10), make_eta_record("S2", 12)),
        make_poll_response(
            2,
            2,
            make_eta_record("S1", 16),
            make_eta_record("S2", 10),
            make_eta_record("S1", None),
        ),
    ]
    drift_df = shipment_eta_drift(spark, warehouse.add("landed_files", polls).path)
    assert collect_sorted_rows(drift_df) == [
        ("CARRIER_A", date(2026, 3, 13), 2, 1, 1, 2.0, 6.0)
    ]


def test_polls_and_feeds_are_compared_by_load_and_destination(spark, warehouse):
    poll_records = [
        {"shipment_id": shipment_id, "destination": "AAA1"}
        for shipment_id in ("same", "moved", "polled")
    ]
    feed_rows = [
        ("same", "AAA1"),
        ("same", "BBB2"),
        ("moved", "BBB2"),
        ("fed", None),
        ("", None),
    ]
    warehouse.add("landed_files", [make_poll_response(1, 1, *poll_records)])
    common_fields = {"carrier_code": "CARRIER_A", "load_date": date(2026, 3, 5)}
    warehouse.fill(
        "carrier_dwell_raw", "load_id raw_destination", *feed_rows, **common_fields
    )
    assert collect_sorted_rows(shipment_feed_agreement(spark, warehouse.path)) == [
        ("CARRIER_A", 2, 1, 1, 1, 0.5)
    ]

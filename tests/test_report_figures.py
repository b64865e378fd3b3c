"""Tests for reports and dashboards on inputs small enough to verify by hand. The corrupt files are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    parse_datetime,
    get_file_mtimes,
    make_gate_event,
    make_landed_file,
    collect_sorted_rows,
    read_table_rows,
)
from yardlight.config.clock import EXTRACT_TIME
from yardlight.errors import DataQualityError
from yardlight.plans.dashboards.datasets import (
    dashboard_dataset_load,
    dashboard_highest_forecasts,
)
from yardlight.plans.dashboards.outlook import (
    CURRENT_TABLES,
    facility_inbound_outlook,
    initialize_current_tables,
)
from yardlight.plans.reports.build import metric_completeness_check
from yardlight.plans.reports.rollups import metric_rollup_pivot, metric_top_sites
from yardlight.plans.reports.uploads import metric_csv_validate
from yardlight.plans.review.weekly import weekly_review_run
from yardlight.sinks.table import Table


@pytest.fixture
def exports(warehouse):
    """Load a superseded export and a current one that has no ranks and spans a year boundary."""
    rows = [
        (1, "2026", "1", "site", "Gone", "9"),
        (2, "2025", "52", "network", "Overall", "0"),
        (2, "2025", "52", "site", "B", "n/a"),
        (2, "2026", "01", "NETWORK", "Overall", "8"),
        (2, "2026", "1", "site", "B", " 2 "),
        (2, "2026", "1.0", "Site", "B", "2e0"),
        (2, "2026", "1", "site", "A", "4"),
    ]
    numbered_rows = [(line_no, *row) for line_no, row in enumerate(rows)]
    columns = "line_no export_no year week grain node item_count"
    return warehouse.fill(
        "metric_rows", columns, *numbered_rows, report_id=7, avg_metric="1.5"
    ).path


def test_pivot_orders_weeks_across_year_boundary(spark, exports):
    pivot_df = metric_rollup_pivot(spark, exports).filter("metric = 'item_count'")
    assert collect_sorted_rows(
        pivot_df, "grain", "node", "headers", "period_1", "period_2", "period_3"
    ) == [
        ("network", "Overall", "WK52,WK1", 0.0, 8.0, None),
        ("site", "A", "WK52,WK1", 0.0, 4.0, None),
        ("site", "B", "WK52,WK1", 0.0, 4.0, None),
    ]


def test_sites_are_ranked_by_volume_then_name(spark, exports):
    assert collect_sorted_rows(metric_top_sites(spark, exports)) == [
        (7, 2025, 52, 1, "B", 0.0, None),
        (7, 2026, 1, 1, "A", 4.0, 0.5),
        (7, 2026, 1, 2, "B", 4.0, 0.5),
    ]


def test_completeness_check_flags_empty_section_when_ranks_are_missing(spark, exports):
    result_df = metric_completeness_check(spark, exports)
    assert collect_sorted_rows(result_df) == [
        (7, "Network Summary", 2, 2, False),
        (7, "Top 20 Sites", 4, 0, True),
    ]


def test_csv_validation_flags_missing_columns_and_empty_uploads(spark, warehouse):
    header = (
        "facility_type,week,year,grain,node,avg_metric,item_count,site_rank,is_top_20"
    )
    bodies = [
        f"{header},extra\r\n1\r\n\r\n2",
        header,
        header.replace("week", "Week").replace("node", " node") + "\n1",
    ]
    warehouse.add(
        "landed_files",
        [
            make_landed_file(file_id, "metric", "desk", body)
            for file_id, body in enumerate(bodies)
        ],
    )
    result_df = metric_csv_validate(spark, warehouse.path)
    assert collect_sorted_rows(result_df) == [
        (0, "ok", "", 2),
        (1, "no_data", "", 0),
        (2, "schema_error", "week,node", 1),
    ]


def test_latest_valid_dataset_is_marked_current(spark, warehouse):
    bodies = ['[["a"],[1]]', '[["a","b"],[1],[]]', '[["a"]]', '[["a"],[1', '[["a"],1]']
    warehouse.add(
        "landed_files",
        [
            make_landed_file(file_id, "dashboard", "delay", body)
            for file_id, body in enumerate(bodies)
        ],
    )
    assert collect_sorted_rows(
        dashboard_dataset_load(spark, warehouse.path).drop("dashboard")
    ) == [
        (0, "ok", 1, 1, False),
        (1, "ok", 2, 2, True),
        (2, "no_data", None, None, False),
        (3, "ignored", None, None, False),
        (4, "ignored", None, None, False),
    ]


def test_only_current_week_forecasts_are_ranked(spark, warehouse):
    rows = [
        [0, -1, "low"],
        [0, None, "blank"],
        [0.0, "5", "Z"],
        [0, 5, "A"],
        [1, 9, "later"],
        ["0", 9, "text"],
    ]
    body = json.dumps([["weeks_from_now", "forecast_p50", "facility"], *rows])
    warehouse.add("landed_files", [make_landed_file(1, "dashboard", "forecast", body)])
    ranked_df = dashboard_highest_forecasts(spark, warehouse.path).drop("file_id")
    assert collect_sorted_rows(ranked_df) == [
        (1, "Z", 5.0),
        (2, "A", 5.0),
        (3, "blank", None),
        (4, "low", -1.0),
    ]


def test_weekly_review_preserves_facility_codes_through_csv_round_trip(
    spark, warehouse, output, tmp_path
):
    special_code = ' a,"b"\r\n\\'
    visits = [
        ("A", "03-03"),
        ("A", "03-10"),
        ("A", "03-10"),
        ("", "03-10"),
        (special_code, "03-10"),
    ]
    for visit_id, (site, day) in enumerate(visits):
        checkin = make_gate_event(
            str(visit_id), "CHECK_IN", "2026-03-02", facility_code=site
        )
        warehouse.add(
            "yard_gate_events",
            [checkin, make_gate_event(str(visit_id), "CHECK_OUT", f"2026-{day}")],
        )
    warehouse.fill(
        "appointments_hourly",
        "facility_type",
        ("Sort",),
        ("Hub",),
        facility_code="A",
        country="US",
    )
    report_df = weekly_review_run(spark, warehouse.path, output=output)
    assert collect_sorted_rows(
        report_df, "position", "header", "node", "label", "value"
    ) == [
        (0, "WK10", "Overall", "Overall", 1.0),
        (0, "WK11", "Overall", "Overall", 8.0),
        (1, "WK10", "A", "A | Hub", 1.0),
        (1, "WK11", "A", "A | Hub", 0.5),
        (2, "WK10", "", " | ", 0.0),
        (2, "WK11", "", " | ", 0.25),
        (3, "WK10", special_code, f"{special_code} | ", 0.0),
        (3, "WK11", special_code, f"{special_code} | ", 0.25),
    ]

    packaged_config = (
        Path(__file__).parents[1] / "yardlight" / "config" / "weekly_report.toml"
    )
    (tmp_path / "other.toml").write_text(
        packaged_config.read_text().replace("facility_type", "manager")
    )
    with pytest.raises(DataQualityError, match="lacks the columns manager"):
        weekly_review_run(
            spark, warehouse.path, output=output, config=str(tmp_path / "other.toml")
        )
    assert read_table_rows(
        spark, f"{output}/weekly_review", *report_df.columns
    ) == collect_sorted_rows(report_df)


def test_outlook_counts_only_current_rows_without_modifying_tables(
    spark, warehouse, output
):
    def make_api_response(file_id, day, *records):
        shipments = [
            dict(zip(("shipment_id", "status", "eta"), record), destination="A")
            for record in records
        ]
        return make_landed_file(
            file_id, "api", "CARRIER_A", json.dumps(shipments), f"2026-03-{day}"
        )

    etas = [
        ("late", None, "2026-03-12T20:29:59Z"),
        ("due", "", "2026-03-12T20:30:00Z"),
        ("unknown", "booked"),
    ]
    etas += [("later", "booked", "2026-03-13T20:30:00Z"), ("done", "booked")]
    warehouse.add(
        "landed_files",
        [
            make_api_response(1, 11, *etas),
            make_api_response(2, 12, ("done", "Delivered")),
        ],
    )
    events = [
        make_gate_event(visit_id, "CHECK_IN", "2026-03-11")
        for visit_id in ("stays", "leaves")
    ]
    warehouse.add(
        "yard_gate_events",
        [
            *events,
            make_gate_event("leaves", "CHECK_OUT", "2026-03-12", equipment_number="?"),
        ],
    )
    updates = [
        ("T1", "stays", "A", "11"),
        ("T1", "stays", "B/A", "12"),
        ("T2", "leaves", "A", "11"),
    ]
    columns = "equipment_id equipment_visit_id yard_building_codes updated_timestamp"
    warehouse.fill(
        "yard_snapshot_raw",
        columns,
        *((*update, parse_datetime(f"2026-03-{day}")) for *update, day in updates),
    )

    initialize_current_tables(spark, warehouse.path, output, EXTRACT_TIME)
    assert [
        len(Table(spark, f"{output}/{name}").folders) for name in CURRENT_TABLES
    ] == [2, 2, 2]
    mtimes_before = get_file_mtimes(output)
    outlook_df = facility_inbound_outlook(spark, warehouse.path, published=output)
    assert collect_sorted_rows(outlook_df) == [
        ("A", 0, 4, 1, 1, 1),
        ("B", 1, 0, 0, 0, 0),
    ]
    assert (
        spark.table("positions").count() == 2
        and get_file_mtimes(output) == mtimes_before
    )

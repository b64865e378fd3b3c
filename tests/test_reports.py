"""Tests for building reports from configuration and CSV, and for diffing report versions."""

from pathlib import Path

import pytest

from tests.support import (
    make_gate_event,
    collect_single_row,
    collect_sorted_rows,
    read_table_rows,
)
from yardlight.errors import DataQualityError, ConfigError
from yardlight.plans.reports.build import metric_report_build
from yardlight.plans.reports.exports import metric_export_diff
from yardlight.plans.reports.sheets import metric_report_sheet
from yardlight.plans.reports.workbooks import workbook_cell_diff
from yardlight.plans.review.throughput import weekly_metric_cube

EXPORT_CSV = """\
week,year,grain,node,facility_type,site_rank,is_top_20,avg_metric,item_count
52,2025,network,Overall,,,,n/a,40
52,2025,site,AAA1,Sort,2,1,,10
1,2026,network,Overall,,,,,50
1,2026,site,AAA1,"Sort, small",1,1,,20
1,2026,site,BBB2,Hub,1,1,,30
"""

# Computes its own site ranks. The first section overlaps the header row, which only affects sheet output.
BUSIEST_SITE_CONFIG = """\
data: {tab_name: Data, dimensions: [week, year, grain, node], metrics: [avg_metric, item_count]}
periods: {column: week, header_format: "{year}-W{value}", count: 2}
sections:
  - {name: All, type: rollup, grain: network, node: Overall, target_row: 2, metrics: [avg_metric, item_count]}
  - {name: Busiest, type: ranked, grain: site, top_n: 1, metrics: [item_count]}
"""


@pytest.fixture
def file_of(tmp_path):
    def write_file(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write_file


def test_csv_report_tracks_top_sites_across_year_boundary(
    spark, warehouse, output, file_of
):
    report_df = metric_report_build(
        spark, warehouse.path, csv=file_of("export.csv", EXPORT_CSV), output=output
    )
    assert collect_sorted_rows(
        report_df, "section", "year", "header", "node", "label", "value"
    ) == [
        ("Network Summary", 2025, "WK52", "Overall", "Overall", 0.0),
        ("Network Summary", 2026, "WK1", "Overall", "Overall", 0.0),
        ("Top 20 Sites", 2025, "WK52", "AAA1", "AAA1 | Sort, small", 0.25),
        ("Top 20 Sites", 2026, "WK1", "AAA1", "AAA1 | Sort, small", 0.4),
    ]
    assert read_table_rows(
        spark, f"{output}/report_warnings", "section", "source_rows"
    ) == [("Network Summary", 2)]


def test_build_fails_on_missing_column(spark, warehouse, output, file_of):
    invalid_csv_path = file_of(
        "export.csv", EXPORT_CSV.replace("facility_type", "kind")
    )
    with pytest.raises(DataQualityError, match="facility_type"):
        metric_report_build(spark, warehouse.path, csv=invalid_csv_path, output=output)
    assert not Path(output).exists()


def test_validate_only_returns_row_count_without_writing(
    spark, warehouse, output, file_of
):
    csv_path = file_of("export.csv", EXPORT_CSV)
    result_df = metric_report_build(
        spark, warehouse.path, csv=csv_path, output=output, validate_only=True
    )
    assert collect_single_row(result_df) == {"row_count": 5}
    assert not Path(output).exists()


def test_builds_report_from_weekly_cube_with_yaml_config(
    spark, warehouse, output, file_of
):
    site_by_visit = {"V1": "AAA1", "V2": "BBB2", "V3": "BBB2"}
    events = [
        make_gate_event(visit_id, "CHECK_IN", "2026-03-02", facility_code=site)
        for visit_id, site in site_by_visit.items()
    ]
    warehouse.add(
        "yard_gate_events",
        events
        + [
            make_gate_event(visit_id, "CHECK_OUT", "2026-03-04")
            for visit_id in site_by_visit
        ],
    )
    weekly_metric_cube(spark, warehouse.path, output=output)

    (csv_path,) = Path(output, "weekly_cube_csv").iterdir()
    report_df = metric_report_build(
        spark,
        warehouse.path,
        csv=str(csv_path),
        config=file_of("site.yaml", BUSIEST_SITE_CONFIG),
    )
    assert collect_sorted_rows(report_df, "section", "header", "label", "value") == [
        ("All: avg_metric", "2026-W10", "Overall", 2.0),
        ("All: item_count", "2026-W10", "Overall", 3.0),
        ("Busiest", "2026-W10", "BBB2", 2.0),
    ]
    report_df = metric_report_build(
        spark, warehouse.path, csv=str(csv_path), config="packaged:cube_report.toml"
    )
    assert collect_sorted_rows(report_df, "position", "label", "value") == [
        (0, "Overall", 2),
        (1, "BBB2", 2 / 3),
        (2, "AAA1", 1 / 3),
    ]


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (("type: ranked", "type: chart"), "neither a rollup nor ranked"),
        (
            ("top_n: 1, metrics: [item_count]", "top_n: 1, metrics: [units]"),
            "undeclared metrics units",
        ),
        (("periods:", "weeks:"), "periods"),
        (("count: 2}", "count: 2"), "site.yaml"),
    ],
)
def test_invalid_config_raises_descriptive_error(
    spark, warehouse, file_of, mistake, message
):
    with pytest.raises(ConfigError, match=message):
        metric_report_build(
            spark,
            warehouse.path,
            config=file_of("site.yaml", BUSIEST_SITE_CONFIG.replace(*mistake)),
        )


def test_sheet_separates_lookup_keys_from_headers_and_labels(spark, warehouse, file_of):
    sheet_df = metric_report_sheet(
        spark, warehouse.path, csv=file_of("export.csv", EXPORT_CSV)
    )
    assert {
        cell: text or number
        for cell, text, number in collect_sorted_rows(
            sheet_df, "cell", "cell_text", "cell_number"
        )
    } == {
        "C1": "2025-52",
        "D1": "2026-1",
        "C2": "WK52",
        "D2": "WK1",
        "B4": "Overall",
        "C4": 0.0,
        "D4": 0.0,
        "B16": "AAA1 | Sort, small",
        "C16": 0.25,
        "D16": 0.4,
        "Z16": "AAA1",
    }


def test_sheet_places_sections_sequentially_and_rejects_overlaps(
    spark, warehouse, file_of
):
    csv_path = file_of("export.csv", EXPORT_CSV)
    with pytest.raises(ConfigError, match="would overwrite"):
        metric_report_sheet(
            spark,
            warehouse.path,
            csv=csv_path,
            config=file_of("site.yaml", BUSIEST_SITE_CONFIG),
        )
    auto_layout_config = file_of(
        "site.yaml", BUSIEST_SITE_CONFIG.replace("target_row: 2, ", "")
    )
    labels_df = metric_report_sheet(
        spark, warehouse.path, csv=csv_path, config=auto_layout_config
    ).filter("role = 'label'")
    assert collect_sorted_rows(labels_df, "cell", "cell_text") == [
        ("B4", "Overall"),
        ("B5", "Overall"),
        ("B7", "BBB2"),
    ]


def test_export_diff_compares_two_csv_files(spark, warehouse, file_of):
    old_path = file_of("old.csv", EXPORT_CSV)
    new_path = file_of(
        "new.csv", EXPORT_CSV.replace(",30", ",31").replace(",50", ",5e1")
    )
    changes_df = metric_export_diff(spark, warehouse.path, old=old_path, new=new_path)
    assert collect_sorted_rows(
        changes_df, "node", "column_name", "old_value", "new_value"
    ) == [("BBB2", "item_count", "30", "31")]
    with pytest.raises(ConfigError, match="both"):
        metric_export_diff(spark, warehouse.path, old=old_path)


def test_export_diff_accepts_custom_key_and_tolerance(spark, warehouse):
    base_row = {"report_id": 1, "line_no": 1, "node": "AAA1"}
    old_row = {
        **base_row,
        "export_no": 1,
        "week": "1",
        "avg_metric": "2.0",
        "item_count": "10",
    }
    new_row = {
        **base_row,
        "export_no": 2,
        "week": "2",
        "avg_metric": "2.4",
        "item_count": "1e1",
    }
    warehouse.add("metric_rows", [old_row, new_row])
    changes_df = metric_export_diff(spark, warehouse.path, key=("node",), tolerance=0.5)
    assert collect_sorted_rows(changes_df) == [
        (1, "AAA1", "week", "modified", "1", "2")
    ]


def test_workbook_diff_returns_changes_and_writes_summary(spark, warehouse, output):
    def make_cell(edition, sheet_name, col_no, value):
        cell_key = {
            "workbook_id": 1,
            "edition": edition,
            "sheet_name": sheet_name,
            "row_no": 3,
            "col_no": col_no,
        }
        return {**cell_key, "cell_text": str(value), "cell_number": value}

    old_cells = [
        make_cell("old", "Raw", 1, 1.0),
        make_cell("old", "Raw", 28, 1.0),
        make_cell("old", "Gone", 1, 1.0),
    ]
    warehouse.add(
        "workbook_cells",
        [
            *old_cells,
            make_cell("new", "Raw", 1, 1.05),
            make_cell("new", "Raw", 28, 1.2),
        ],
    )
    changes_df = workbook_cell_diff(spark, warehouse.path, tolerance=0.1, output=output)
    assert collect_sorted_rows(changes_df, "sheet_name", "cell", "change_type") == [
        ("Gone", "SHEET", "removed"),
        ("Raw", "AB3", "modified"),
    ]
    assert read_table_rows(spark, f"{output}/workbook_summary") == [(1, 2, 2, 0, 1, 1)]

"""Tests for reading input from the catalog, landing folders and workbook files."""

from decimal import Decimal
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.support import (
    assert_same_rows,
    parse_datetime,
    run_sql_definition,
    collect_single_row,
    collect_sorted_rows,
    session_settings,
)
from yardlight.plans.carriers.consolidate import carrier_feed_consolidate
from yardlight.plans.governance.health import table_health_check
from yardlight.plans.reports.workbooks import workbook_cell_diff, workbook_diff_summary
from yardlight.plans.yard.appointments import (
    appointment_delivery_load,
    appointment_latest_version,
)
from yardlight.sources.schemas import SCHEMAS
from yardlight.sources.warehouse import get_table_path
from yardlight.sources.workbooks import read_workbooks
from yardlight.streaming.feeds import stream_carrier_feed_ingest
from yardlight.streaming.yard import stream_visit_state

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, sheets, shared_strings=""):
    """Write a minimal XLSX file containing only the data parts; ``sheets`` maps sheet names to row XML."""
    path.parent.mkdir(exist_ok=True)
    sheet_entries_xml = "".join(
        f'<sheet name="{name}" r:id="link{index}"/>'
        for index, name in enumerate(sheets)
    )
    folders = ("worksheets", "/xl/worksheets")
    relationships_xml = "".join(
        f'<Relationship Id="link{n}" Target="{folders[n % 2]}/{n}.xml"/>'
        for n in range(len(sheets))
    )
    members = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
    }
    for index, rows_xml in enumerate(sheets.values()):
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        members[f"worksheets/{index}.xml"] = sheet_xml
    if shared_strings:
        members["sharedStrings.xml"] = (
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
    with ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(f"xl/{name}", text)
    return str(path)


def make_numeric_row(*numbers):
    return "<row>" + "".join(f"<c><v>{number}</v></c>" for number in numbers) + "</row>"


@pytest.mark.parametrize("job", [table_health_check, stream_visit_state])
def test_catalog_and_folder_sources_give_same_results(spark, awkward, database, job):
    for name, schema in SCHEMAS.items():
        spark.sql(
            f"CREATE TABLE freight.{name} ({schema}) USING parquet LOCATION '{get_table_path(awkward.path, name)}'"
        )
    assert_same_rows(
        collect_sorted_rows(job(spark, database)), run_sql_definition(awkward.path, job)
    )


def test_job_tolerates_column_type_changes(spark, database):
    spark.sql(
        """SELECT 7 AS appointment_id, record_version, 'AAA1' AS facility_code, 'A' AS carrier_code, 1 AS trailer_id,
                  'NEW' AS status, unit_count, TIMESTAMP '2026-03-08 02:30:00Z' AS creation_datetime,
                  0 AS arrival_datetime, 'soon' AS scheduled_datetime, DATE '2026-03-09' AS checkin_datetime
           FROM VALUES (9.5, 10L), (10.0, 20L) AS versions (record_version, unit_count)"""
    ).write.saveAsTable("freight.inbound_appointments")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        latest_record = collect_single_row(appointment_latest_version(spark, database))
    expected = {
        "appointment_id": "7",
        "unit_count": 20,
        "created_at": parse_datetime("2026-03-08 02:30"),
        "arrival_datetime": None,
    }
    assert expected.items() <= latest_record.items()


def test_parquet_deliveries_with_different_schemas_load_as_one_source(spark, tmp_path):
    utc_timestamps = pa.array(
        [parse_datetime("2026-03-08 02:30Z")], pa.timestamp("us", "UTC")
    )
    deliveries = [
        {"record_version": ["1"], "unit_count": [" 7 "]},
        {
            "record_version": ["2"],
            "unit_count": [Decimal("120.00")],
            "scheduled_datetime": ["soon"],
        },
        {
            "RECORD_VERSION": [3],
            "unit_count": [120],
            "creation_datetime": utc_timestamps,
            "extra": [True],
        },
    ]
    data_dir = tmp_path / "100% data"
    for delivery_number, columns in enumerate(deliveries, 1):
        partition_dir = (
            data_dir / "inbound_appointments.parquet" / f"delivery={delivery_number}"
        )
        partition_dir.mkdir(parents=True)
        pq.write_table(
            pa.table({"appointment_id": ["A"], **columns}),
            partition_dir / "rows.parquet",
        )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        loaded_df = appointment_delivery_load(spark, str(data_dir))
        assert collect_sorted_rows(
            loaded_df,
            "delivery",
            "unit_count",
            "units",
            "creation_datetime",
            "retyped_columns",
        ) == [
            (1, " 7 ", 7, None, ""),
            (2, "120.00", None, None, "scheduled_datetime,unit_count"),
            (
                3,
                "120",
                120,
                "2026-03-08 02:30:00",
                "creation_datetime,record_version,unit_count",
            ),
        ]
        assert collect_sorted_rows(
            appointment_latest_version(spark, str(data_dir)), "unit_count"
        ) == [(120,)]


def test_feed_resent_with_same_file_name_is_skipped(spark, warehouse, output, tmp_path):
    path = tmp_path / "landing" / "CARRIER_B" / "loads.csv"
    path.parent.mkdir(parents=True)
    for load_id in ("L1", "L22"):
        path.write_text(f"load_ref\n{load_id}")
        loads_df = carrier_feed_consolidate(
            spark, warehouse.path, output=output, landing=str(path.parents[1])
        )
        assert collect_sorted_rows(loads_df, "load_id") == [("L1",)]


def test_stream_ingests_new_files_from_landing_folder(
    spark, warehouse, output, tmp_path
):
    def ingest_file(file_name, *load_ids):
        (sender_dir / file_name).write_text("\n".join(["load_ref", *load_ids]))
        loads_df = stream_carrier_feed_ingest(
            spark, warehouse.path, output=output, landing=str(sender_dir.parent)
        )
        return collect_sorted_rows(loads_df, "carrier_code", "load_id")

    sender_dir = tmp_path / "landing" / "CARRIER_B"
    sender_dir.mkdir(parents=True)
    assert ingest_file("first.csv", "L1", "L1") == [("CARRIER_B", "L1")]
    assert ingest_file("second.csv", "L2") == [("CARRIER_B", "L1"), ("CARRIER_B", "L2")]


def test_reads_all_cell_types(spark, tmp_path):
    rows_xml = """
        <row r="3">
            <c r="A3" t="s"><v>1</v></c><c r="B3"/><c t="b"><v>1</v></c><c r="AB3"><f>1/4</f><v>0.25</v></c>
        </row>
        <row>
            <c t="inlineStr"><is><t> 7 </t></is></c><c t="e"><v>#DIV/0!</v></c><c t="s"><v>0</v></c>
        </row>"""
    shared_strings = "<si><t/></si><si><r><t>Côte </t></r><r><t>Nord</t></r><rPh><t>how it sounds</t></rPh></si>"
    path = write_workbook(
        tmp_path / "report.xlsx", {"Raw": rows_xml, "Blank": ""}, shared_strings
    )
    assert collect_sorted_rows(
        read_workbooks(spark, path, "old").drop("workbook_id", "edition")
    ) == [
        ("Blank", 0, 0, None, None),
        ("Raw", 0, 0, None, None),
        ("Raw", 3, 1, "Côte Nord", None),
        ("Raw", 3, 3, "True", 1.0),
        ("Raw", 3, 28, "0.25", 0.25),
        ("Raw", 4, 1, " 7 ", None),
        ("Raw", 4, 2, "#DIV/0!", None),
        ("Raw", 4, 3, "", None),
    ]


def test_workbook_diff_accepts_files_or_folders(spark, warehouse, tmp_path):
    old_path = write_workbook(
        tmp_path / "old" / "east.xlsx", {"Raw": make_numeric_row(1, 2, 3), "Notes": ""}
    )
    write_workbook(
        tmp_path / "new" / "east.xlsx", {"Raw": make_numeric_row("1.0000000000001", 5)}
    )
    new_path = write_workbook(
        tmp_path / "new" / "west.xlsx",
        {"Raw": make_numeric_row(1, 2, 3, 4), "Notes": ""},
    )

    diff_df = workbook_cell_diff(
        spark, warehouse.path, old=str(tmp_path / "old"), new=str(tmp_path / "new")
    )
    assert collect_sorted_rows(diff_df) == [
        ("east.xlsx", "Notes", "SHEET", "removed", None, None),
        ("east.xlsx", "Raw", "B1", "modified", "2", "5"),
        ("east.xlsx", "Raw", "C1", "removed", "3", None),
        ("west.xlsx", "Notes", "SHEET", "added", None, None),
        ("west.xlsx", "Raw", "SHEET", "added", None, None),
    ]
    assert collect_sorted_rows(
        workbook_diff_summary(spark, warehouse.path, old=old_path, new=new_path)
    ) == [("workbook", 1, 1, 1, 0, 0)]


def test_unreadable_workbook_raises_error_with_file_name(spark, tmp_path):
    # This corrupt file is synthetic test data.
    (tmp_path / "broken.xlsx").write_text("no archive")
    with pytest.raises(PythonException, match="broken.xlsx is no readable workbook"):
        read_workbooks(spark, str(tmp_path), "old").collect()

"""Tests for table health checks, query previews and the change governance gate."""

import json
import logging
import time

import pytest

from tests.support import (
    parse_datetime,
    make_gate_event,
    collect_single_row,
    collect_sorted_rows,
)
from yardlight.errors import DataQualityError
from yardlight.plans.governance.gate import change_governance_gate
from yardlight.plans.governance.health import table_health_check
from yardlight.plans.governance.preview import query_preview
from yardlight.plans.governance.sql_safety import find_hazards

LOADS = "SELECT shipment_id, unit_count FROM load_summary"


@pytest.fixture
def gate(spark, warehouse, tmp_path):
    """Return a gate runner for changes to a query over 20 loads. The job writes ``plan``, which has two downstream tables."""
    warehouse.add(
        "load_summary",
        [{"shipment_id": f"L{index}", "unit_count": index} for index in range(20)],
    )
    other_job_edges = [
        ("plan", "weekly"),
        ("weekly", "review"),
        ("review", "plan"),
        ("load_summary", "other"),
    ]
    lineage = [
        ("load_summary", "plan", "build_plan"),
        *((*edge, "elsewhere") for edge in other_job_edges),
    ]
    warehouse.fill(
        "lineage_edges", "upstream_table downstream_table job_name", *lineage
    )

    def run_gate(proposed_sql, *, strict=False, **overrides):
        change = {
            "current_sql": LOADS,
            "proposed_sql": proposed_sql,
            "key_columns": ["shipment_id"],
        }
        config_path = tmp_path / "change.json"
        config_path.write_text(
            json.dumps({**change, "job_name": "build_plan", **overrides})
        )
        verdicts_df = change_governance_gate(
            spark, warehouse.path, config=str(config_path), strict=strict
        )
        return {row["phase"]: row for row in verdicts_df.toArrow().to_pylist()}

    return run_gate


def test_safe_change_passes_gate(gate):
    verdicts = gate(
        "SELECT shipment_id, unit_count * 2 AS UNIT_COUNT, account_type FROM load_summary; -- doubled"
    )
    assert {
        (row["verdict"], row["confidence"], row["affected_tables"])
        for row in verdicts.values()
    } == {("PROCEED", 1.0, 3)}
    assert set(verdicts) == {"before", "after"}


@pytest.mark.parametrize(
    ("job_name", "verdict"), [("build_plan", "REVIEW_REQUIRED"), ("unused", "PROCEED")]
)
def test_row_loss_verdict_depends_on_downstream_consumers(gate, job_name, verdict):
    post_check = gate(f"{LOADS} WHERE unit_count > 0", job_name=job_name)["after"]
    assert (
        post_check["verdict"],
        post_check["completeness"],
        post_check["findings"],
    ) == (verdict, 0.95, "loses 1 keys")


def test_packaged_change_drops_trailers_without_appointments(spark, warehouse):
    updates = [
        (f"T{index}", "A" if index else None, parse_datetime("2026-03-12"))
        for index in range(4)
    ]
    warehouse.fill(
        "yard_snapshot_raw", "equipment_id appointment_id updated_timestamp", *updates
    )
    warehouse.fill("inbound_appointments", "appointment_id", ("A",))
    edges = [
        ("yard_snapshot_raw", "trailers", "build_yard_trailers"),
        ("yard_snapshot_raw", "unrelated", "other"),
    ]
    warehouse.fill(
        "lineage_edges",
        "upstream_table downstream_table job_name",
        *edges,
        ("trailers", "flash", "other"),
    )
    verdicts_df = change_governance_gate(
        spark, warehouse.path, config="packaged:snapshot_change.toml"
    )
    assert collect_sorted_rows(verdicts_df.drop("change_id", "job_name")) == [
        ("after", 1.0, 1.0, 0.75, 1.0, 0.9375, 2, "REVIEW_REQUIRED", "loses 1 keys"),
        ("before", 1.0, 1.0, 1.0, 1.0, 1.0, 2, "PROCEED", ""),
    ]


def test_pending_changes_are_evaluated_independently(spark, warehouse):
    imprecise_cast_sql = (
        "SELECT shipment_id, unit_count, unit_count::numeric AS exact FROM load_summary"
    )
    proposals = [
        (1, ["shipment_id"], LOADS),
        (2, ["shipment_id"], imprecise_cast_sql),
        (3, None, LOADS),
        (4, ["x"], None),
    ]
    warehouse.fill("load_summary", "shipment_id", ("L1",))
    warehouse.fill(
        "job_changes",
        "change_id key_columns proposed_sql current_sql",
        *((*proposal, LOADS) for proposal in proposals),
    )
    verdicts_df = change_governance_gate(spark, warehouse.path).filter(
        "phase = 'before'"
    )
    assert collect_sorted_rows(verdicts_df, "change_id", "sql_safety", "verdict") == [
        (1, 1.0, "PROCEED"),
        (2, 0.75, "REVIEW_REQUIRED"),
        (3, 1.0, "BLOCKED"),
        (4, 0.0, "BLOCKED"),
    ]
    assert (
        change_governance_gate(spark, warehouse.path, change_id=1, strict=True).count()
        == 2
    )


def test_duplicate_keys_block_change(gate):
    fan_out_sql = f"{LOADS} LATERAL VIEW explode(array(1, 2, 3)) copies AS copy_no"
    assert gate(fan_out_sql)["before"]["verdict"] == "PROCEED"
    with pytest.raises(
        DataQualityError, match="blocked after the run: repeats 20 keys"
    ):
        gate(fan_out_sql, strict=True)


@pytest.mark.parametrize(
    ("proposed_sql", "finding"),
    [
        ("SELECT unit_count FROM load_summary", "lacks the key column shipment_id"),
        ("SELECT absent FROM load_summary", "UNRESOLVED_COLUMN"),
        ("DROP VIEW load_summary", "PARSE_SYNTAX_ERROR"),
    ],
)
def test_change_blocked_by_pre_check_is_not_executed(gate, proposed_sql, finding):
    (pre_check,) = gate(proposed_sql).values()
    assert pre_check["verdict"] == "BLOCKED"
    assert finding in pre_check["findings"]


def test_query_runtime_error_blocks_change(gate):
    post_check = gate(
        "SELECT string(int(shipment_id)) AS shipment_id, unit_count FROM load_summary"
    )["after"]
    assert post_check["verdict"] == "BLOCKED"
    assert "CAST_INVALID_INPUT" in post_check["findings"]


def test_unhealthy_source_table_requires_review(gate):
    pre_check = gate(f"{LOADS} LEFT JOIN case_events ON note = shipment_id")["before"]
    assert (pre_check["verdict"], pre_check["findings"]) == (
        "REVIEW_REQUIRED",
        "case_events is empty",
    )


def test_find_hazards_detects_known_sql_antipatterns(spark, tmp_path):
    unsafe_and_safe_queries = [
        "SELECT count(*) FROM yard_snapshot_raw",
        "SELECT count(DISTINCT equipment_id) FROM yard_snapshot_raw",
        "SELECT units::numeric FROM t",
        "SELECT units::numeric(10, 2) FROM t -- not units::numeric",
        "SELECT AVG(yard_dwell_hours) FROM t",
        "SELECT AVG(GREATEST(0, yard_dwell_hours)) FROM t",
        "FROM a JOIN b ON a.run = b.active_vrid",
        "FROM a JOIN b ON a.run = b.final_vrid WHERE active_vrid > ''",
        "SELECT checkin_time FROM visits",
        "SELECT checkin_time FROM visits WHERE checkin_time >= now() - INTERVAL '1 year'",
    ]
    assert (
        list(map(len, find_hazards(spark, str(tmp_path), unsafe_and_safe_queries)))
        == [1, 0] * 5
    )


def test_health_check_reads_table_registry_from_config(spark, warehouse, tmp_path):
    config_path = tmp_path / "tables.toml"
    config_path.write_text("""[tables]
        absent = {}
        bare_folder = { freshness = "day" }
        case_events = {}
        yard_gate_events = { freshness = "received_at", max_age_days = 7 }
        facility_nodes = { freshness = "snapshot_date" }""")
    (warehouse.folder / "bare_folder.parquet").mkdir()
    warehouse.add(
        "yard_gate_events", [make_gate_event("V", "CHECK_IN", "2026-03-05")]
    ).add("facility_nodes", [{}])
    assert collect_sorted_rows(
        table_health_check(spark, warehouse.path, config=str(config_path)),
        "table_name",
        "status",
    ) == [
        ("absent", "missing"),
        ("bare_folder", "empty"),
        ("case_events", "empty"),
        ("facility_nodes", "stale"),
        ("yard_gate_events", "ok"),
    ]


def test_preview_preserves_query_row_order(spark, warehouse):
    preview_df = query_preview(
        spark,
        warehouse.path,
        sql="SELECT id FROM range(0, 1000, 1, 8) ORDER BY id DESC",
    )
    assert collect_sorted_rows(preview_df) == [
        (row_number, 1000 - row_number, 1000, "id") for row_number in range(1, 21)
    ]


@pytest.mark.parametrize(
    ("sql", "error"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT raise_error('no good') FROM range(2)", "no good"),
    ],
)
def test_preview_returns_error_for_failed_query(spark, warehouse, sql, error):
    result = collect_single_row(query_preview(spark, warehouse.path, sql=sql))
    assert result["status"] == "failed"
    assert error in result["error"]


def test_preview_cancels_query_on_timeout(spark, warehouse):
    start_time = time.monotonic()
    slow_sql = "SELECT max(hash(id)) FROM range(0, 1000000000000000, 1, 2)"
    assert (
        collect_single_row(
            query_preview(spark, warehouse.path, sql=slow_sql, timeout=1)
        )["status"]
        == "timed_out"
    )
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("start", ["", "WITH t AS (SELECT 1)", "FROM range(1)"])
def test_preview_rejects_write_statements(spark, warehouse, tmp_path, start):
    sql = f"{start} INSERT OVERWRITE DIRECTORY '{tmp_path}/written' USING parquet SELECT 1 AS one"
    assert (
        collect_single_row(query_preview(spark, warehouse.path, sql=sql))["status"]
        == "failed"
    )
    assert not (tmp_path / "written").exists()


def test_empty_preview_logs_column_names(spark, warehouse, caplog):
    with caplog.at_level(logging.INFO, "yardlight"):
        assert query_preview(spark, warehouse.path, sql=LOADS).count() == 0
    assert "0 rows of shipment_id, unit_count" in caplog.text

"""Tests for static analysis of job SQL and for lineage tracing. All scripts are synthetic, including malformed ones."""

from tests.support import collect_sorted_rows
from yardlight.plans.governance.lineage import lineage_blast_radius, lineage_reconcile
from yardlight.plans.governance.scripts import job_schema_check, job_table_usage
from yardlight.plans.governance.sql_safety import job_sql_audit

EDGE_COLUMNS = "upstream_table downstream_table job_name"


def add_scripts(warehouse, *scripts):
    rows = [(script_id, *script) for script_id, script in enumerate(scripts, 1)]
    return warehouse.fill("job_scripts", "script_id job_name sql_text", *rows).path


def test_table_usage_ignores_comments_strings_ctes_and_temp_tables(spark, warehouse):
    script = """;; -- FROM commented;
        INSERT INTO "Mart"."Out" WITH own AS (SELECT extract(day FROM at), 'it''s; FROM quoted' FROM/**/src)
        SELECT * FROM own JOIN #temp JOIN mart.out ON a IS DISTINCT FROM b; /* only this */ ;
        delete from mart.out; select 'cut off from here"""
    usage_df = job_table_usage(
        spark,
        add_scripts(warehouse, ("job", script), ("job", None), ("job", "/* FROM open")),
    )
    assert collect_sorted_rows(usage_df) == [
        (1, 1, "mart.out", "read", "job"),
        (1, 1, "mart.out", "write", "job"),
        (1, 1, "src", "read", "job"),
        (1, 2, "mart.out", "write", "job"),
    ]


def test_table_usage_skips_very_long_comments_and_strings(spark, warehouse):
    script = "/*" + "* " * 200_000 + "*/ SELECT '" + "it''s " * 100_000 + "' FROM src"
    assert collect_sorted_rows(
        job_table_usage(spark, add_scripts(warehouse, (None, script)))
    ) == [(1, 1, "src", "read", None)]


def test_schema_check_validates_only_columns_that_resolve_to_one_known_table(
    spark, warehouse
):
    registry_rows = [
        ("LOADS", ["ID"]),
        ("loads", ["units", None]),
        ("runs", ["id"]),
        ("vague", []),
    ]
    warehouse.fill("table_registry", "table_name column_names", *registry_rows)
    script = """INSERT INTO retired SELECT l.id, l.Units, l.unts, l.unts, unts, v.any FROM loads AS l JOIN vague v;
                SELECT x.neither FROM loads x UNION SELECT 1 FROM runs x"""
    assert collect_sorted_rows(
        job_schema_check(spark, add_scripts(warehouse, ("job", script)))
    ) == [
        (1, 1, "loads", "unts", "unknown_column", "job"),
        (1, 1, "retired", None, "unknown_table", "job"),
    ]


def test_audit_findings_are_ranked_by_downstream_table_count(spark, warehouse):
    warehouse.fill(
        "table_registry", "table_name is_snapshot", ("STATES", True), ("states", False)
    )
    warehouse.fill(
        "lineage_edges",
        EDGE_COLUMNS,
        ("states", "a", "wide"),
        ("a", "b", "narrow"),
        (None, "c", "wide"),
    )
    scripts = [
        (
            "wide",
            "SELECT avg(abs(x) + dwell) FROM states; SELECT avg(abs(x)) + dwell, '::numeric' FROM events",
        ),
        ("narrow", "SELECT AVG (greatest(0, dwell)), avg(greatest(1, dwell"),
        (None, "SELECT entry_time::numeric FROM a JOIN b ON a.active_vrid=b.run"),
    ]
    assert collect_sorted_rows(
        job_sql_audit(spark, add_scripts(warehouse, *scripts))
    ) == [
        (1, 1, "snapshot_without_dedup", "wide", 3, 1),
        (1, 1, "unfloored_dwell", "wide", 3, 1),
        (2, 1, "unfloored_dwell", "narrow", 1, 2),
        (3, 1, "bare_numeric", None, 0, 3),
        (3, 1, "unguarded_entry", None, 0, 3),
        (3, 1, "wrong_run_key", None, 0, 3),
    ]


def test_audit_rules_are_loaded_from_config(spark, warehouse, tmp_path):
    (tmp_path / "rules.toml").write_text(
        "[star]\ncorrection = 'name the columns'\nsigns = [' select [*] ']"
    )
    warehouse_path = add_scripts(warehouse, ("job", "SELECT*FROM t; SELECT 1::numeric"))
    findings_df = job_sql_audit(
        spark, warehouse_path, config=str(tmp_path / "rules.toml")
    )
    assert collect_sorted_rows(findings_df) == [(1, 1, "star", "job", 0, 1)]


def test_lineage_is_traced_through_temp_tables(spark, warehouse):
    warehouse.fill(
        "lineage_edges",
        EDGE_COLUMNS,
        ("SRC", "out", "job"),
        ("old", "out", "job"),
        ("a", "b", "unread"),
    )
    script = "CREATE TABLE #stage AS SELECT * FROM src JOIN extra; INSERT INTO out SELECT * FROM #stage"
    assert collect_sorted_rows(
        lineage_reconcile(
            spark, add_scripts(warehouse, ("job", script), (None, script))
        )
    ) == [
        ("job", "extra", "out", "unrecorded"),
        ("job", "old", "out", "obsolete"),
        ("job", "src", "out", "confirmed"),
        ("unread", "a", "b", "unverified"),
    ]


def test_blast_radius_uses_shortest_path_in_cyclic_graph(spark, warehouse):
    edges = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "b"), ("c", "c"), (None, "a")]
    warehouse.fill("lineage_edges", "upstream_table downstream_table", *edges)
    blast_radius_df = lineage_blast_radius(spark, warehouse.path)
    assert collect_sorted_rows(blast_radius_df) == [
        ("a", "b", 1),
        ("a", "c", 2),
        ("b", "c", 1),
        ("c", "b", 1),
    ]

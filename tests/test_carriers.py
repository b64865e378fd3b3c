"""Tests for carrier report ingestion, enrichment and quality checks. All files, including malformed ones, are synthetic."""

import logging
import os
from datetime import UTC, date, timedelta

import pytest

from tests.support import (
    Stopped,
    assert_same_rows,
    parse_datetime,
    run_sql_definition,
    get_file_mtimes,
    make_landed_file,
    collect_single_row,
    collect_sorted_rows,
    stopping_before,
    read_table_rows,
)
from yardlight.config.clock import EXTRACT_TIME
from yardlight.errors import DataQualityError, ConfigError, MissingTableError
from yardlight.plans.carriers.consolidate import (
    carrier_consolidate_dry_run,
    carrier_feed_consolidate,
    carrier_gap_backfill,
)
from yardlight.plans.carriers.daily import carrier_daily_run
from yardlight.plans.carriers.enrich import (
    carrier_dwell_enrich,
    open_enriched_table,
    read_enrichment_sources,
    refresh_window,
)
from yardlight.plans.carriers.files import carrier_feed_normalize
from yardlight.sinks.table import Table

HEADER = "LOAD_NUMBER|TRAILER|ORIGIN|DEST|PU_DATE|NEXT_VRID"

NEW_CARRIER_CONFIG = """
default_blank_threshold = 5

[feeds.CARRIER_N]
ownership = "3P"
delimiter = ";"
date_format = "%d.%m.%Y"
rules = { load_id = "concat('N-', load_text)" }

[feeds.CARRIER_N.headers]
load = "Ladung"
trailer = "Auflieger"
origin = "Von"
destination = "Nach"
pickup = "Abholung"
next_run = "Folgefahrt"
delivery = "Zustellung"
next_stop = "Umschlag"
"""


def make_feed_file(file_id, *lines, landed_at="2026-03-12 08:00", **fields):
    return make_landed_file(
        file_id, "feed", "CARRIER_A", "\n".join([HEADER, *lines]), landed_at, **fields
    )


def load(load_id, day, **fields):
    defaults = {
        "carrier_code": "CARRIER_A",
        "trailer_id": "T1",
        "current_stage": "AT_DESTINATION",
    }
    return {
        "load_id": load_id,
        "load_date": date(2026, 3, day),
        "pickup_date": date(2026, 3, 1),
        **defaults,
        **fields,
    }


@pytest.fixture
def landing_zone(warehouse):
    """A warehouse whose feed file has an existing load, a duplicated new load and a load with an invalid date."""
    warehouse.add("carrier_dwell_raw", [load("known", 12)])
    lines = [
        "known|T1|||3/1/2026|",
        "new|T1||AAA1|3/1/2026|",
        "new|T1||BBB2|3/1/2026|",
        "bad|T1|||2/30/2026|",
    ]
    return warehouse.add("landed_files", [make_feed_file(1, *lines)])


def test_normalizes_feed_lines_to_common_load_schema(spark, warehouse):
    lines = [
        "arrived|T1|AAA1|BBB2|03/09/2026|",
        "between legs|T2|AAA1|BBB2|3/9/2026|RUN-2",
        "no destination|T3|AAA1||03/09/2026|RUN-3",
        "  padded\t|T4 | aaa1  |bbb2-dock||",
    ]
    warehouse.add("landed_files", [make_feed_file(1, *lines)])
    columns = (
        "load_id",
        "trailer_id",
        "origin_facility",
        "raw_destination",
        "pickup_date",
        "current_stage",
    )
    assert collect_sorted_rows(
        carrier_feed_normalize(spark, warehouse.path), *columns
    ) == [
        ("arrived", "T1", "AAA1", "BBB2", date(2026, 3, 9), "AT_DESTINATION"),
        ("between legs", "T2", "AAA1", "BBB2", date(2026, 3, 9), "IN_TRANSIT"),
        ("no destination", "T3", "AAA1", None, date(2026, 3, 9), "IN_TRANSIT"),
        ("padded", "T4", "AAA1", "BBB2", None, "AT_DESTINATION"),
    ]


def test_new_carrier_requires_only_config_and_landing_directory(
    spark, warehouse, tmp_path
):
    config_path = tmp_path / "carriers.toml"
    report_path = tmp_path / "landing" / "CARRIER_N" / "monday report.csv"
    config_path.write_text(NEW_CARRIER_CONFIG)
    report_path.parent.mkdir(parents=True)
    report_path.write_text("Tagesbericht\nAbholung;Ladung;Nach\n9.3.2026;17;ccc3\n")
    os.utime(report_path, (EXTRACT_TIME.replace(tzinfo=UTC).timestamp(),) * 2)
    raw_df = carrier_feed_consolidate(
        spark,
        warehouse.path,
        config=str(config_path),
        landing=str(tmp_path / "landing"),
    )
    assert collect_sorted_rows(
        raw_df, "carrier_code", "load_id", "raw_destination", "pickup_date", "load_date"
    ) == [("CARRIER_N", "N-17", "CCC3", date(2026, 3, 9), date(2026, 3, 12))]


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (('delimiter = ";"', 'delimiter = ";;"'), "delimiter"),
        (('load = "Ladung"', ""), "headers must name"),
    ],
)
def test_invalid_config_error_names_file_and_setting(
    spark, warehouse, tmp_path, mistake, message
):
    config_path = tmp_path / "faulty.toml"
    config_path.write_text(NEW_CARRIER_CONFIG.replace(*mistake))
    with pytest.raises(ConfigError, match=f"faulty.toml.*{message}"):
        carrier_feed_normalize(spark, warehouse.path, config=str(config_path))


@pytest.mark.parametrize(
    "table", ["carrier_raw", "carrier_quarantine", "carrier_files"]
)
def test_consolidation_retry_after_crash_writes_no_duplicates(
    spark, landing_zone, output, monkeypatch, table
):
    with stopping_before(monkeypatch, table), pytest.raises(Stopped):
        carrier_feed_consolidate(spark, landing_zone.path, output=output)
    raw_df = carrier_feed_consolidate(spark, landing_zone.path, output=output)
    assert collect_sorted_rows(raw_df, "load_id", "raw_destination", "inserted") == [
        ("known", None, False),
        ("new", "AAA1", True),
    ]
    quarantined = read_table_rows(
        spark,
        f"{output}/carrier_quarantine",
        "file_id",
        "line_no",
        "reject_reason",
        "pickup_text",
    )
    assert quarantined == [(1, 5, "unreadable pickup date", "2/30/2026")]


def test_incremental_run_skips_processed_file_names_and_existing_loads(
    spark, landing_zone, output, caplog
):
    carrier_feed_consolidate(spark, landing_zone.path, output=output)
    resent_file = make_feed_file(
        2, "resent|T1", landed_at="2026-03-12 09:00", file_name="file-1"
    )
    landing_zone.add(
        "landed_files",
        [
            resent_file,
            make_feed_file(3, "new|T1", "newer|T1", landed_at="2026-03-12 09:00"),
        ],
    )

    mtimes_before = get_file_mtimes(output)
    preview = collect_single_row(
        carrier_consolidate_dry_run(spark, landing_zone.path, output=output)
    )
    assert (
        preview["lines_read"],
        preview["already_loaded"],
        preview["would_insert"],
    ) == (2, 1, 1)
    assert get_file_mtimes(output) == mtimes_before

    with caplog.at_level(logging.INFO, "yardlight"):
        raw_df = carrier_feed_consolidate(spark, landing_zone.path, output=output)
    assert collect_sorted_rows(raw_df, "load_id") == [("known",), ("new",), ("newer",)]
    assert "inserted 1 rows" in caplog.text


def test_backfill_loads_only_remaining_gaps(spark, landing_zone, output):
    def run_backfill():
        gaps_df = carrier_gap_backfill(
            spark, landing_zone.path, output=output, first_date=date(2026, 3, 10)
        )
        return collect_sorted_rows(
            gaps_df.filter("carrier_code = 'CARRIER_A'").drop("carrier_code")
        )

    landing_zone.add(
        "landed_files", [make_feed_file(2, "missed|T1", landed_at="2026-03-10 08:00")]
    )
    assert run_backfill() == [
        (date(2026, 3, 10), 1, 1, "backfilled"),
        (date(2026, 3, 11), 0, 0, "no_data"),
    ]
    assert run_backfill() == [(date(2026, 3, 11), 0, 0, "no_data")]
    assert read_table_rows(spark, f"{output}/carrier_raw", "load_id") == [("missed",)]


def test_enrichment_joins_load_to_all_later_appointments_or_first_only(
    spark, warehouse
):
    def make_appointment(scheduled, hours_ago):
        checkin = EXTRACT_TIME - timedelta(hours=hours_ago)
        return {
            "trailer_id": "T1",
            "status": "NEW",
            "scheduled_datetime": parse_datetime(scheduled),
            "checkin_datetime": checkin,
        }

    duplicates = [make_appointment("2026-03-09", 30)] * 2
    appointments = [
        make_appointment("2026-02-28 23:59", 200),
        make_appointment("2026-03-01", 120),
        *duplicates,
    ]
    warehouse.add("carrier_dwell_raw", [load("L1", 12)]).add(
        "inbound_appointments", appointments
    )
    all_matches_df, first_match_df = (
        carrier_dwell_enrich(spark, warehouse.path, first_only=flag)
        for flag in (False, True)
    )
    assert collect_sorted_rows(all_matches_df, "dwell_hours", "risk_tier") == [
        (30, "Watch"),
        (30, "Watch"),
        (120, "Critical"),
    ]
    assert collect_sorted_rows(first_match_df, "dwell_hours", "risk_tier") == [
        (120, "Critical")
    ]


def test_refresh_overwrites_window_and_preserves_older_days(
    spark, warehouse, output, monkeypatch
):
    warehouse.add(
        "carrier_dwell_raw", [load("old", 4), load("withdrawn", 5), load("kept", 8)]
    )
    loads_df, *other_sources = read_enrichment_sources(spark, warehouse.path)
    remaining_df = loads_df.filter("load_id <> 'withdrawn'")
    first_run_at = parse_datetime("2026-03-08 08:00")

    refresh_window(
        open_enriched_table(spark, output), loads_df, *other_sources, first_run_at
    )
    with stopping_before(monkeypatch, "carrier_enriched"), pytest.raises(Stopped):
        refresh_window(
            open_enriched_table(spark, output),
            remaining_df,
            *other_sources,
            EXTRACT_TIME,
        )
    assert (
        collect_sorted_rows(open_enriched_table(spark, output).read(), "run_at")
        == [(first_run_at,)] * 3
    )

    refresh_window(
        open_enriched_table(spark, output), remaining_df, *other_sources, EXTRACT_TIME
    )
    assert collect_sorted_rows(
        open_enriched_table(spark, output).read(), "load_id", "run_at"
    ) == [
        ("kept", EXTRACT_TIME),
        ("old", first_run_at),
    ]


def test_alert_fails_strict_run_but_preserves_output_tables(spark, warehouse, output):
    blank_counts = {"CARRIER_B": 10, "CARRIER_C": 11, "unlisted": 51}
    loads = [
        load("L", 12, carrier_code=code)
        for code, count in blank_counts.items()
        for _ in range(count)
    ]
    warehouse.add("carrier_dwell_raw", loads)
    with pytest.raises(DataQualityError, match="2 carriers"):
        carrier_daily_run(
            spark, warehouse.path, output=output, skip_consolidation=True, strict=True
        )
    assert read_table_rows(
        spark, f"{output}/carrier_blank_check", "carrier_code", "threshold", "alert"
    ) == [
        ("CARRIER_B", 10, False),
        ("CARRIER_C", 10, True),
        ("unlisted", 50, True),
    ]
    assert len(read_table_rows(spark, f"{output}/carrier_enriched")) == len(loads)
    assert not Table(spark, f"{output}/carrier_raw").exists


def test_daily_run_resumes_after_crash_and_logs_stages(
    spark, landing_zone, output, monkeypatch, caplog
):
    with stopping_before(monkeypatch, "carrier_blank_check"), pytest.raises(Stopped):
        carrier_daily_run(spark, landing_zone.path, output=output)
    with caplog.at_level(logging.INFO, "yardlight"):
        blank_check_df = carrier_daily_run(
            spark, landing_zone.path, output=output, skip_enrichment=True
        )
    assert_same_rows(
        collect_sorted_rows(blank_check_df),
        run_sql_definition(landing_zone.path, carrier_daily_run),
    )
    for stage_message in (
        "consolidation: 0 rows in",
        "enrichment: skipped",
        "blank check: 1 rows in",
    ):
        assert stage_message in caplog.text


def test_skip_enrichment_requires_existing_enriched_table(spark, warehouse, output):
    with pytest.raises(MissingTableError, match="carrier_enriched"):
        carrier_daily_run(
            spark,
            warehouse.path,
            output=output,
            skip_consolidation=True,
            skip_enrichment=True,
        )

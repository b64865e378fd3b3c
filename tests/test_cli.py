"""Tests for the command-line interface."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import read_table_rows
from yardlight.cli import FAILURE_CONDITIONS, build_parser, main
from yardlight.jobs import JOBS


def parse(*args):
    return build_parser().parse_args([*args, "--data", "tables"])


def test_every_job_has_a_subcommand():
    parser = build_parser()
    assert [
        parser.parse_args([job.__name__, "--data", "tables"]).job for job in JOBS
    ] == list(JOBS)
    assert set(FAILURE_CONDITIONS) <= {job.__name__ for job in JOBS}


def test_every_job_is_documented():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert [
        job.__name__ for job in JOBS if f"| `{job.__name__}` |" not in job_docs
    ] == []


def test_options_are_parsed_as_job_parameter_types():
    args = [
        "--as-of",
        "2026-03-12T13:30-07:00",
        "--report-date",
        "2026-03-11",
        "--tickets",
        "1",
        "2",
        "--dry-run",
    ]
    options = parse("disruption_shift_export", *args)
    assert (options.as_of, options.report_date) == (
        datetime(2026, 3, 12, 20, 30),
        date(2026, 3, 11),
    )
    assert (options.tickets, options.dry_run) == ([1, 2], True)


def test_defaults_to_strict_mode_and_current_time():
    options = parse("yard_snapshot_publish")
    assert options.strict
    assert abs(datetime.now(UTC) - options.as_of.replace(tzinfo=UTC)) < timedelta(
        minutes=1
    )


@pytest.mark.usefixtures("spark")
def test_validation_failure_exits_nonzero(warehouse, output, caplog):
    assert (
        main(["yard_snapshot_publish", "--data", warehouse.path, "--output", output])
        == 1
    )
    assert "the snapshot is empty" in caplog.text


def test_check_exits_nonzero_on_alerts_and_saves_results(spark, warehouse, output):
    command = [
        "carrier_feed_silence",
        "--data",
        warehouse.path,
        "--as-of",
        "2026-03-12",
    ]
    assert main([*command, "--save", output]) == 1
    assert read_table_rows(spark, output, "alert") == [(True,)] * 4

    reports = [
        {"carrier_code": f"CARRIER_{letter}", "load_date": date(2026, 3, 10)}
        for letter in "ABCD"
    ]
    warehouse.add("carrier_dwell_raw", reports)
    assert main(command) == 0


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("sql", "status"), [("SELECT 'failed' AS status", 0), ("SELEC 1", 1)]
)
def test_preview_exits_nonzero_only_when_query_fails(warehouse, sql, status):
    assert main(["query_preview", "--data", warehouse.path, "--sql", sql]) == status

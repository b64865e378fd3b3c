"""Tests that each job's output matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import Warehouse, connect_duckdb, collect_sorted_rows
from yardlight.definitions import list_definition_names, build_definition_sql
from yardlight.jobs import JOBS

DEFINED_JOBS = [job for job in JOBS if job.__name__ in list_definition_names()]
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Simulate a user session that differs as much as possible from the recommended configuration.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}

# Input dataset and session configuration for each test scenario.
SCENARIOS = {
    "sample": ("sample", {}),
    "awkward": ("awkward", {}),
    "foreign_session": ("awkward", NON_DEFAULT_SESSION_CONF),
    "empty": ("empty", {}),
}


@pytest.fixture(scope="module")
def runs(request, spark, sample_tables, awkward, tmp_path_factory):
    """Run the jobs for all selected tests concurrently, since one job on small tables leaves most cores idle."""
    empty_warehouse = Warehouse(tmp_path_factory.mktemp("empty"))
    data_dirs = {
        "sample": str(sample_tables / "sf0.01"),
        "awkward": awkward.path,
        "empty": empty_warehouse.path,
    }

    def run_job(job, situation):
        (dataset, session_conf), session = SCENARIOS[situation], spark.newSession()
        for key, value in session_conf.items():
            session.conf.set(key, value)
        result_df = job(session, data_dirs[dataset])
        return data_dirs[dataset], result_df.dtypes, collect_sorted_rows(result_df)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["situation"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [job for job in JOBS if job not in DEFINED_JOBS])
def test_jobs_without_sql_definition_handle_empty_tables(spark, job, warehouse):
    job(spark, warehouse.path).collect()

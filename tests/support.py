"""Test helpers for building source tables and comparing results."""

import math
import os
import time
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from yardlight.definitions import build_definition_sql
from yardlight.sinks.table import Table
from yardlight.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

parse_datetime = datetime.fromisoformat


def parse_arrow_schema(ddl):
    return pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    arrow_schema = parse_arrow_schema(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), SCHEMAS.get(schema, schema)
    )


class Warehouse:
    """A directory of Parquet source tables that tests can append files to."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.path = str(folder)
        self.clock = int(time.time())
        for name in SCHEMAS:
            (self.folder / f"{name}.parquet").mkdir(parents=True)

    def add(self, name, rows):
        """Append dict rows as one Parquet file with a later modification time than all previous files."""
        self.clock += 1
        path = self.folder / f"{name}.parquet" / f"{self.clock}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), parse_arrow_schema(SCHEMAS[name])), path
        )
        os.utime(path, (self.clock, self.clock))
        return self

    def fill(self, name, columns, *rows, **fixed):
        """Append a file of tuples matching the space-separated ``columns``, with ``fixed`` as shared defaults."""
        return self.add(
            name,
            [{**fixed, **dict(zip(columns.split(), row, strict=True))} for row in rows],
        )

    def rows(self, name):
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with every source table registered as a view."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        connection.register(
            name,
            pq.read_table(
                Path(data_dir) / f"{name}.parquet", schema=parse_arrow_schema(schema)
            ),
        )
    return connection


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True), key=_order
    )


def read_table_rows(spark, path, *columns):
    return collect_sorted_rows(Table(spark, path).read(), *columns)


def _order(row):
    return [(value is None, value) for value in row]


def _group_by_exact_values(rows):
    grouped = defaultdict(list)
    for row in sorted(rows, key=_order):
        group_key = tuple(float if isinstance(value, float) else value for value in row)
        grouped[group_key].append([value for value in row if isinstance(value, float)])
    return grouped


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = _group_by_exact_values(actual)
    expected = _group_by_exact_values(expected)
    for key in actual.keys() | expected.keys():
        assert len(actual[key]) == len(
            expected[key]
        ), f"{key}: {len(actual[key])} rows, not {len(expected[key])}"
        for actual_floats, expected_floats in zip(
            actual[key], expected[key], strict=True
        ):
            is_close = [
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
                for a, b in zip(actual_floats, expected_floats, strict=True)
            ]
            assert all(is_close), f"{key}: {actual_floats}, not {expected_floats}"


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(directory):
    """Recursively map each file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a run being killed."""


@contextmanager
def stopping_before(monkeypatch, table_name, write_no=1):
    """Simulate a crash just before a run commits its ``write_no``-th write to the given table."""
    original_staged, staged_tables = Table.staged, []

    @contextmanager
    def staged_with_crash(table, *args, **kwargs):
        with original_staged(table, *args, **kwargs) as staged_df:
            yield staged_df
            staged_tables.append(Path(table.path).name)
            if (
                staged_tables[-1] == table_name
                and staged_tables.count(table_name) == write_no
            ):
                raise Stopped(f"stopped before {table_name}")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "staged", staged_with_crash)
        yield


def make_landed_file(
    file_id, channel, sender, body, landed_at="2026-03-12 08:00", **fields
):
    """Build a landing zone file record."""
    defaults = {
        "file_name": f"file-{file_id}",
        "http_status": 200 if channel == "api" else None,
    }
    return {
        "file_id": file_id,
        "channel": channel,
        "sender": sender,
        "body": body,
        "landed_at": parse_datetime(str(landed_at)),
        **defaults,
        **fields,
    }


def make_gate_event(visit_id, event_type, event_time, **fields):
    """Build a gate event record, defaulting to the home region and no ingestion delay."""
    return {
        "equipment_visit_id": visit_id,
        "equipment_number": "T1",
        "event_type": event_type,
        "event_time": parse_datetime(str(event_time)),
        "region_id": 1,
        "facility_code": "AAA1",
        "received_at": parse_datetime(str(event_time)),
        **fields,
    }


def run_sql_definition(data_dir, job):
    """Run a job's SQL definition in DuckDB against ``data_dir`` and return the rows."""
    return connect_duckdb(data_dir).sql(build_definition_sql(job.__name__)).fetchall()


def collect_single_row(df):
    """Return the only row of a DataFrame as a dict."""
    (row,) = df.toArrow().to_pylist()
    return row

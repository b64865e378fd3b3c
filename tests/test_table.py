"""Tests that table writes are atomic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull

from tests.support import get_file_mtimes, make_df, collect_sorted_rows, read_table_rows
from yardlight.errors import (
    DataQualityError,
    ConfigError,
    MissingTableError,
    WriteConflictError,
)
from yardlight.session import materialize, get_shared_folder
from yardlight.sinks.table import KeyedTable, Table

FIRST, SECOND, THIRD = (date(2026, 3, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "day date, value int", values)


def test_readers_see_old_rows_until_staged_write_is_committed(spark, output, rows):
    table = Table(spark, output)
    table.replace(rows((FIRST, 1)))
    old_snapshot_df = Table(spark, output).read()
    with table.staged(rows((SECOND, 2))) as staged_df:
        assert collect_sorted_rows(staged_df) == [(SECOND, 2)]
        assert read_table_rows(spark, output) == [(FIRST, 1)]
    assert read_table_rows(spark, output) == [(SECOND, 2)]
    assert collect_sorted_rows(old_snapshot_df) == [(FIRST, 1)]


def test_rejected_or_failed_write_leaves_files_unchanged(spark, output, rows):
    table = Table(spark, output)
    table.replace(rows((FIRST, 1)))
    mtimes_before = get_file_mtimes(output)
    with pytest.raises(DataQualityError), table.staged(rows((SECOND, 2))):
        raise DataQualityError("refused")
    with pytest.raises(PySparkException, match="broken"):
        table.append(
            rows((SECOND, 2)).filter(isnull(assert_true(col("value") < 0, "broken")))
        )
    with pytest.raises(DataQualityError, match="columns"):
        table.append(rows((SECOND, 2)).withColumnRenamed("value", "amount"))
    assert get_file_mtimes(output) == mtimes_before


def test_stale_writer_raises_write_conflict(spark, output, rows):
    first_writer = Table(spark, output)
    stale_writer = Table(spark, output)
    first_writer.append(rows((FIRST, 1)))
    with pytest.raises(WriteConflictError):
        stale_writer.append(rows((SECOND, 2)))
    assert read_table_rows(spark, output) == [(FIRST, 1)]


def test_insert_absent_does_not_overwrite_existing_keys(spark, output, rows):
    table = Table(spark, output)
    table.insert_absent(rows((FIRST, 1)), ["day"])
    inserted_df = table.insert_absent(rows((FIRST, 9), (SECOND, 2)), ["day"])
    assert collect_sorted_rows(inserted_df) == [(SECOND, 2)]
    assert read_table_rows(spark, output) == [(FIRST, 1), (SECOND, 2)]


def test_replace_dates_drops_matching_partitions_even_without_new_rows(
    spark, output, rows
):
    table = Table(spark, output, partition_by="day")
    table.replace(rows((FIRST, 1), (SECOND, 2), (THIRD, 3)))
    unchanged_partition, *replaced_partitions = table.folders
    table.replace_dates(rows((THIRD, 30)), lambda day: day >= SECOND)
    assert read_table_rows(spark, output) == [(FIRST, 1), (THIRD, 30)]
    assert unchanged_partition in table.folders
    assert table.dates == [FIRST, THIRD]
    assert (table.superseded(keep_versions=1), table.superseded(keep_versions=2)) == (
        replaced_partitions,
        [],
    )


def test_empty_table_is_distinct_from_missing_table(spark, output, rows):
    table = Table(spark, output, partition_by="day")
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(rows(), run=7)
    reopened_table = Table(spark, output)
    assert (
        reopened_table.read().dtypes,
        collect_sorted_rows(reopened_table.read()),
        reopened_table.notes,
    ) == (rows().dtypes, [], {"run": 7})


def test_upserts_give_the_same_rows_before_and_after_compaction(spark, output, rows):
    table = KeyedTable(
        spark, output, "SELECT day, max(value) AS value FROM {rows} GROUP BY day", 2
    )
    folder_counts = []
    for value, expected_max in ((3, 3), (1, 3), (2, 3), (5, 5)):
        table.upsert(rows((FIRST, value), (FIRST, 0)))
        folder_counts.append(len(table.folders))
        assert (
            collect_sorted_rows(table.read())
            == read_table_rows(spark, output)
            == [(FIRST, expected_max)]
        )
    assert folder_counts == [1, 2, 1, 2]


def test_recent_upserts_are_compacted_without_rewriting_older_data(spark, output, rows):
    table = KeyedTable(
        spark, output, "SELECT day, sum(value) AS value FROM {rows} GROUP BY day", 1
    )
    folder_history = []
    for write_count in range(1, 9):
        table.upsert(rows((FIRST, 1)))
        folder_history.append(table.folders)
        assert collect_sorted_rows(table.read()) == [(FIRST, write_count)]
    assert list(map(len, folder_history)) == [1, 1, 2, 1, 2, 2, 3, 1]
    assert len({oldest_folder for oldest_folder, *_ in folder_history[3:7]}) == 1


def test_appended_folders_are_compacted(spark, output, rows, monkeypatch):
    monkeypatch.setattr(Table, "compact_after", 2)
    table = Table(spark, output)
    for value in range(7):
        assert collect_sorted_rows(table.append(rows((FIRST, value)))) == [
            (FIRST, value)
        ]
    assert (len(table.folders), read_table_rows(spark, output)) == (
        2,
        [(FIRST, value) for value in range(7)],
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

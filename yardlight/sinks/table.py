"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes readers to missing or partial data until the write finishes. Instead, each
write goes to its own staging folder and is committed by a small version file that lists the folders in the
table::

    <table>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <table>/versions/000000000007.json

Committed files are never modified or deleted, so readers of an older version are unaffected;
:meth:`Table.superseded` lists the folders a retention policy may delete. A table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from yardlight.errors import DataQualityError, MissingTableError, WriteConflictError
from yardlight.folder import Folder
from yardlight.sources.literals import create_empty_df, get_schema_ddl

# Number of folders that accumulate at the same compaction level before they are compacted into one.
COMPACTION_THRESHOLD = 24


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def apply_merge_rule(rows: DataFrame, rule: str) -> DataFrame:
    """Apply a merge rule, which is a SQL query over the ``{rows}`` placeholder."""
    return rows.sparkSession.sql(rule, rows=rows)


class Table:
    """A snapshot of a stored table as of when it was opened, plus this instance's own writes.

    ``partition_by`` is the date column used to partition new rows. Rows are shuffled by that column before
    writing; disable ``rebalance`` if the input is already partitioned by date.
    """

    compact_after = COMPACTION_THRESHOLD

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.rebalance = rebalance
        self._root = Folder(spark, path)
        latest_version_file = self._root.last_name("versions/*.json")
        self._state = {"version": 0, "schema": None, "folders": [], "notes": {}}
        if latest_version_file:
            self._state = self._version(latest_version_file)

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self._state["version"] > 0

    @property
    def folders(self) -> list[str]:
        """The folders under ``data`` in the current version. Any others are superseded or orphaned."""
        return self._state["folders"]

    @property
    def dates(self) -> list[date]:
        """The partition dates of a date-partitioned table, oldest first."""
        return sorted(set(map(_parse_partition_date, self.folders)))

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata that jobs committed with their writes, such as the last streaming batch."""
        return self._state["notes"]

    def location_of(self, folder: str) -> str:
        """Return the fully qualified path of one of the table's folders."""
        return self._root.address(f"data/{folder}")

    def superseded(self, keep_versions: int) -> list[str]:
        """Return the committed folders under ``data`` not referenced by the last ``keep_versions`` versions."""
        versions = [
            self._version(name)["folders"]
            for name in self._root.names("versions/*.json")
        ]
        return sorted(
            set().union(*versions).difference(*versions[-max(keep_versions, 1) :])
        )

    def read(self) -> DataFrame:
        """Read the table. Upsert tables are merged on read to return the current row for each key."""
        df = self.parts()
        rule = self.notes.get("merge_rule")
        return apply_merge_rule(df, rule) if rule and len(self.folders) > 1 else df

    def parts(self) -> DataFrame:
        """Read the rows as stored, without merging upserts."""
        if not self.exists:
            raise MissingTableError(f"no table has been published at {self.path}")
        return self._read(self.folders, self._state["schema"])

    def absent(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return (
            rows.join(self.read(), list(key_cols), "left_anti").select(*rows.columns)
            if self.exists
            else rows
        )

    @contextmanager
    def staged(
        self, rows: DataFrame, keep: Sequence[str] = (), **notes: Any
    ) -> Iterator[DataFrame]:
        """Write ``rows`` to staging, yield them for validation, and commit when the block exits.

        The new version consists of the staged rows and the folders in ``keep``. No staging data is left behind: it
        is either committed or, if the block raises, deleted.
        """
        schema = get_schema_ddl(rows)
        if keep and schema != self._state["schema"]:
            raise DataQualityError(
                f"{self.path} has the columns ({self._state['schema']}), not ({schema})"
            )
        staging_dir = f"write={uuid.uuid4().hex}"
        try:
            written = self._write(rows, staging_dir)
            yield self._read(written, schema)
        except BaseException:
            self._root.discard(f"data/{staging_dir}")
            raise
        version = self._state["version"] + 1
        state = {
            "version": version,
            "schema": schema,
            "folders": [*keep, *written],
            "notes": {**self.notes, **notes},
        }
        if not self._root.create_text(
            f"versions/{version:012d}.json", json.dumps(state)
        ):
            self._root.discard(f"data/{staging_dir}")
            raise WriteConflictError(f"{self.path} was changed by another run")
        self._state = state

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows``. Like the other write methods, this returns the rows as written."""
        return self._publish(rows, (), notes)

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append ``rows`` atomically."""
        self.compact()
        return self._publish(rows, self.folders, notes)

    def compact(self) -> None:
        """Compact accumulated folders into one. Each row is rewritten only a few times over the table's lifetime."""
        retained_folders, folders_to_compact = self._due_folders()
        if folders_to_compact and not self.partition_by:
            self._publish(
                self._read(folders_to_compact, self._state["schema"]),
                retained_folders,
                {},
            )

    def insert_absent(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Insert rows with new keys. Existing rows are never updated, so this is idempotent."""
        return self.append(self.absent(rows, key_cols))

    def replace_dates(
        self, rows: DataFrame, should_replace: Callable[[date], bool], **notes: Any
    ) -> DataFrame:
        """Drop the date partitions matching ``should_replace``, even those absent from ``rows``, and add ``rows``.

        Other partitions are neither read nor rewritten.
        """
        retained_folders = [
            folder
            for folder in self.folders
            if not should_replace(_parse_partition_date(folder))
        ]
        return self._publish(rows, retained_folders, notes)

    def _publish(
        self, rows: DataFrame, keep: Sequence[str], notes: Mapping[str, Any]
    ) -> DataFrame:
        with self.staged(rows, keep, **notes) as staged_df:
            return staged_df

    def _due_folders(self) -> tuple[list[str], list[str]]:
        """Return the folders to retain and the folders to compact in the next write."""
        retained = self.folders
        write_number = self._state["version"] + 1
        while retained and write_number % (self.compact_after + 1) == 0:
            retained = retained[: -self.compact_after]
            write_number = write_number // (self.compact_after + 1)
        return retained, self.folders[len(retained) :]

    def _version(self, file_name: str) -> dict[str, Any]:
        return json.loads(self._root.read_text(f"versions/{file_name}"))

    def _write(self, rows: DataFrame, staging_dir: str) -> list[str]:
        target_path = f"{self.path}/data/{staging_dir}"
        if not self.partition_by:
            rows.write.parquet(target_path)
            return [staging_dir]
        # Rebalancing coalesces a small date partition into one file and splits a large one across many tasks.
        output_df = (
            rows.hint("rebalance", self.partition_by) if self.rebalance else rows
        )
        output_df.write.partitionBy(self.partition_by).parquet(target_path)
        return [
            f"{staging_dir}/{name}"
            for name in self._root.names(f"data/{staging_dir}/{self.partition_by}=*")
        ]

    def _read(self, folders: Sequence[str], schema: str) -> DataFrame:
        empty_df = create_empty_df(self.spark, schema)
        if not folders:
            return empty_df
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*empty_df.columns)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    ``rule`` is a SQL query that reduces ``{rows}`` with the table's schema to one row per key. It must give the same
    result however the rows are batched, so that an upsert only needs to write its own rows. The rule is stored in
    the table metadata, so readers need only the path to merge those rows with earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: str,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path)
        self.rule = rule
        self.compact_after = compact_after

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert ``rows`` into the table, compacting accumulated folders when due."""
        retained_folders, folders_to_compact = self._due_folders()
        if folders_to_compact:
            rows = rows.unionByName(
                self._read(folders_to_compact, self._state["schema"])
            )
        self._publish(
            apply_merge_rule(rows, self.rule),
            retained_folders,
            {**notes, "merge_rule": self.rule},
        )

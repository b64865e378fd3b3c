"""Ingest carrier files into the raw load table, deduplicating files by name and loads by key and date."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.config.clock import EXTRACT_TIME, HISTORY_START
from yardlight.functions.times import explode_date_range, in_date_range
from yardlight.operators.joins import lookup_join
from yardlight.operators.ranking import first_per_key
from yardlight.session import cached, materialize, resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.feeds import LOAD_COLUMNS, TEXT_COLUMNS, parse_loads
from yardlight.sources.landing import ARRIVAL_ORDER, deduplicate_files, read_channel
from yardlight.sources.literals import create_literal_df
from yardlight.sources.warehouse import read_table

log = logging.getLogger(__name__)

LOAD_KEY = ["load_id", "trailer_id", "carrier_code", "load_date"]
CARRIER_DAY_KEY = ["carrier_code", "load_date"]


class RawLoadStore:
    """The job's view of the raw load table, with its quarantine table and processed-file log.

    ``source`` is read in place; only rows inserted by this job are stored under ``folder``.
    """

    def __init__(self, source: DataFrame, folder: str):
        spark = source.sparkSession
        self.source = source
        self.added = Table(spark, f"{folder}/carrier_raw")
        self.quarantine = Table(spark, f"{folder}/carrier_quarantine")
        self.seen_files = Table(spark, f"{folder}/carrier_files")

    def read(self) -> DataFrame:
        """Return all rows, with ``inserted`` flagging those loaded by this job."""
        loads = self.source.select(*LOAD_COLUMNS, lit(False).alias("inserted"))
        if self.added.exists:
            loads = loads.union(self.added.read().select(*LOAD_COLUMNS, lit(True)))
        return loads

    def unseen(self, files: DataFrame) -> DataFrame:
        """Return the earliest file for each file name that has not been processed yet."""
        return self.seen_files.absent(deduplicate_files(files), ["file_name"])

    def concerned_by(
        self, batch: DataFrame, files: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return a materialized batch's files and the rows they could duplicate, reading only its date range."""
        start_date, end_date = batch.agg(
            to_date(F.min("landed_at")), to_date(F.max("landed_at"))
        ).first()
        batch_files = files.filter(
            in_date_range(col("landed_at"), start_date, end_date)
        ).join(batch, "file_id", "left_semi")
        return batch_files, self.read().filter(
            col("load_date").between(lit(start_date), lit(end_date))
        )

    def load(
        self, files: DataFrame, batch: DataFrame, carriers: CarrierConfig
    ) -> DataFrame:
        """Load the ``files`` listed in ``batch`` (from :meth:`unseen`) and return the inserted rows.

        File names are marked as processed only after their lines are written. Retries are idempotent: if a run
        fails before that point, the next one rereads the same files and inserts only the missing rows.
        """
        self.seen_files.compact()
        with self.seen_files.staged(
            batch, keep=self.seen_files.folders
        ) as staged_batch:
            batch_files, existing_loads = self.concerned_by(staged_batch, files)
            with cached(
                _clear_accepted_text(parse_loads(batch_files, carriers))
            ) as lines:
                accepted = lines.filter(isnull("reject_reason"))
                deduplicated = first_per_key(
                    accepted, LOAD_KEY, [*ARRIVAL_ORDER, "line_no"]
                )
                new_loads = deduplicated.join(
                    existing_loads.select(*LOAD_KEY).distinct(), LOAD_KEY, "left_anti"
                )
                inserted = self.added.append(
                    new_loads.select(*LOAD_COLUMNS, "file_id").sortWithinPartitions(
                        "load_date"
                    )
                )
                self.quarantine.insert_absent(
                    get_rejected_lines(lines), ["file_id", "line_no"]
                )
        log.info("%s: inserted %d rows", self.added.path, inserted.count())
        return inserted


def _clear_accepted_text(lines: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines to save memory, since only quarantined lines need it."""
    is_rejected = isnotnull("reject_reason")
    return lines.withColumns(
        {name: when(is_rejected, col(name)) for name in TEXT_COLUMNS}
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their file position, reject reason and raw text."""
    rejected = lines.filter(isnotnull("reject_reason"))
    return rejected.select(
        "file_id",
        "line_no",
        "carrier_code",
        "load_date",
        "reject_reason",
        *TEXT_COLUMNS,
    )


def preview_load(
    raw_store: RawLoadStore, files: DataFrame, carriers: CarrierConfig
) -> DataFrame:
    """Dry-run :meth:`RawLoadStore.load` on the unprocessed files and count line outcomes per carrier and day."""
    batch_files, existing_loads = raw_store.concerned_by(
        materialize(raw_store.unseen(files)), files
    )
    lines = parse_loads(batch_files, carriers)
    key_counts = lines.groupBy(*LOAD_KEY).agg(
        count("*").alias("lines"), count("reject_reason").alias("rejected")
    )
    existing_keys = (
        existing_loads.select(*LOAD_KEY).distinct().withColumn("stored", lit(True))
    )
    accepted_count = col("lines") - col("rejected")
    return (
        key_counts.join(existing_keys, LOAD_KEY, "left")
        .groupBy(*CARRIER_DAY_KEY)
        .agg(
            F.sum("lines").alias("lines_read"),
            F.sum("rejected").alias("rejected_rows"),
            F.sum(greatest(accepted_count - 1, lit(0))).alias("repeated_rows"),
            count_if((accepted_count > 0) & isnotnull("stored")).alias(
                "already_loaded"
            ),
            count_if((accepted_count > 0) & isnull("stored")).alias("would_insert"),
        )
    )


def get_expected_carriers(spark: SparkSession, carriers: CarrierConfig) -> DataFrame:
    """Return the codes of the carriers that are expected to send files."""
    return create_literal_df(
        spark, [(code,) for code in carriers.feeds], "carrier_code string"
    )


def backfill_gaps(
    raw_store: RawLoadStore,
    files: DataFrame,
    carriers: CarrierConfig,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Backfill the days on which a carrier has no rows and report the outcome for each gap."""
    expected_days = get_expected_carriers(files.sparkSession, carriers).withColumn(
        "load_date", explode_date_range(start_date, end_date)
    )
    loaded_days = (
        raw_store.read()
        .filter(col("load_date").between(start_date, end_date))
        .select(*CARRIER_DAY_KEY)
        .distinct()
    )
    gaps = expected_days.join(loaded_days, CARRIER_DAY_KEY, "left_anti")

    key_columns = {"carrier_code": col("sender"), "load_date": to_date("landed_at")}
    gap_files = lookup_join(
        raw_store.unseen(files).withColumns(key_columns),
        gaps,
        CARRIER_DAY_KEY,
        "left_semi",
    )
    inserted = raw_store.load(files, gap_files.drop(*CARRIER_DAY_KEY), carriers)

    file_counts = (
        files.withColumns(key_columns)
        .groupBy(*CARRIER_DAY_KEY)
        .agg(count("*").alias("files_landed"))
    )
    inserted_counts = inserted.groupBy(*CARRIER_DAY_KEY).agg(
        count("*").alias("rows_loaded")
    )
    return (
        gaps.join(file_counts, CARRIER_DAY_KEY, "left")
        .join(inserted_counts, CARRIER_DAY_KEY, "left")
        .fillna(0)
        .withColumn(
            "outcome", when(col("rows_loaded") > 0, "backfilled").otherwise("no_data")
        )
    )


def open_raw_loads(
    spark: SparkSession, data_dir: str, output: str | None
) -> RawLoadStore:
    """Open the raw load store backed by the warehouse's ``carrier_dwell_raw``, with new rows under ``output``."""
    return RawLoadStore(
        read_table(spark, data_dir, "carrier_dwell_raw"),
        resolve_output_folder(spark, output),
    )


def carrier_feed_consolidate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load all new carrier files into the raw load table without duplicates, and return that table."""
    raw_store = open_raw_loads(spark, data_dir, output)
    files = read_channel(spark, data_dir, "feed", landing)
    raw_store.load(files, raw_store.unseen(files), load_carriers(config))
    return raw_store.read()


def carrier_consolidate_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Report what a consolidation into ``output`` would insert per carrier and day, without writing anything."""
    files = read_channel(spark, data_dir, "feed", landing)
    return preview_load(
        open_raw_loads(spark, data_dir, output), files, load_carriers(config)
    )


def carrier_gap_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    first_date: date = HISTORY_START,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Find each carrier's missing days and backfill them from the files still in the landing zone."""
    raw_store = open_raw_loads(spark, data_dir, output)
    files = read_channel(spark, data_dir, "feed", landing)
    return backfill_gaps(
        raw_store, files, load_carriers(config), first_date, as_of.date()
    )

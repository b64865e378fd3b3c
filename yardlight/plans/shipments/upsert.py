"""Upsert poll results into the shipments table."""

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, isnull, max_by, struct, when

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import first_match
from yardlight.functions.times import timestamp_ntz_literal
from yardlight.session import cached, resolve_output_folder
from yardlight.sinks.exports import register_catalog_view
from yardlight.sinks.table import KeyedTable, Table, apply_merge_rule
from yardlight.sources.landing import read_channel, filter_unprocessed_files
from yardlight.sources.polls import (
    parse_polls,
    build_poll_normalizers,
    explode_shipments,
)

log = logging.getLogger(__name__)

SHIPMENT_COLUMNS = (
    "shipment_id",
    "carrier",
    "origin",
    "destination",
    "status",
    "eta",
    "updated_at",
)
RECORD_ORDER = ("polled_at", "file_id", "position")

# Carrier and lane come from a shipment's first record; status and ETA come from its latest. Rows store the sort keys
# of both records, so the merge is idempotent and handles out-of-order polls.
MERGE_SHIPMENTS_SQL = """
    SELECT shipment_id, fixed.carrier, fixed.origin, fixed.destination, latest.status, latest.eta, latest.updated_at,
           fixed.first_record, latest.last_record
    FROM (SELECT shipment_id, min(struct(first_record, carrier, origin, destination)) AS fixed,
                 max(struct(last_record, status, eta, updated_at)) AS latest
          FROM {rows}
          GROUP BY shipment_id)
"""


def to_shipments(records: DataFrame) -> DataFrame:
    """Convert each record to a shipment row with the sort keys used by the merge."""
    sort_key = struct(*RECORD_ORDER)
    return records.withColumn("updated_at", col("polled_at")).select(
        *SHIPMENT_COLUMNS, sort_key.alias("first_record"), sort_key.alias("last_record")
    )


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """Return one run report row per poll."""
    return polls.select(
        "file_id",
        "carrier",
        when(isnull("error_kind"), "ok").otherwise("failed").alias("status"),
        "error_kind",
        array_size("shipments").cast("long").alias("record_count"),
    )


class ShipmentStore:
    """The shipments table and the run report that tracks processed polls.

    If ``catalog_name`` is set, a view of that name is registered for SQL clients after every upsert.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, catalog_name: str | None = None
    ):
        self.catalog_name = catalog_name
        self.table = KeyedTable(spark, f"{output_dir}/shipments", MERGE_SHIPMENTS_SQL)
        self.runs = Table(spark, f"{output_dir}/shipment_runs")

    def read(self) -> DataFrame:
        """Return the current state of every shipment."""
        return self.table.read().select(*SHIPMENT_COLUMNS)

    def pending(self, files: DataFrame) -> DataFrame:
        """Return the poll files not yet recorded in the run report."""
        return filter_unprocessed_files(files, self.runs)

    def apply(self, files: DataFrame, carriers: CarrierConfig) -> None:
        """Upsert pending polls in one write, then record them. Safe to retry after a failure between the two steps."""
        with cached(
            parse_polls(self.pending(files), build_poll_normalizers(carriers))
        ) as polls:
            self.table.upsert(to_shipments(explode_shipments(polls)))
            report = self.runs.append(poll_outcomes(polls))
        if self.catalog_name:
            register_catalog_view(self.table, self.catalog_name)
        applied_count, failed_count = report.agg(
            count("record_count"), count("error_kind")
        ).first()
        log.info(
            "%s: applied %d polls, %d failed",
            self.table.path,
            applied_count,
            failed_count,
        )


def preview_upsert(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Return the action an upsert would take for each shipment in ``records``: insert, update or unchanged."""
    batch = (
        to_shipments(records)
        .groupBy("shipment_id")
        .agg(
            count("*").alias("batch_records"),
            max_by(struct("status", "eta"), "last_record").alias("new"),
        )
    )
    old_values = existing.select("shipment_id", struct("status", "eta").alias("old"))
    action = first_match(
        [(isnull("old"), "insert"), (col("old") == col("new"), "unchanged")], "update"
    )
    return batch.join(old_values, "shipment_id", "left").select(
        "shipment_id",
        action.alias("action"),
        "batch_records",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in ("status", "eta")
            for side in ("old", "new")
        ),
    )


def extract_shipment_records(files: DataFrame, carriers: CarrierConfig) -> DataFrame:
    """Extract the shipment records from all valid polls."""
    return explode_shipments(parse_polls(files, build_poll_normalizers(carriers)))


def shipment_payload_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Flatten carrier-specific payloads into shipment records with a common schema."""
    return extract_shipment_records(
        read_channel(spark, data_dir, "api", landing), load_carriers(config)
    )


def shipment_poll_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append one row per new poll to ``poll_runs``, with its record count or failure reason."""
    runs = Table(spark, f"{resolve_output_folder(spark, output)}/poll_runs")
    pending_files = filter_unprocessed_files(
        read_channel(spark, data_dir, "api", landing), runs
    )
    runs.append(
        poll_outcomes(
            parse_polls(pending_files, build_poll_normalizers(load_carriers(config)))
        )
    )
    return runs.read()


def shipment_poll_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Hourly job: validate and normalize new polls, upsert them into ``shipments`` and return that table."""
    store = ShipmentStore(spark, resolve_output_folder(spark, output), catalog_name)
    store.apply(read_channel(spark, data_dir, "api", landing), load_carriers(config))
    return store.read()


def shipment_upsert_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Preview the upsert of pending polls into the shipments table in ``output`` without writing anything.

    Without ``output``, polls from the ``as_of`` date onward are treated as pending and earlier ones as applied.
    """
    files = read_channel(spark, data_dir, "api", landing)
    carriers = load_carriers(config)
    if output:
        store = ShipmentStore(spark, output)
        records = extract_shipment_records(store.pending(files), carriers)
        return preview_upsert(
            store.read() if store.table.exists else records.limit(0), records
        )
    records = extract_shipment_records(files, carriers)
    is_pending = col("polled_at") >= timestamp_ntz_literal(
        datetime.combine(as_of.date(), time.min)
    )
    return preview_upsert(
        apply_merge_rule(
            to_shipments(records.filter(~is_pending)), MERGE_SHIPMENTS_SQL
        ),
        records.filter(is_pending),
    )

"""Streaming jobs for carrier API poll responses: shipment upserts and heartbeat monitoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, least, lit

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.times import hour_boundaries, hour_start, timestamp_ntz_literal
from yardlight.plans.shipments.upsert import ShipmentStore
from yardlight.session import resolve_output_folder
from yardlight.sinks.table import KeyedTable, Table
from yardlight.sources.landing import stream_channel
from yardlight.streaming.runner import process_available_batches


def upsert_shipments(
    files: DataFrame,
    output_dir: str,
    carrier_config: CarrierConfig,
    catalog_name: str | None = None,
) -> DataFrame:
    """Upsert a stream of poll responses into the shipments table and return it. Failed polls go to the run report."""
    shipment_store = ShipmentStore(files.sparkSession, output_dir, catalog_name)
    process_available_batches(
        files,
        f"{output_dir}/progress/shipments",
        lambda batch_df, _: shipment_store.apply(batch_df, carrier_config),
    )
    return shipment_store.read()


def find_heartbeat_gaps(heartbeats: DataFrame, as_of: datetime) -> DataFrame:
    """Return runs of consecutive hours without a heartbeat, after each carrier's first and complete by ``as_of``.

    Each carrier's window partition has one row per hour, regardless of the number of poll responses.
    """
    current_hour = hour_start(timestamp_ntz_literal(as_of))
    gaps = heartbeats.select(
        "carrier",
        (col("hour") + lit(timedelta(hours=1))).alias("silent_from"),
        lead("hour")
        .over(Window.partitionBy("carrier").orderBy("hour"))
        .alias("heard_again"),
    )
    return gaps.select(
        "carrier",
        "silent_from",
        hour_boundaries(col("silent_from"), least("heard_again", current_hour)).alias(
            "silent_hours"
        ),
        isnull("heard_again").alias("ongoing"),
    ).filter(col("silent_hours") > 0)


def monitor_heartbeats(files: DataFrame, output_dir: str, as_of: datetime) -> DataFrame:
    """Update the heartbeat alarms from a stream of poll responses and return them.

    While catching up on input, gaps are evaluated only up to the latest heartbeat hour, so unprocessed polls do not
    cause false alarms. A final evaluation at ``as_of`` raises alarms even if no new input arrived.
    """
    spark = files.sparkSession
    heartbeats = KeyedTable(
        spark, f"{output_dir}/poll_hours", "SELECT DISTINCT * FROM {rows}"
    )
    alarms = Table(spark, f"{output_dir}/poll_alarms")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        heartbeats.upsert(batch_df)
        (latest_hour,) = heartbeats.read().agg(F.max("hour")).first()
        alarms.replace(
            find_heartbeat_gaps(heartbeats.read(), min(latest_hour or as_of, as_of))
        )

    poll_hours = files.select(
        col("sender").alias("carrier"), hour_start(col("landed_at")).alias("hour")
    )
    process_available_batches(
        poll_hours, f"{output_dir}/progress/poll_alarms", process_batch
    )
    return alarms.replace(find_heartbeat_gaps(heartbeats.read(), as_of))


def stream_shipment_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Upsert poll responses into ``shipments`` as they arrive."""
    files = stream_channel(spark, data_dir, "api", files_per_batch, landing)
    return upsert_shipments(
        files, resolve_output_folder(spark, output), load_carriers(config), catalog_name
    )


def stream_poll_heartbeat(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``poll_alarms``: consecutive hours with no poll response, successful or failed, from a carrier."""
    files = stream_channel(spark, data_dir, "api", files_per_batch, landing)
    return monitor_heartbeats(files, resolve_output_folder(spark, output), as_of)

"""Streaming ingestion of carrier files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.plans.carriers.consolidate import RawLoadStore
from yardlight.session import resolve_output_folder
from yardlight.sources.landing import stream_channel
from yardlight.sources.literals import create_empty_df
from yardlight.sources.schemas import SCHEMAS
from yardlight.streaming.runner import process_available_batches


def ingest_feeds(
    files: DataFrame, output_dir: str, carrier_config: CarrierConfig
) -> DataFrame:
    """Consolidate a stream of landed files batch by batch, and return the loaded rows with their ``file_id``.

    Replaying a batch is idempotent because its file names or its rows are already stored.
    """
    raw_store = RawLoadStore(
        create_empty_df(files.sparkSession, SCHEMAS["carrier_dwell_raw"]), output_dir
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        raw_store.load(batch_df, raw_store.unseen(batch_df), carrier_config)

    process_available_batches(
        files, f"{output_dir}/progress/carrier_raw", process_batch
    )
    return raw_store.added.read()


def stream_carrier_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    config: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Normalise and load carrier files into ``carrier_raw`` as they arrive, deduplicating by file name and by row."""
    files = stream_channel(spark, data_dir, "feed", files_per_batch, landing)
    return ingest_feeds(
        files, resolve_output_folder(spark, output), load_carriers(config)
    )

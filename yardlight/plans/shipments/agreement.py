"""Reconciliation of API polling against the file feeds it is meant to replace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, isnotnull

from yardlight.config.carriers import load_carriers
from yardlight.config.clock import POLLING_START
from yardlight.operators.comparison import overlap_counts, compare_row_presence
from yardlight.plans.shipments.upsert import extract_shipment_records
from yardlight.sources.landing import read_channel
from yardlight.sources.warehouse import read_table


def compare_channels(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Count each carrier's loads found in both channels or only one, and its destination conflicts.

    A conflict is a load for which both channels report destinations but none of them match.
    """
    polled = records.select("carrier", "shipment_id", "destination")
    feed_loads = loads.filter(col("load_id") != "").select(
        "carrier_code", "load_id", "raw_destination"
    )
    has_destination = isnotnull("destination")
    in_left = col("in_left")
    in_right = col("in_right")
    both_have_destination = bool_or(has_destination & in_left) & bool_or(
        has_destination & in_right
    )
    shipments = (
        compare_row_presence(polled, feed_loads.toDF(*polled.columns))
        .groupBy("carrier", "shipment_id")
        .agg(
            bool_or(in_left).alias("in_left"),
            bool_or(in_right).alias("in_right"),
            (
                both_have_destination & ~bool_or(has_destination & in_left & in_right)
            ).alias("conflict"),
        )
    )
    *counts, overlap = overlap_counts("both_loads", "polled_only", "feed_only")
    return shipments.groupBy("carrier").agg(
        *counts, count_if("conflict").alias("destination_conflicts"), overlap
    )


def shipment_feed_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date = POLLING_START,
    config: str | None = None
) -> DataFrame:
    """Compare each carrier's polled loads and destinations with its file feeds from ``first_date`` onward."""
    records = extract_shipment_records(
        read_channel(spark, data_dir, "api"), load_carriers(config)
    )
    loads = read_table(spark, data_dir, "carrier_dwell_raw").filter(
        col("load_date") >= first_date
    )
    return compare_channels(records, loads)

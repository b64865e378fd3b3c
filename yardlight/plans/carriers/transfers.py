"""Summarize stock transfers between the network's own facilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, datediff, desc, lit, when

from yardlight.functions.text import blank_to_null
from yardlight.functions.times import week_start
from yardlight.operators.joins import lookup_join
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.sources.warehouse import read_table

TRANSFER_ACCOUNT = "TRANSFER"

# Values that carriers send when the load ID is unknown.
PLACEHOLDER_IDS = ("", "UNKNOWN")


def summarize_transfer_lanes(reports: DataFrame, summaries: DataFrame) -> DataFrame:
    """Aggregate transfer loads, units and average transit days of delivered loads per lane and pickup week.

    A load is reported daily, sometimes by several carriers, so only its latest report is kept. The planned destination
    takes precedence over the reported one, which may be an intermediate stop. Blank locations are treated as null.
    """
    tiebreak_columns = (
        "origin_facility",
        "raw_destination",
        "pickup_date",
        "delivery_date",
    )
    cleaned_locations = {
        name: blank_to_null(col(name))
        for name in ("origin_facility", "raw_destination")
    }
    valid_reports = reports.filter(~col("load_id").isin(*PLACEHOLDER_IDS)).withColumns(
        cleaned_locations
    )
    loads = first_per_key(
        valid_reports,
        ["load_id"],
        [desc("load_date"), *asc_nulls_last(*tiebreak_columns)],
    )
    transfers = summaries.filter(col("account_type") == TRANSFER_ACCOUNT).select(
        col("shipment_id").alias("load_id"),
        blank_to_null(col("final_destination")).alias("final_destination"),
        "unit_count",
    )
    plans = first_per_key(
        transfers, ["load_id"], asc_nulls_last("final_destination", "unit_count")
    )

    transit_days = datediff("delivery_date", "pickup_date")
    return (
        lookup_join(loads, plans, ["load_id"], "inner")
        .groupBy(
            "origin_facility",
            coalesce("final_destination", "raw_destination").alias(
                "destination_facility"
            ),
            week_start(col("pickup_date")).alias("week_start"),
        )
        .agg(
            count("*").alias("loads"),
            coalesce(F.sum("unit_count"), lit(0)).alias("units"),
            count("delivery_date").alias("delivered_loads"),
            avg(when(transit_days >= 0, transit_days)).alias("avg_transit_days"),
        )
    )


def warehouse_transfer_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly loads, units and transit days per inter-facility transfer lane, counting each load once."""
    return summarize_transfer_lanes(
        read_table(spark, data_dir, "carrier_dwell_raw"),
        read_table(spark, data_dir, "load_summary"),
    )

"""Carrier ETA drift, computed from polls because the shipments table only keeps the latest ETA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, struct, to_date

from yardlight.config.carriers import load_carriers
from yardlight.functions.times import hours_between
from yardlight.plans.shipments.upsert import RECORD_ORDER, extract_shipment_records
from yardlight.sources.landing import read_channel


def compute_eta_drift(records: DataFrame) -> DataFrame:
    """Aggregate the hours between each shipment's first and latest ETA by carrier and originally promised date."""
    estimate = struct(*RECORD_ORDER, "eta")
    shipments = (
        records.filter(isnotnull("eta"))
        .groupBy("shipment_id", "carrier")
        .agg(
            F.min(estimate)["eta"].alias("first_eta"),
            F.max(estimate)["eta"].alias("latest_eta"),
        )
    )
    drift = hours_between(col("first_eta"), col("latest_eta"))
    return shipments.groupBy(
        "carrier", to_date("first_eta").alias("promised_date")
    ).agg(
        count("*").alias("shipments"),
        count_if(drift > 0).alias("postponed"),
        count_if(drift < 0).alias("brought_forward"),
        avg(drift).alias("avg_drift_hours"),
        F.max(drift).alias("max_drift_hours"),
    )


def shipment_eta_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """Report each carrier's ETA drift across polls as a measure of ETA reliability."""
    return compute_eta_drift(
        extract_shipment_records(
            read_channel(spark, data_dir, "api", landing), load_carriers(config)
        )
    )

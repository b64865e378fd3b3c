"""Hours in which a carrier returned only unusable responses. The heartbeat alert does not detect these outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, max_by, struct, when

from yardlight.config.carriers import load_carriers
from yardlight.functions.times import hour_start, hours_between
from yardlight.sources.landing import read_channel
from yardlight.sources.polls import parse_polls, build_poll_normalizers


def find_outage_hours(polls: DataFrame) -> DataFrame:
    """Return the hours in which all of a carrier's polls failed, with the last error and the recovery time.

    Polls are aggregated by hour first, so each carrier's window partition holds at most one row per hour.
    """
    polled_at = col("polled_at")
    hourly = polls.groupBy("carrier", hour_start(polled_at).alias("poll_hour")).agg(
        count("error_kind").alias("failed_polls"),
        max_by("error_kind", struct(polled_at, "file_id")).alias("last_error"),
        F.min(polled_at).alias("failing_since"),
        F.min(when(isnull("error_kind"), polled_at)).alias("first_success"),
    )
    lookahead_window = Window.partitionBy("carrier").orderBy(desc("poll_hour"))
    return (
        hourly.withColumn("recovered_at", F.min("first_success").over(lookahead_window))
        .filter(isnull("first_success"))
        .drop("first_success")
        .withColumn(
            "hours_to_recover", hours_between(col("failing_since"), col("recovered_at"))
        )
    )


def shipment_poll_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    landing: str | None = None
) -> DataFrame:
    """List the hours in which all of a carrier's polls failed. A null ``recovered_at`` means a retry is still needed.

    Unconfigured senders are excluded because no retry could succeed; their polls still appear in the run report.
    """
    normalizers = build_poll_normalizers(load_carriers(config))
    files = read_channel(spark, data_dir, "api", landing).filter(
        col("sender").isin(*normalizers)
    )
    return find_outage_hours(parse_polls(files, normalizers))

"""Data quality and freshness checks for carrier feeds."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from yardlight.config.carriers import CarrierConfig, load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.branching import map_lookup
from yardlight.functions.freight import IN_TRANSIT
from yardlight.operators.joins import lookup_join
from yardlight.plans.carriers.consolidate import (
    CARRIER_DAY_KEY,
    LOAD_KEY,
    get_expected_carriers,
)
from yardlight.sources.feeds import LOAD_COLUMNS
from yardlight.sources.warehouse import read_table

MAX_SILENT_DAYS = 2


def _blank_threshold(carriers: CarrierConfig) -> Column:
    thresholds = {code: feed.blank_threshold for code, feed in carriers.feeds.items()}
    return map_lookup("carrier_code", thresholds, carriers.default_blank_threshold)


def check_blank_destinations(
    enriched: DataFrame, carriers: CarrierConfig, day: date
) -> DataFrame:
    """Per carrier with enriched rows on ``day``, whether too many of them have no destination."""
    return (
        enriched.filter(col("load_date") == day)
        .groupBy("carrier_code")
        .agg(
            count("*").alias("total_rows"),
            count_if(isnull("destination_facility")).alias("blanks"),
        )
        .withColumn("threshold", _blank_threshold(carriers))
        .withColumn("alert", col("blanks") > col("threshold"))
    )


def blank_destination_history(
    loads: DataFrame, summaries: DataFrame, carriers: CarrierConfig
) -> DataFrame:
    """Count loads with no reported or planned destination per carrier and day. In-transit blanks are expected."""
    planned_ids = summaries.filter(isnotnull("final_destination")).select(
        col("shipment_id").alias("blank_load")
    )
    is_unreported = isnull("raw_destination") & isnull("next_facility")
    # Keep the load ID only for rows with no reported destination, so the rest are aggregated before the join.
    load_counts = loads.groupBy(
        "carrier_code",
        "load_date",
        is_unreported.alias("unreported"),
        when(is_unreported, col("load_id")).alias("blank_load"),
        col("current_stage").eqNullSafe(IN_TRANSIT).alias("between_legs"),
    ).count()
    blank_count = when(col("unreported") & isnull("planned"), col("count")).otherwise(0)
    structural_blank_count = when(col("between_legs"), blank_count).otherwise(0)
    return (
        lookup_join(
            load_counts,
            planned_ids.distinct().withColumn("planned", lit(True)),
            ["blank_load"],
        )
        .groupBy("carrier_code", "load_date")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(structural_blank_count).alias("structural_blanks"),
            F.sum(blank_count - structural_blank_count).alias("unexpected_blanks"),
            (F.sum(blank_count) / F.sum("count")).alias("blank_rate"),
            (F.sum(blank_count) > _blank_threshold(carriers)).alias("alert"),
        )
    )


def check_carrier_freshness(
    loads: DataFrame, carriers: CarrierConfig, as_of_date: date
) -> DataFrame:
    """Return the days since each configured carrier last sent loads, alerting if it is stale or never sent any."""
    last_load_dates = (
        loads.filter(
            col("carrier_code").isin(*carriers.feeds) & (col("load_date") <= as_of_date)
        )
        .groupBy("carrier_code")
        .agg(F.max("load_date").alias("last_load_date"))
    )
    return (
        get_expected_carriers(loads.sparkSession, carriers)
        .join(last_load_dates, "carrier_code", "left")
        .withColumn("days_silent", datediff(lit(as_of_date), "last_load_date"))
        .withColumn("alert", coalesce(col("days_silent") > MAX_SILENT_DAYS, lit(True)))
    )


def count_duplicate_reports(loads: DataFrame) -> DataFrame:
    """Count exact duplicate rows and loads with conflicting reports per carrier and day."""
    variant_counts = loads.groupBy(*LOAD_COLUMNS).count()
    key_counts = variant_counts.groupBy(*LOAD_KEY).agg(
        F.sum("count").alias("reports"), count("*").alias("variants")
    )
    return key_counts.groupBy(*CARRIER_DAY_KEY).agg(
        F.sum("reports").alias("total_rows"),
        count("*").alias("loads"),
        F.sum(col("reports") - col("variants")).alias("copied_rows"),
        count_if(col("variants") > 1).alias("conflicting_loads"),
    )


def carrier_blank_history(
    spark: SparkSession, data_dir: str, *, config: str | None = None
) -> DataFrame:
    """Track blank destinations per carrier and day against the thresholds, split into expected and unexpected."""
    loads = read_table(spark, data_dir, "carrier_dwell_raw")
    summaries = read_table(spark, data_dir, "load_summary")
    return blank_destination_history(loads, summaries, load_carriers(config))


def carrier_feed_silence(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    config: str | None = None
) -> DataFrame:
    """Alert on configured carriers that have sent nothing for more than two days."""
    return check_carrier_freshness(
        read_table(spark, data_dir, "carrier_dwell_raw"),
        load_carriers(config),
        as_of.date(),
    )


def carrier_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which carriers report a load more than once a day, and whether those reports conflict."""
    return count_duplicate_reports(read_table(spark, data_dir, "carrier_dwell_raw"))

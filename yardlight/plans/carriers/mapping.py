"""Find carrier-reported destination and relay codes that match no known facility, and suggest mappings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, min_by, struct

from yardlight.functions.branching import first_match
from yardlight.functions.text import blank_to_null
from yardlight.operators.joins import broadcast_if_small, lookup_join
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

# Minimum number of loads needed to classify a code reliably.
MIN_VOTES = 3


def get_known_codes(nodes: DataFrame, hourly_appointments: DataFrame) -> DataFrame:
    """Return the distinct codes ever listed in either facility master table."""
    codes = nodes.select("node_code").union(hourly_appointments.select("facility_code"))
    return broadcast_if_small(materialize(codes.distinct()))


def find_unmapped_reports(loads: DataFrame, known_codes: DataFrame) -> DataFrame:
    """Return the load reports whose ``reported_code`` is not among the codes from :func:`get_known_codes`."""
    reports = loads.withColumn(
        "reported_code", coalesce("raw_destination", "next_facility")
    )
    return lookup_join(
        reports.dropna(subset="reported_code"),
        known_codes.toDF("reported_code"),
        ["reported_code"],
        "left_anti",
    )


def count_codes(unmapped_reports: DataFrame) -> DataFrame:
    """Return the report count, load count and first and last seen dates per carrier and code."""
    return unmapped_reports.groupBy("carrier_code", "reported_code").agg(
        count("*").alias("report_rows"),
        count_distinct(blank_to_null(col("load_id"))).alias("loads"),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
    )


def suggest_facilities(
    unmapped_reports: DataFrame, summaries: DataFrame, known_codes: DataFrame
) -> DataFrame:
    """Suggest the most frequently planned known facility per carrier and code, with a ``confidence`` score.

    Each load gets one vote, unless its planned destination is missing, unknown or ambiguous. Ties go to the smallest
    code. The ``advice`` is 'map' only for a majority among at least ``MIN_VOTES`` loads. A code with enough loads but
    no majority is a 'relay', and mapping it would assign loads to the wrong facility.
    """
    plans = (
        summaries.filter(col("final_destination") != "")
        .groupBy(col("shipment_id").alias("load_id"))
        .agg(
            F.min("final_destination").alias("facility"),
            F.max("final_destination").alias("other"),
        )
        .filter(col("facility") == col("other"))
    )
    group_keys = ["carrier_code", "reported_code"]
    loads = (
        unmapped_reports.filter(col("load_id") != "")
        .select(*group_keys, "load_id")
        .distinct()
    )
    plans = lookup_join(plans, known_codes.toDF("facility"), ["facility"], "left_semi")
    votes = (
        lookup_join(loads, plans, ["load_id"], "inner")
        .groupBy(*group_keys, "facility")
        .count()
    )
    confidence = F.max("count") / F.sum("count")
    advice = first_match(
        [(F.sum("count") < MIN_VOTES, "too_few_loads"), (confidence > 0.5, "map")],
        "relay",
    )
    return votes.groupBy(*group_keys).agg(
        min_by("facility", struct(-col("count"), "facility")).alias(
            "suggested_facility"
        ),
        F.max("count").alias("agreeing_loads"),
        F.sum("count").alias("planned_loads"),
        confidence.alias("confidence"),
        advice.alias("advice"),
    )


def _read_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_known_codes(
        *(
            read_table(spark, data_dir, name)
            for name in ("facility_nodes", "appointments_hourly")
        )
    )


def carrier_unmapped_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reported codes missing from the facility master tables, to assess whether they are worth mapping."""
    return count_codes(
        find_unmapped_reports(
            read_table(spark, data_dir, "carrier_dwell_raw"),
            _read_known_codes(spark, data_dir),
        )
    )


def carrier_destination_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each unknown code can be mapped to one known facility or is a relay serving several."""
    known_codes = _read_known_codes(spark, data_dir)
    unmapped_reports = find_unmapped_reports(
        read_table(spark, data_dir, "carrier_dwell_raw"), known_codes
    )
    return suggest_facilities(
        unmapped_reports, read_table(spark, data_dir, "load_summary"), known_codes
    )

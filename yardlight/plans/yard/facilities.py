"""The facility dimension, reconciled from two conflicting master tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    explode,
    get,
    lit,
)

from yardlight.functions.branching import first_match
from yardlight.functions.freight import HOME_COUNTRIES, HOME_REGION, yard_codes
from yardlight.operators.graphs import find_component_roots
from yardlight.operators.joins import broadcast_if_small, lookup_join
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

UNASSIGNED_REGION = "unassigned"


def _in_network() -> Column:
    return (col("region_id") == HOME_REGION) & col("scope").isin(*HOME_COUNTRIES)


def _distinct_facility_attributes(hourly: DataFrame) -> DataFrame:
    return hourly.select(
        "facility_code", "facility_type", "facility_region", "country"
    ).distinct()


def reconcile_facilities(nodes: DataFrame, hourly: DataFrame) -> DataFrame:
    """Merge in-network facilities from both master tables, giving precedence to the node master.

    A node row with a null ``snapshot_date`` is treated as the latest. A facility with conflicting attributes in
    the capacity table keeps one row per variant.
    """
    latest_first = [
        desc_nulls_first("snapshot_date"),
        *asc_nulls_last("node_group", "scope"),
    ]
    current_nodes = first_per_key(
        nodes.filter(_in_network()), ["node_code"], latest_first
    )
    attributes = _distinct_facility_attributes(hourly).filter(
        col("country").isin(*HOME_COUNTRIES)
    )
    return current_nodes.join(
        attributes, col("node_code") == col("facility_code"), "full"
    ).select(
        coalesce("node_code", "facility_code").alias("facility_code"),
        coalesce("node_group", "facility_type").alias("facility_type"),
        coalesce("facility_region", lit(UNASSIGNED_REGION)).alias("region"),
        coalesce("scope", "country").alias("country"),
    )


def audit_masters(nodes: DataFrame, hourly: DataFrame, updates: DataFrame) -> DataFrame:
    """Report each facility code's master table coverage and the number of yard updates that reference it."""
    code_sources = [
        nodes.select(
            col("node_code").alias("facility_code"), _in_network().alias("node")
        ),
        _distinct_facility_attributes(hourly).select(
            "facility_code", col("country").isin(*HOME_COUNTRIES).alias("variant")
        ),
        updates.groupBy("yard_building_codes")
        .count()
        .select(
            explode(yard_codes(col("yard_building_codes"))).alias("facility_code"),
            "count",
        ),
    ]
    codes = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            code_sources,
        )
        .filter(col("facility_code") != "")
        .groupBy("facility_code")
        .agg(
            (count_if("node") > 0).alias("in_nodes"),
            count_if("variant").alias("hourly_variants"),
            coalesce(F.sum("count"), lit(0)).alias("position_rows"),
        )
    )
    in_nodes = col("in_nodes")
    variant_count = col("hourly_variants")
    finding_rules = [
        (variant_count > 1, "ambiguous"),
        (in_nodes & (variant_count == 1), "ok"),
        (in_nodes, "nodes_only"),
        (variant_count == 1, "hourly_only"),
    ]
    return codes.withColumn("finding", first_match(finding_rules, "unknown"))


def find_campuses(updates: DataFrame) -> DataFrame:
    """Group facilities that share yards, directly or transitively, and count distinct visits per campus."""
    codes = array_remove(yard_codes(col("yard_building_codes")), "")
    yards = materialize(
        updates.select("yard_building_codes").distinct().withColumn("codes", codes)
    )
    roots = find_component_roots(yards.select(get("codes", 0), get("codes", 1))).toDF(
        "first_code", "root"
    )
    # Both codes of a yard belong to the same campus, so the first is sufficient as the join key.
    yard_roots = lookup_join(
        yards.withColumn("first_code", get("codes", 0)), roots, ["first_code"]
    )
    campuses = materialize(
        yard_roots.select(
            *yards.columns, coalesce("root", "first_code").alias("campus_code")
        )
    )

    members = campuses.select(
        explode("codes").alias("facility_code"), "campus_code"
    ).distinct()
    sizes = members.groupBy("campus_code").agg(count("*").alias("campus_size"))
    visit_counts = (
        lookup_join(
            updates, broadcast_if_small(campuses), ["yard_building_codes"], "inner"
        )
        .groupBy("campus_code")
        .agg(count_distinct("equipment_visit_id").alias("campus_visits"))
    )
    return lookup_join(
        members, sizes.join(visit_counts, "campus_code"), ["campus_code"]
    ).select("facility_code", "campus_code", "campus_size", "campus_visits")


def facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-network facilities with type, region and country, reconciled from both master tables."""
    return reconcile_facilities(
        read_table(spark, data_dir, "facility_nodes"),
        read_table(spark, data_dir, "appointments_hourly"),
    )


def facility_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that are missing or ambiguous in the master tables, causing dropped or duplicate snapshot rows."""
    tables = ("facility_nodes", "appointments_hourly", "yard_snapshot_raw")
    return audit_masters(*(read_table(spark, data_dir, name) for name in tables))


def shared_yard_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each facility to a campus to avoid double-counting trailers in shared yards."""
    return find_campuses(read_table(spark, data_dir, "yard_snapshot_raw"))

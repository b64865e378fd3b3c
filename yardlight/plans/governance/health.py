"""Existence, row count and freshness checks for registered tables."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from yardlight.config.clock import EXTRACT_TIME
from yardlight.config.tables import MonitoredTable, load_registry
from yardlight.errors import QUERY_ERRORS, has_error_condition
from yardlight.functions.branching import first_match
from yardlight.sources.literals import create_literal_df, create_empty_df
from yardlight.sources.warehouse import read_table, table_exists

HEALTH_SCHEMA = "table_name string, row_count bigint, latest_date date, status string"


def check_table_health(df: DataFrame, table: MonitoredTable, today: date) -> DataFrame:
    """Return a one-row health summary for an existing table. Only its freshness column is read."""
    latest_date = (
        to_date(F.max(table.freshness)) if table.freshness else lit(None).cast("date")
    )
    is_fresh = col("latest_date") >= today - timedelta(days=table.max_age_days)
    status_rules = [(col("row_count") == 0, "empty")]
    if table.freshness:
        status_rules.append((~is_fresh.eqNullSafe(True), "stale"))
    stats = df.agg(count("*").alias("row_count"), latest_date.alias("latest_date"))
    return stats.select(
        lit(table.name).alias("table_name"),
        "*",
        first_match(status_rules, "ok").alias("status"),
    )


def check_tables(
    spark: SparkSession, data_dir: str, registry: Iterable[MonitoredTable], today: date
) -> DataFrame:
    """Return one health row per registered table. Existing tables are checked in parallel in a single query."""

    def check_table(table: MonitoredTable) -> DataFrame:
        if not table_exists(spark, data_dir, table.name):
            return create_literal_df(
                spark, [(table.name, None, None, "missing")], HEALTH_SCHEMA
            )
        try:
            return check_table_health(
                read_table(spark, data_dir, table.name), table, today
            )
        except QUERY_ERRORS as error:
            if not has_error_condition(error, "UNABLE_TO_INFER_SCHEMA"):
                raise
            # Schema inference only fails if the folder has no data files, so report the table as empty.
            return create_literal_df(
                spark, [(table.name, 0, None, "empty")], HEALTH_SCHEMA
            )

    return reduce(
        DataFrame.union,
        map(check_table, registry),
        create_empty_df(spark, HEALTH_SCHEMA),
    )


def table_health_check(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    config: str | None = None
) -> DataFrame:
    """Check that every registered table still exists, is not empty and holds recent data."""
    return check_tables(spark, data_dir, load_registry(config), as_of.date())

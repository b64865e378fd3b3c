"""Dock capacity utilization: booked appointments versus released slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, to_date, try_divide

from yardlight.plans.yard.appointments import (
    get_current_appointments,
    filter_booked_appointments,
)
from yardlight.sources.warehouse import read_table


def compute_capacity_utilization(
    appointment_versions: DataFrame, hourly_slots: DataFrame
) -> DataFrame:
    """Compare non-cancelled appointments with released dock slots per facility and day."""
    join_keys = ["facility_code", "slot_date"]
    booked = (
        filter_booked_appointments(get_current_appointments(appointment_versions))
        .withColumn("slot_date", to_date("scheduled_datetime"))
        .groupBy(*join_keys)
        .agg(count_distinct("appointment_id").alias("booked"))
    )
    capacity = (
        hourly_slots.filter(isnotnull("facility_code") & isnotnull("slot_hour"))
        .withColumn("slot_date", to_date("slot_hour"))
        .groupBy(*join_keys)
        .agg(F.sum("dock_slots").alias("slots"))
    )
    return (
        booked.join(capacity, join_keys, "full")
        .fillna(0)
        .withColumns(
            {
                "utilization": try_divide("booked", "slots"),
                "overbooked": col("booked") > col("slots"),
            }
        )
    )


def dock_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dock capacity utilization per facility and day for the scheduling dashboard."""
    return compute_capacity_utilization(
        read_table(spark, data_dir, "inbound_appointments"),
        read_table(spark, data_dir, "appointments_hourly"),
    )

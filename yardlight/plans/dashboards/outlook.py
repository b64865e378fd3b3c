"""Per-facility outlook of on-site trailers and inbound shipments, queried in SQL from the upserted tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardlight.config.carriers import load_carriers
from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.times import timestamp_ntz_literal
from yardlight.plans.shipments.upsert import ShipmentStore
from yardlight.session import resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.landing import read_channel
from yardlight.sources.warehouse import read_table
from yardlight.streaming.yard import (
    to_positions,
    to_visits,
    open_positions_table,
    open_visits_table,
)

CURRENT_TABLES = ("shipments", "visits", "positions")

OUTLOOK_SQL = """
    WITH open_visits AS (
        SELECT equipment_visit_id AS visit
        FROM visits
        WHERE equipment_visit_id IS NOT NULL
        GROUP BY equipment_visit_id
        HAVING count(checkin_time) > 0 AND count(checkout_time) = 0
    ), inbound AS (
        SELECT substring_index(yard_building_codes, '/', 1) AS facility_code, true AS on_site, NULL AS eta
        FROM positions LEFT SEMI JOIN open_visits ON equipment_visit_id <=> visit
        UNION ALL
        SELECT destination, false, eta FROM shipments WHERE lower(status) IS DISTINCT FROM 'delivered'
    )
    SELECT facility_code,
           count_if(on_site) AS trailers_on_site,
           count_if(NOT on_site) AS expected_shipments,
           count_if(eta < CAST(:now AS timestamp_ntz)) AS overdue,
           count_if(eta >= CAST(:now AS timestamp_ntz)
                    AND eta < CAST(:now AS timestamp_ntz) + INTERVAL 24 HOURS) AS due_24_hours,
           count_if(NOT on_site AND eta IS NULL) AS without_eta
    FROM inbound
    WHERE facility_code <> ''
    GROUP BY facility_code
"""


def initialize_current_tables(
    spark: SparkSession, data_dir: str, folder: str, as_of: datetime
) -> None:
    """Load the three tables into a new folder in two batches: rows received before the ``as_of`` date, then the rest."""
    midnight = timestamp_ntz_literal(datetime.combine(as_of.date(), time.min))
    carriers = load_carriers()

    def split_at_midnight(
        df: DataFrame, arrival_col: str
    ) -> tuple[DataFrame, DataFrame]:
        return df.filter(col(arrival_col) < midnight), df.filter(
            col(arrival_col) >= midnight
        )

    for files in split_at_midnight(read_channel(spark, data_dir, "api"), "landed_at"):
        ShipmentStore(spark, folder).apply(files, carriers)
    for events in split_at_midnight(
        read_table(spark, data_dir, "yard_gate_events"), "received_at"
    ):
        open_visits_table(spark, folder).upsert(to_visits(events))
    for updates in split_at_midnight(
        read_table(spark, data_dir, "yard_snapshot_raw"), "updated_timestamp"
    ):
        open_positions_table(spark, folder).upsert(to_positions(updates))


def facility_inbound_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    published: str | None = None,
) -> DataFrame:
    """Count each facility's on-site trailers and its shipments that are overdue, due in 24 hours or missing an ETA.

    ``published`` is the folder containing ``shipments``, ``visits`` and ``positions``, and is never written to. If
    omitted, the tables are first built from the sources. They stay registered as temporary views under those names.
    """
    folder = resolve_output_folder(spark, published)
    if not published:
        initialize_current_tables(spark, data_dir, folder, as_of)
    for name in CURRENT_TABLES:
        Table(spark, f"{folder}/{name}").read().createOrReplaceTempView(name)
    return spark.sql(OUTLOOK_SQL, {"now": as_of.isoformat(" ")})

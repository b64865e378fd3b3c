"""Streaming jobs that maintain visits and trailer positions from gate events and yard updates.

Both queries are stateless. Each batch is reduced to one row per key and upserted into the stored table,
so a visit that is inactive for months costs nothing until its next event, and still ends up as one row.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from yardlight.plans.yard.positions import STATE_COLUMNS, get_trailer_updates
from yardlight.plans.yard.visits import (
    WINDOW_DAYS,
    filter_home_region_events,
    to_partial_lifecycles,
)
from yardlight.session import resolve_output_folder
from yardlight.sinks.exports import register_catalog_view
from yardlight.sinks.table import KeyedTable, Table
from yardlight.sources.warehouse import stream_table
from yardlight.streaming.runner import process_available_batches, is_batch_pending

MERGE_VISITS = """
    SELECT equipment_visit_id, equipment_number, min(checkin_time) AS checkin_time, max(checkout_time) AS checkout_time,
           sum(location_changes) AS location_changes
    FROM {rows}
    GROUP BY equipment_visit_id, equipment_number
"""

# The hash does not affect the grouping, but speeds up the sort for ids with a common prefix.
MERGE_POSITIONS = f"""
    SELECT * EXCEPT (place)
    FROM (SELECT *, row_number() OVER (
              PARTITION BY xxhash64(equipment_id, owner), equipment_id, owner
              ORDER BY updated_timestamp DESC, {", ".join(f"{name} NULLS LAST" for name in STATE_COLUMNS)}) AS place
          FROM {{rows}})
    WHERE place = 1
"""


def is_on_time() -> Column:
    """Return whether a gate event arrived within the allowed lateness. Unlike a watermark, this is independent of batching."""
    return col("received_at") <= col("event_time") + lit(timedelta(days=WINDOW_DAYS))


def open_visits_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of visit lifecycles, keyed by visit id and trailer number."""
    return KeyedTable(spark, f"{output_dir}/visits", MERGE_VISITS)


def open_positions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table that holds the latest update for each trailer."""
    return KeyedTable(spark, f"{output_dir}/positions", MERGE_POSITIONS)


def to_visits(events: DataFrame) -> DataFrame:
    """Convert on-time, home-region gate events to the schema of :func:`open_visits_table`."""
    return to_partial_lifecycles(filter_home_region_events(events).filter(is_on_time()))


def to_positions(updates: DataFrame) -> DataFrame:
    """Convert trailer updates with a non-null ``equipment_id`` to the schema of :func:`open_positions_table`."""
    trailer_updates = get_trailer_updates(updates.filter(isnotnull("equipment_id")))
    return trailer_updates.select(
        "owner",
        col("trailer_id").alias("equipment_id"),
        "updated_timestamp",
        *STATE_COLUMNS,
    )


def track_visits(
    events: DataFrame, output_dir: str, catalog_name: str | None = None
) -> DataFrame:
    """Upsert a stream of gate events into the visits table and return it."""
    visits = open_visits_table(events.sparkSession, output_dir)
    late_events = Table(events.sparkSession, f"{output_dir}/late_gate_events")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(late_events, batch_id):
            late_events.append(batch_df.filter(~is_on_time()), batch=batch_id)
        if is_batch_pending(visits, batch_id):
            visits.upsert(to_visits(batch_df), batch=batch_id)
        if catalog_name:
            register_catalog_view(visits, catalog_name)

    process_available_batches(
        filter_home_region_events(events),
        f"{output_dir}/progress/visits",
        process_batch,
    )
    return visits.read()


def track_positions(
    updates: DataFrame, output_dir: str, catalog_name: str | None = None
) -> DataFrame:
    """Upsert a stream of possibly out-of-order yard updates into the positions table and return it."""
    positions = open_positions_table(updates.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        positions.upsert(batch_df)
        if catalog_name:
            register_catalog_view(positions, catalog_name)

    process_available_batches(
        to_positions(updates), f"{output_dir}/progress/positions", process_batch
    )
    return positions.read()


def stream_visit_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Maintain ``visits`` from gate events, routing events more than eight days late to ``late_gate_events``."""
    events = stream_table(spark, data_dir, "yard_gate_events", files_per_batch)
    return track_visits(events, resolve_output_folder(spark, output), catalog_name)


def stream_yard_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Maintain ``positions``: the latest known position of each trailer, handling out-of-order updates."""
    updates = stream_table(spark, data_dir, "yard_snapshot_raw", files_per_batch)
    return track_positions(updates, resolve_output_folder(spark, output), catalog_name)

"""Build and publish the hourly snapshot of trailers in every yard."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, struct, when

from yardlight.config.clock import EXTRACT_TIME
from yardlight.errors import DataQualityError
from yardlight.functions.freight import dwell_hours, inbound_flag, yard_codes
from yardlight.functions.times import timestamp_ntz_literal
from yardlight.operators.comparison import find_duplicate_keys
from yardlight.operators.joins import (
    COPIES,
    skewed_left_join,
    lookup_join,
    spell_out,
    spell_out_in_order,
)
from yardlight.operators.ranking import asc_nulls_last, first_per_key
from yardlight.plans.yard.appointments import get_fallback_appointments
from yardlight.plans.yard.inputs import SnapshotInputs, YardSources
from yardlight.plans.yard.positions import positions_by_mark, positions_by_owner_and_id
from yardlight.plans.yard.visits import build_recent_lifecycles, build_full_lifecycles
from yardlight.session import resolve_output_folder
from yardlight.sinks.exports import register_catalog_table
from yardlight.sinks.table import Table

log = logging.getLogger(__name__)

SNAPSHOT_KEY = ("facility_code", "owner", "equipment_number")
SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "facility_code",
    "facility_type",
    "region",
    "equipment_visit_id",
    "equipment_number",
    "owner",
    "is_empty",
    "carrier_code",
    "appointment_status",
    "unit_count",
    "checkin_time",
    "checkout_time",
    "location_changes",
    "yard_dwell_hours",
    "inbound_check",
)
# The trailing columns allow a large facility's rows to be split across multiple files.
STORED_ORDER = (
    "snapshot_date",
    "facility_code",
    "equipment_number",
    "equipment_visit_id",
)
BOOKING_COLUMNS = ("status", "unit_count", "carrier_code")


def _is_inbound(status: Column) -> Column:
    return inbound_flag(status, col("visit_reason"), col("is_empty"))


def with_appointments(
    positions: DataFrame, current_appointments: DataFrame
) -> DataFrame:
    """Enrich positions with their current appointment's carrier, status and unit count, plus the inbound flag.

    All tied versions of the referenced appointment are kept, with identical ones collapsed into a ``copies`` count.
    The trailer's fallback applies only when ``appointment_id`` is null, and never makes a trailer inbound. Each
    position is looked up by either appointment ID or trailer ID, so a single join handles both cases.
    """
    has_appointment_id = isnotnull("appointment_id")
    detail_cols = (*BOOKING_COLUMNS, col("appointment_id").alias("matched_id"))
    primary_df = current_appointments.filter(has_appointment_id).select(
        "appointment_id", *detail_cols
    )
    fallback_df = get_fallback_appointments(current_appointments).select(
        col("trailer_id").alias("unnamed_for"), *detail_cols
    )
    bookings = primary_df.unionByName(fallback_df, allowMissingColumns=True).withColumn(
        "match_type", when(has_appointment_id, "primary").otherwise("fallback")
    )
    keyed_positions = positions.withColumn(
        "unnamed_for", when(~has_appointment_id, col("trailer_id"))
    )
    joined_df = skewed_left_join(
        keyed_positions, bookings, ["appointment_id", "unnamed_for"], nulls_match=True
    )
    return joined_df.withColumn(
        "inbound_check", _is_inbound(when(has_appointment_id, col("status")))
    ).fillna("none", "match_type")


def with_one_appointment(
    positions: DataFrame, current_appointments: DataFrame
) -> DataFrame:
    """Enrich positions like :func:`with_appointments`, but with a single version per appointment.

    The fallback applies to every unmatched position and counts toward the inbound flag.
    """
    booking_struct = struct(*BOOKING_COLUMNS)
    primary_df = first_per_key(
        current_appointments, ["appointment_id"], asc_nulls_last(*BOOKING_COLUMNS)
    )
    fallback_df = get_fallback_appointments(current_appointments)
    joined_df = lookup_join(
        positions,
        primary_df.select("appointment_id", booking_struct.alias("named")),
        ["appointment_id"],
    )
    joined_df = lookup_join(
        joined_df,
        fallback_df.select("trailer_id", booking_struct.alias("assumed")),
        ["trailer_id"],
    )
    resolved_df = joined_df.withColumn("booking", coalesce("named", "assumed")).select(
        *positions.columns, "booking.*"
    )
    return resolved_df.withColumn("inbound_check", _is_inbound(col("status")))


def assemble_snapshot(
    positions: DataFrame,
    lifecycles: DataFrame,
    facilities: DataFrame,
    snapshot_time: Column,
    visit_key: Sequence[str] = ("equipment_visit_id",),
) -> DataFrame:
    """Add gate times and dwell time to positions, and join each to the one or two facilities of its yard.

    Dwell for open visits is measured up to ``snapshot_time``. Positions with no matching facility are dropped.
    Exploding the yard's building codes turns an OR join condition into an equi-join.
    """
    dwell_df = lookup_join(
        positions, lifecycles.drop("equipment_number"), visit_key
    ).withColumn(
        "yard_dwell_hours",
        dwell_hours(col("checkin_time"), coalesce("checkout_time", snapshot_time)),
    )
    exploded_df = dwell_df.withColumn(
        "facility_code", explode(yard_codes(col("yard_building_codes")))
    )
    joined_df = lookup_join(exploded_df, facilities, ["facility_code"], "inner")
    return joined_df.withColumnsRenamed(
        {"trailer_id": "equipment_number", "status": "appointment_status"}
    )


def build_live_details(inputs: SnapshotInputs, as_of: datetime) -> DataFrame:
    """Build :func:`live_snapshot` rows with intermediate columns, collapsing duplicates into a ``copies`` count."""
    enriched_positions = with_appointments(
        positions_by_mark(inputs.updates), inputs.appointments
    )
    return assemble_snapshot(
        enriched_positions,
        build_recent_lifecycles(inputs.events, as_of),
        inputs.facilities,
        timestamp_ntz_literal(as_of),
    )


def live_snapshot(sources: YardSources, as_of: datetime) -> DataFrame:
    """Build the snapshot using the legacy rules that downstream metrics depend on.

    Tied appointments, visits with multiple trailer numbers and ambiguous facilities each cause join fan-out, and
    an open visit's dwell mixes a yard-local start with a UTC end. :func:`corrected_snapshot` fixes these issues.
    """
    return spell_out(build_live_details(sources.live, as_of)).select(*SNAPSHOT_COLUMNS)


def corrected_snapshot(sources: YardSources, as_of: datetime) -> DataFrame:
    """Build the snapshot with one row per trailer and facility, correct dwell and a fallback for all unmatched rows."""
    inputs = sources.live
    return assemble_snapshot(
        with_one_appointment(
            positions_by_owner_and_id(inputs.updates), inputs.appointments
        ),
        build_full_lifecycles(inputs.visit_events),
        first_per_key(
            inputs.facilities,
            ["facility_code"],
            asc_nulls_last("facility_type", "region"),
        ),
        timestamp_ntz_literal(as_of),
    ).select(*SNAPSHOT_COLUMNS)


def publish_snapshot(
    snapshot: DataFrame,
    path: str,
    catalog_name: str | None = None,
    *,
    unique: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Stage, validate and publish a snapshot to ``path``, then return the contents of the live table.

    Rows may carry a ``copies`` count. An empty snapshot fails validation. Duplicate keys are written to
    ``<path>_repeated_keys`` and also fail validation if ``unique`` is set. On failure the previous snapshot stays
    live and the error is logged, or raised if ``strict`` is set. If ``catalog_name`` is given, the table is
    registered under that name for SQL clients.
    """
    live_table = Table(snapshot.sparkSession, path)
    sorted_df = spell_out_in_order(snapshot, STORED_ORDER)
    try:
        with live_table.staged(sorted_df) as staged_df:
            row_count = staged_df.count()
            if row_count == 0:
                raise DataQualityError(f"{path}: the snapshot is empty")
            duplicate_keys = find_duplicate_keys(
                staged_df.select(*SNAPSHOT_COLUMNS), SNAPSHOT_KEY
            )
            if (
                duplicate_count := Table(live_table.spark, f"{path}_repeated_keys")
                .replace(duplicate_keys)
                .count()
            ):
                log.warning(
                    "%s: %d trailers appear more than once at a facility",
                    path,
                    duplicate_count,
                )
                if unique:
                    raise DataQualityError(
                        f"{path}: {duplicate_count} keys are not unique"
                    )
        log.info("%s: published %d rows", path, row_count)
        if catalog_name:
            register_catalog_table(live_table, catalog_name)
    except DataQualityError as exc:
        if strict:
            raise
        log.error("not published: %s", exc)
    return live_table.read() if live_table.exists else sorted_df.limit(0)


def yard_snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    catalog_name: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the hourly snapshot of trailers in every yard, validate it and publish it as ``yard_live``."""
    snapshot = build_live_details(YardSources.read(spark, data_dir).live, as_of).select(
        *SNAPSHOT_COLUMNS, COPIES
    )
    return publish_snapshot(
        snapshot,
        f"{resolve_output_folder(spark, output)}/yard_live",
        catalog_name,
        strict=strict,
    )


def yard_snapshot_corrected(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    catalog_name: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the corrected hourly snapshot as ``yard_corrected``, provided its key is unique."""
    snapshot = corrected_snapshot(YardSources.read(spark, data_dir), as_of)
    return publish_snapshot(
        snapshot,
        f"{resolve_output_folder(spark, output)}/yard_corrected",
        catalog_name,
        unique=True,
        strict=strict,
    )

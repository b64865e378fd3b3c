"""Yard snapshot inputs, filtered to the dates a job needs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardlight.functions.times import is_on_any_date
from yardlight.operators.joins import semi_join_keys
from yardlight.plans.yard.appointments import (
    get_current_appointments,
    prune_versions_to_positions,
)
from yardlight.plans.yard.facilities import reconcile_facilities
from yardlight.plans.yard.positions import filter_latest_day
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table


@dataclass(frozen=True)
class SnapshotInputs:
    """A subset of yard updates, with gate events, facilities and the current appointments they may join to.

    Appointments are materialized because a snapshot looks them up both by ID and by trailer.
    """

    updates: DataFrame
    events: DataFrame
    appointments: DataFrame
    facilities: DataFrame

    @cached_property
    def visit_events(self) -> DataFrame:
        """All gate events for the visits referenced by the updates."""
        return semi_join_keys(self.events, "equipment_visit_id", self.updates)


@dataclass(frozen=True)
class YardSources:
    """The five source tables for the yard snapshot."""

    updates: DataFrame
    nodes: DataFrame
    hourly: DataFrame
    events: DataFrame
    appointments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "YardSources":
        """Read the source tables with their declared schemas."""
        return cls(
            updates=read_table(spark, data_dir, "yard_snapshot_raw"),
            nodes=read_table(spark, data_dir, "facility_nodes"),
            hourly=read_table(spark, data_dir, "appointments_hourly"),
            events=read_table(spark, data_dir, "yard_gate_events"),
            appointments=read_table(spark, data_dir, "inbound_appointments"),
        )

    @cached_property
    def live(self) -> SnapshotInputs:
        """The inputs for the latest date, cached for reuse by all snapshots of these sources."""
        return self.narrowed_to(materialize(filter_latest_day(self.updates)))

    def on(self, dates: Sequence[date]) -> SnapshotInputs:
        """Return the snapshot inputs for the given dates."""
        return self.narrowed_to(
            self.updates.filter(is_on_any_date(col("updated_timestamp"), dates))
        )

    def narrowed_to(self, updates: DataFrame) -> SnapshotInputs:
        """Return the snapshot inputs for the given updates."""
        versions = prune_versions_to_positions(
            updates.withColumnRenamed("equipment_id", "trailer_id"), self.appointments
        )
        current = materialize(get_current_appointments(versions))
        return SnapshotInputs(
            updates, self.events, current, reconcile_facilities(self.nodes, self.hourly)
        )

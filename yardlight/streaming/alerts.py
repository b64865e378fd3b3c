"""Dwell alerts for visits that reach a risk tier. Elapsed time alone can raise one, and a late event can retract it."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, to_date

from yardlight.config.clock import EXTRACT_TIME
from yardlight.functions.freight import RISK_TIERS
from yardlight.functions.times import timestamp_ntz_literal, week_start
from yardlight.operators.joins import broadcast_if_small, lookup_join
from yardlight.plans.yard.visits import (
    CHECK_IN,
    EXIT_EVENT_TYPES,
    is_event_type,
    passages,
)
from yardlight.session import materialize, resolve_output_folder
from yardlight.sinks.table import KeyedTable, Table, apply_merge_rule
from yardlight.sources.warehouse import stream_table
from yardlight.streaming.runner import process_available_batches, is_batch_pending
from yardlight.streaming.yard import is_on_time

VISIT_KEY = "equipment_visit_id"
MAX_TIER_DURATION = timedelta(hours=max(RISK_TIERS.values()))
MERGE_CHECKINS = "SELECT equipment_visit_id, min(checkin_time) AS checkin_time FROM {rows} GROUP BY equipment_visit_id"


def build_alert_schedule(checkins: DataFrame, exits: DataFrame) -> DataFrame:
    """Return when each visit reaches each risk tier, past or future, up to its first exit after check-in."""
    checkin_time = col("checkin_time")
    reached_at = col("reached_at")
    first_exits = (
        lookup_join(
            exits,
            checkins,
            [VISIT_KEY],
            "inner",
            where=col("exit_time") >= checkin_time,
        )
        .groupBy(VISIT_KEY)
        .agg(F.min("exit_time").alias("exit_time"))
    )
    tiers = [
        struct(
            lit(tier).alias("risk_tier"),
            (checkin_time + lit(timedelta(hours=hours))).alias("reached_at"),
        )
        for tier, hours in RISK_TIERS.items()
    ]
    return (
        checkins.join(first_exits, VISIT_KEY, "left")
        .select("*", inline(array(*tiers)))
        .filter(isnull("exit_time") | (reached_at <= col("exit_time")))
        .select(
            VISIT_KEY,
            "risk_tier",
            checkin_time,
            reached_at,
            week_start(reached_at).alias("week"),
        )
    )


def _get_week_start(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=timestamp.weekday())


def _week_on_or_after(start_week: date) -> Column:
    return col("week") >= to_date(lit(start_week.isoformat()))


class DwellAlerts:
    """State tables for dwell alerting: each visit's first check-in, exits, the alert ``schedule`` and due alerts.

    An event affects only its own visit's schedule, from its event time onward, so a batch leaves other visits and
    earlier week partitions unchanged. Advancing the clock reads only the schedule.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.checkins = KeyedTable(
            spark, f"{output_dir}/visit_checkins", MERGE_CHECKINS
        )
        self.exits = Table(spark, f"{output_dir}/visit_exits")
        self.schedule = Table(
            spark, f"{output_dir}/alert_schedule", partition_by="week"
        )
        self.alerts = Table(
            spark, f"{output_dir}/dwell_alerts", partition_by="week", rebalance=False
        )

    @property
    def clock(self) -> datetime:
        """The time up to which alerts have been raised."""
        return (
            datetime.fromisoformat(self.alerts.notes["clock"])
            if self.alerts.exists
            else datetime.min
        )

    def record(
        self, batch_df: DataFrame, batch_id: int, as_of: datetime, more_to_come: bool
    ) -> None:
        """Store a batch of check-in and exit events and update the alerts up to ``as_of``. Every step is idempotent.

        If ``more_to_come`` is set, the clock does not advance past the batch's latest ``received_at``, so that an
        unprocessed exit cannot cause a false alert.
        """
        batch_df = materialize(batch_df)
        event_time = col("event_time")
        if is_batch_pending(self.exits, batch_id):
            self.checkins.upsert(
                batch_df.filter(is_event_type(CHECK_IN)).select(
                    VISIT_KEY, event_time.alias("checkin_time")
                )
            )
            self.exits.append(
                batch_df.filter(is_event_type(*EXIT_EVENT_TYPES)).select(
                    VISIT_KEY, event_time.alias("exit_time")
                ),
                batch=batch_id,
            )
        min_event_time, max_received_at = batch_df.agg(
            F.min(event_time), F.max("received_at")
        ).first()
        self.reschedule(batch_df, _get_week_start(min_event_time or as_of))
        clock = (
            min(max(max_received_at or self.clock, self.clock), as_of)
            if more_to_come
            else as_of
        )
        self.advance(clock, changed_from=min_event_time)

    def reschedule(self, batch_df: DataFrame, start_week: date) -> None:
        """Recompute the alert schedule for the visits in a batch, from ``start_week`` onward."""
        affected_visits = broadcast_if_small(
            materialize(batch_df.select(VISIT_KEY).distinct())
        )
        checkins = apply_merge_rule(
            lookup_join(
                self.checkins.parts(), affected_visits, [VISIT_KEY], "left_semi"
            ),
            MERGE_CHECKINS,
        )
        lookback_start = timestamp_ntz_literal(
            datetime.combine(start_week, time.min)
        ) - lit(MAX_TIER_DURATION)
        exits = self.exits.read().filter(col("exit_time") >= lookback_start)
        alerts = build_alert_schedule(checkins, exits)
        if self.schedule.exists:
            alerts = alerts.unionByName(
                lookup_join(
                    self.schedule.read(), affected_visits, [VISIT_KEY], "left_anti"
                )
            )
        self.schedule.replace_dates(
            alerts.filter(_week_on_or_after(start_week)),
            lambda week: week >= start_week,
        )

    def advance(self, clock: datetime, changed_from: datetime | None = None) -> None:
        """Raise the scheduled alerts due by ``clock`` and retract those that are no longer scheduled."""
        start_week = _get_week_start(min(self.clock, clock, changed_from or clock))
        due_alerts = self.schedule.read().filter(
            _week_on_or_after(start_week)
            & (col("reached_at") <= timestamp_ntz_literal(clock))
        )
        self.alerts.replace_dates(
            due_alerts, lambda week: week >= start_week, clock=clock.isoformat()
        )


def raise_dwell_alerts(
    events: DataFrame, output_dir: str, as_of: datetime, *, limited_batches: bool = True
) -> DataFrame:
    """Process a stream of gate events, advance the clock to ``as_of``, and return all alerts.

    If ``limited_batches`` is false, each batch is assumed to contain all available input.
    """
    state = DwellAlerts(events.sparkSession, output_dir)
    on_time_events = passages(events).filter(is_on_time())
    accepted_events = on_time_events.select(
        "equipment_visit_id", "event_type", "event_time", "received_at"
    )
    process_available_batches(
        accepted_events,
        f"{output_dir}/progress/visit_exits",
        partial(state.record, as_of=as_of, more_to_come=limited_batches),
    )
    if state.clock != as_of:
        state.advance(as_of)
    return state.alerts.read().drop("week")


def stream_dwell_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``dwell_alerts``: one alert per risk tier a visit reaches, even if no further event arrives for it."""
    events = stream_table(spark, data_dir, "yard_gate_events", files_per_batch)
    return raise_dwell_alerts(
        events,
        resolve_output_folder(spark, output),
        as_of,
        limited_batches=bool(files_per_batch),
    )

"""Streaming job that maintains the backlog of open disruption cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, when

from yardlight.operators.joins import semi_join_keys
from yardlight.plans.disruptions.cases import REOPENED, RESOLVED, get_state_events
from yardlight.session import materialize, resolve_output_folder
from yardlight.sinks.table import KeyedTable, Table, apply_merge_rule
from yardlight.sources.warehouse import stream_table
from yardlight.streaming.runner import process_available_batches, is_batch_pending

# A case's state is its latest event by event time, regardless of arrival order.
MERGE_STATES = "SELECT case_id, max(state) AS state FROM {rows} GROUP BY case_id"

# Count open cases per event time, so that a group's oldest event time can be recomputed when a case leaves the group.
MERGE_COUNTS = """
    SELECT queue_name, facility_code, event_type, event_time, sum(cases) AS cases
    FROM {rows}
    GROUP BY ALL
    HAVING sum(cases) <> 0
"""


def compute_count_deltas(previous_states: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a delta of -1 for each open state that ``updates`` supersede and +1 for each open state they add."""
    old_state = col("old")
    new_state = col("state")
    changed_cases = updates.join(
        previous_states.withColumnRenamed("state", "old"), "case_id", "left"
    ).filter(old_state.isNull() | (new_state > old_state))
    deltas = changed_cases.select(
        stack(lit(2), old_state, lit(-1), new_state, lit(1)).alias("state", "cases")
    )
    return (
        deltas.select("state.*", "cases")
        .drop("event_id")
        .filter(col("event_type") != RESOLVED)
    )


def count_backlog(counts: DataFrame) -> DataFrame:
    """Aggregate open case counts by queue and facility."""
    return counts.groupBy("queue_name", "facility_code").agg(
        F.sum("cases").alias("open_cases"),
        F.sum(when(col("event_type") == REOPENED, col("cases")).otherwise(0)).alias(
            "reopened_cases"
        ),
        F.min("event_time").alias("oldest_event_time"),
    )


def track_backlog(events: DataFrame, output_dir: str) -> DataFrame:
    """Update the backlog from a stream of case events and return it.

    The streaming query is stateless. Each batch upserts only the affected cases and their count deltas. The deltas
    are written first because they are computed against the previous case states.
    """
    states = KeyedTable(events.sparkSession, f"{output_dir}/case_states", MERGE_STATES)
    counts = KeyedTable(
        events.sparkSession, f"{output_dir}/open_case_counts", MERGE_COUNTS
    )
    backlog = Table(events.sparkSession, f"{output_dir}/case_backlog")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(apply_merge_rule(batch_df, MERGE_STATES))
        if is_batch_pending(counts, batch_id):
            previous_states = (
                semi_join_keys(states.parts(), "case_id", updates)
                if states.exists
                else updates.limit(0)
            )
            counts.upsert(
                compute_count_deltas(
                    apply_merge_rule(previous_states, MERGE_STATES), updates
                ),
                batch=batch_id,
            )
        states.upsert(updates)
        backlog.replace(count_backlog(counts.read()))

    state = struct(
        "event_time", "event_id", "event_type", "queue_name", "facility_code"
    )
    process_available_batches(
        get_state_events(events).select("case_id", state.alias("state")),
        f"{output_dir}/progress/case_states",
        process_batch,
    )
    return backlog.read()


def stream_case_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``case_backlog``: open disruption cases per queue and facility, handling reopens and late events."""
    return track_backlog(
        stream_table(spark, data_dir, "case_events", files_per_batch),
        resolve_output_folder(spark, output),
    )

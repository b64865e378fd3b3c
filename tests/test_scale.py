"""Tests for physical plan shape, and for partition skew when one key holds a third of all rows."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from tests.support import make_landed_file, collect_sorted_rows, session_settings
from yardlight.config.clock import EXTRACT_TIME
from yardlight.operators import joins
from yardlight.operators.intervals import get_state_changes
from yardlight.operators.joins import (
    COPIES,
    broadcast_if_small,
    lookup_join,
    spell_out,
    spell_out_in_order,
    semi_join_keys,
)
from yardlight.operators.ranking import max_rows_per_key
from yardlight.plans.carriers.consolidate import carrier_consolidate_dry_run
from yardlight.plans.carriers.enrich import enrich_loads, read_enrichment_sources
from yardlight.plans.carriers.files import carrier_feed_normalize
from yardlight.plans.dashboards.datasets import dashboard_highest_delays
from yardlight.plans.disruptions.export import disruption_shift_export
from yardlight.plans.disruptions.shift_reports import shift_balance_gate
from yardlight.plans.reports.uploads import metric_csv_cells
from yardlight.plans.shipments.upsert import (
    ShipmentStore,
    shipment_payload_normalize,
    shipment_poll_upsert,
)
from yardlight.plans.yard.history import build_closing_snapshots
from yardlight.plans.yard.inputs import YardSources
from yardlight.plans.yard.positions import yard_latest_positions
from yardlight.plans.yard.snapshot import (
    corrected_snapshot,
    live_snapshot,
    yard_snapshot_publish,
)
from yardlight.session import bucketed_store
from yardlight.sinks.table import Table
from yardlight.sources.landing import read_channel

ROWS = 300_000
DISTANT_DAYS = [date(2025, 12, 29), date(2026, 3, 10)]

# Lower the thresholds so that Spark treats the small test data as large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed or written to a table during a test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_staged = Table.staged

    def record_plan(df):
        plans.append(plan_of(df))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        Table,
        "staged",
        lambda table, df, *args, **kwargs: original_staged(
            table, record_plan(df), *args, **kwargs
        ),
    )
    return plans


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which every third row has ``key`` 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with session_settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, ROWS, 1, 16).withColumn("key", key)


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def get_pushed_date_ranges(scan):
    return re.findall(
        r"And\(GreaterThanOrEqual\(\w+,([\d-]+)T00:00\),LessThanOrEqual\(\w+,([\d-]+)T",
        scan,
    )


def get_max_partition_share(df):
    """Return the fraction of all rows held by the largest partition."""
    sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


def two_distant_days(sources, as_of):
    return build_closing_snapshots(sources.on(DISTANT_DAYS), as_of, DISTANT_DAYS)


@pytest.mark.parametrize("build", [live_snapshot, corrected_snapshot, two_distant_days])
def test_snapshots_use_equi_joins_and_do_not_broadcast_large_tables(
    spark, awkward, plan_of, monkeypatch, build
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(build(YardSources.read(spark, awkward.path), EXTRACT_TIME))
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", plan)


def test_hourly_snapshot_scans_appointments_twice_and_shuffles_once_to_sort(
    spark, awkward, stored_plans
):
    yard_snapshot_publish(spark, awkward.path)
    assert len(find_table_scans("\n".join(stored_plans), "inbound_appointments")) == 2
    (publish_plan,) = [plan for plan in stored_plans if "rangepartitioning" in plan]
    assert publish_plan.partition("Join")[0].count("Exchange") == 1


def test_latest_positions_applies_window_group_limit_before_shuffle(
    spark, awkward, plan_of
):
    assert re.search(
        "Exchange.*\n.*WindowGroupLimit .* Partial",
        plan_of(yard_latest_positions(spark, awkward.path)),
    )


def test_hourly_snapshot_pushes_down_filters_and_prunes_columns(
    spark, awkward, plan_of
):
    plan = plan_of(live_snapshot(YardSources.read(spark, awkward.path), EXTRACT_TIME))
    (scan,) = find_table_scans(plan, "yard_gate_events")
    assert (
        "GreaterThan(event_time,2026-03-04T20:30)" in scan
        and "EqualTo(region_id,1)" in scan
    )
    assert "received_at" not in scan and "facility_code" not in scan


def test_non_contiguous_days_push_down_separate_date_ranges(spark, awkward, plan_of):
    plan = plan_of(
        two_distant_days(YardSources.read(spark, awkward.path), EXTRACT_TIME)
    )
    (event_scan,), update_scans = find_table_scans(
        plan, "yard_gate_events"
    ), find_table_scans(plan, "yard_snapshot_raw")
    assert get_pushed_date_ranges(event_scan) == [
        ("2025-12-21", "2025-12-29"),
        ("2026-03-02", "2026-03-10"),
    ]
    assert update_scans and all(
        get_pushed_date_ranges(scan) == [(str(day),) * 2 for day in DISTANT_DAYS]
        for scan in update_scans
    )


def test_dry_run_scans_only_load_dates_that_could_contain_duplicates(
    spark, warehouse, plan_of
):
    warehouse.add(
        "landed_files",
        [make_landed_file(1, "feed", "CARRIER_B", "load_ref\nL1", "2026-03-11 08:00")],
    )
    (scan,) = find_table_scans(
        plan_of(carrier_consolidate_dry_run(spark, warehouse.path)), "carrier_dwell_raw"
    )
    assert (
        "GreaterThanOrEqual(load_date,2026-03-11), LessThanOrEqual(load_date,2026-03-11)"
        in scan
    )


def test_shift_export_scans_case_events_once_across_reruns(
    spark, awkward, output, stored_plans
):
    for _ in range(2):
        disruption_shift_export(spark, awkward.path, output=output)
        assert len(find_table_scans("\n".join(stored_plans), "case_events")) == 1


def test_join_does_not_reshuffle_bucketed_side(spark, skewed, plan_of):
    with bucketed_store(spark, ["id"]) as append:
        append(spark.range(5))
        bucketed_df = append(spark.range(5, 9))
    unmatched_df = skewed.join(bucketed_df, "id", "left_anti")
    assert (plan_of(unmatched_df).count("Exchange"), unmatched_df.count()) == (
        1,
        ROWS - 9,
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_enrichment_pushes_down_load_date_filter_and_scans_other_sources_once(
    spark, awkward, plan_of
):
    plan = plan_of(
        enrich_loads(*read_enrichment_sources(spark, awkward.path), EXTRACT_TIME)
    )
    assert (
        len(find_table_scans(plan, "load_summary"))
        == len(find_table_scans(plan, "inbound_appointments"))
        == 1
    )
    load_scans = find_table_scans(plan, "carrier_dwell_raw")
    assert load_scans and all(
        "GreaterThanOrEqual(load_date,2026-03-05)" in scan for scan in load_scans
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (carrier_feed_normalize, 1),
        (shipment_payload_normalize, 0),
        (shift_balance_gate, 0),
        (metric_csv_cells, 1),
    ],
)
def test_files_are_scanned_once_and_only_lines_are_shuffled(
    spark, awkward, plan_of, job, shuffles
):
    plan = plan_of(job(spark, awkward.path))
    (scan,) = find_table_scans(plan, "landed_files")
    assert (
        plan.count("Exchange") == shuffles
        and "Python" not in plan
        and "EqualTo(channel," in scan
    )


@pytest.mark.parametrize(
    ("job", "channel"), [(carrier_feed_normalize, "feed"), (metric_csv_cells, "metric")]
)
def test_large_file_is_parsed_in_parallel(spark, warehouse, job, channel):
    warehouse.add(
        "landed_files",
        [make_landed_file(1, channel, "CARRIER_B", "load_ref" + "\nL1" * 50_000)],
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert get_max_partition_share(job(spark, warehouse.path)) < 0.15


def test_incremental_run_does_not_read_or_shuffle_old_poll_payloads(
    spark, warehouse, output, plan_of
):
    warehouse.add(
        "landed_files", [make_landed_file(1, "api", "CARRIER_A", "[]", "2026-03-01")]
    )
    shipment_poll_upsert(spark, warehouse.path, output=output)
    warehouse.add(
        "landed_files",
        [make_landed_file(2, "api", "CARRIER_A", "[]", "2026-03-12 08:00")],
    )
    with session_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.files.maxPartitionBytes": "16"}
    ):
        plan = plan_of(
            ShipmentStore(spark, output).pending(
                read_channel(spark, warehouse.path, "api")
            )
        )
    (scan,) = find_table_scans(plan, "landed_files")
    assert "GreaterThanOrEqual(landed_at,2026-03-12T00:00)" in scan
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (1000, False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, skewed, plan_of, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    lookup_df = spark.range(10).toDF("key").withColumn("text", lit("x" * text_length))
    assert (
        "BroadcastHashJoin"
        in plan_of(lookup_join(skewed, broadcast_if_small(lookup_df), ["key"]))
    ) == is_broadcast


def test_dataset_json_is_parsed_once(spark, awkward, plan_of):
    assert (
        plan_of(dashboard_highest_delays(spark, awkward.path)).count("from_json") == 1
    )


def test_lookup_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert get_max_partition_share(lookup_join(skewed, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_semi_join_keeps_only_matching_keys_with_or_without_broadcast(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(ROWS).withColumn("key", nullif("id", lit(0)).cast("string"))
    assert collect_sorted_rows(
        semi_join_keys(df, "key", df.filter("id % 100 = 0")), "id"
    ) == [*zip(range(0, ROWS, 100))]


def test_max_rows_per_key_spreads_hot_key_ties_across_partitions(skewed):
    assert get_max_partition_share(max_rows_per_key(skewed, ["key"], lit(1))) < 0.1


def test_state_changes_split_hot_key_with_identical_timestamps(skewed):
    events_df = skewed.select(
        "key",
        lit(0).alias("event_time"),
        col("id").alias("event_id"),
        (col("id") % 2 == 0).alias("is_open"),
    )
    changes_df = get_state_changes(events_df, "key").filter("key = 0")
    assert changes_df.count() == ROWS // 3
    assert get_max_partition_share(changes_df) < 0.5


def test_copies_of_single_row_are_exploded_across_partitions(spark):
    counts_df = spark.range(1).select(
        lit(date(2026, 3, 1)).alias("day"), lit(ROWS).alias(COPIES)
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert get_max_partition_share(spell_out(counts_df, "day")) < 0.15
        assert get_max_partition_share(spell_out_in_order(counts_df, ["day"])) < 0.15


def test_sorted_explode_balances_partitions_with_skewed_copy_counts(spark):
    counts_df = spark.range(2 * ROWS // 3).withColumn(
        COPIES, when(col("id") == 7, ROWS // 3).otherwise(1)
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert get_max_partition_share(spell_out_in_order(counts_df, ["id"])) < 0.15

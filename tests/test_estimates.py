"""Tests for approximate and model-based jobs, validated against exact counts, a dense solver and holdout weeks."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    parse_datetime,
    connect_duckdb,
    make_df,
    make_gate_event,
    collect_sorted_rows,
)
from yardlight.definitions import build_definition_sql
from yardlight.functions.sketches import SKETCH_BITS
from yardlight.plans.dashboards.delays import (
    arrival_delay_attribution,
    attribute_delays,
)
from yardlight.plans.dashboards.forecast import (
    facility_arrival_forecast,
    project_network,
)
from yardlight.plans.review.dwell import approx_dwell_percentiles
from yardlight.plans.review.prediction import long_dwell_prediction
from yardlight.plans.review.throughput import (
    approx_distinct_trailers,
    estimate_distinct_trailers,
)
from yardlight.plans.yard.monitors import approx_key_overlap, estimate_visit_overlap

HOLDOUT = datetime(2026, 2, 23)


@pytest.fixture(params=["awkward", "sf0.1"])
def tables(request, sample_tables):
    use_edge_cases = request.param == "awkward"
    return (
        request.getfixturevalue("awkward").path
        if use_edge_cases
        else str(sample_tables / request.param)
    )


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_tables(request, sample_tables):
    return str(sample_tables / request.param)


def get_exact_visits(data_dir):
    """Return one dict for each visit with a non-null check-in facility."""
    visits = connect_duckdb(data_dir).sql(
        f"FROM ({build_definition_sql('gate_stays')}) WHERE facility_code IS NOT NULL"
    )
    return [dict(zip(visits.columns, row, strict=True)) for row in visits.fetchall()]


def is_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_percentile_rank_error_is_within_one_percent(spark, tables):
    hours_by_facility = defaultdict(list)
    for visit in get_exact_visits(tables):
        if visit["hours"] is not None and not visit["stale"]:
            hours_by_facility[visit["facility_code"]].append(max(visit["hours"], 0))
    rows = collect_sorted_rows(approx_dwell_percentiles(spark, tables))
    assert {(code, count) for code, count, *_ in rows} == {
        (code, len(hours)) for code, hours in hours_by_facility.items()
    }
    for code, count, *estimates in rows:
        sorted_hours = sorted(hours_by_facility[code])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                sorted_hours[min_rank - 1] - 1e-6
                <= estimate
                <= sorted_hours[max_rank - 1] + 1e-6
            )


def test_distinct_trailer_estimates_are_within_tolerance(spark, tables):
    query = """
        SELECT facility_code, date_trunc('week', event_time)::DATE, list(equipment_number) FROM yard_gate_events
        WHERE COLUMNS('facility_code|equipment_number|event_time') IS NOT NULL GROUP BY ALL"""
    weekly_trailers = {
        (code, week): trailers
        for code, week, trailers in connect_duckdb(tables).sql(query).fetchall()
    }
    rows = collect_sorted_rows(approx_distinct_trailers(spark, tables))
    assert {row[:3] for row in rows} == {
        (*key, len(trailers)) for key, trailers in weekly_trailers.items()
    }
    for code, week, _, weekly_estimate, rolling_estimate in rows:
        rolling_window = [
            weekly_trailers.get((code, week - timedelta(weeks=lag)), ())
            for lag in range(6)
        ]
        assert is_within_tolerance(
            weekly_estimate, len(set(weekly_trailers[code, week]))
        ) and is_within_tolerance(rolling_estimate, len(set().union(*rolling_window)))


def test_daily_key_overlap_is_within_tolerance(spark, tables):
    def get_daily_keys(table, time_col):
        query = f"""
            SELECT {time_col}::DATE, list(equipment_visit_id) FROM {table}
            WHERE {time_col} IS NOT NULL AND equipment_visit_id IS NOT NULL GROUP BY ALL"""
        return defaultdict(
            set,
            {
                day: set(ids)
                for day, ids in connect_duckdb(tables).sql(query).fetchall()
            },
        )

    gate_ids = get_daily_keys("yard_gate_events", "event_time")
    snapshot_ids = get_daily_keys("yard_snapshot_raw", "updated_timestamp")
    rows = collect_sorted_rows(approx_key_overlap(spark, tables))
    assert [day for day, *_ in rows] == sorted(gate_ids.keys() | snapshot_ids.keys())
    for day, gate_estimate, snapshot_estimate, overlap in rows:
        assert is_within_tolerance(
            gate_estimate, len(gate_ids[day])
        ) and is_within_tolerance(snapshot_estimate, len(snapshot_ids[day]))
        assert overlap == pytest.approx(
            len(gate_ids[day] & snapshot_ids[day])
            / len(gate_ids[day] | snapshot_ids[day]),
            abs=0.05,
        )


def test_sketches_are_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    def make_events_df(start, end, num_partitions):
        key = col("id").cast("string")
        timestamp = lit(HOLDOUT).cast("timestamp_ntz")
        columns = {
            "equipment_visit_id": key,
            "equipment_number": key,
            "event_time": timestamp,
            "updated_timestamp": timestamp,
        }
        return spark.range(start, end, 1, num_partitions).withColumns(
            {**columns, "facility_code": lit("AAA1")}
        )

    cardinality = 12 * 2**SKETCH_BITS
    events_df = make_events_df(0, cardinality, 4)
    updates_df = make_events_df(cardinality // 2, 2 * cardinality, 4)
    ((_, gate_estimate, snapshot_estimate, overlap),) = collect_sorted_rows(
        estimate_visit_overlap(events_df, updates_df)
    )
    assert (
        is_within_tolerance(gate_estimate, cardinality)
        and is_within_tolerance(snapshot_estimate, 1.5 * cardinality)
        and abs(overlap - 0.25) < 0.05
    )

    input_dfs = (events_df, events_df.union(make_events_df(0, cardinality // 3, 7)))
    baseline, with_duplicates = (
        collect_sorted_rows(
            estimate_distinct_trailers(df), "trailers", "trailers_6_weeks"
        )
        for df in input_dfs
    )
    assert baseline == with_duplicates
    assert all(is_within_tolerance(estimate, cardinality) for estimate in baseline[0])


def assert_best_fit(attribution_df):
    facilities, carriers, *numeric_columns = zip(
        *collect_sorted_rows(attribution_df), strict=True
    )
    weights, mean_delay, facility_effect, carrier_effect, fitted = map(
        np.array, numeric_columns
    )
    design_matrix = np.array(
        [
            np.array(codes) == code
            for codes in (facilities, carriers)
            for code in set(codes)
        ]
    ).T
    sqrt_weights = np.sqrt(weights)
    expected_fit = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None], mean_delay * sqrt_weights
        )[0]
    )
    assert fitted == pytest.approx(expected_fit, abs=1e-3)
    assert fitted == pytest.approx(
        np.average(mean_delay, weights=weights) + facility_effect + carrier_effect
    )
    for codes, effect in ((facilities, facility_effect), (carriers, carrier_effect)):
        assert np.average(effect, weights=weights) == pytest.approx(0, abs=1e-6)
        assert len(set(zip(codes, effect.round(5), strict=True))) <= len(set(codes))


def test_delays_are_attributed_by_least_squares(spark, tables):
    query = """
        SELECT facility_code, carrier_code, count(*), avg(epoch(checkin_datetime - scheduled_datetime) / 3600)
        FROM (SELECT DISTINCT appointment_id, facility_code, carrier_code, scheduled_datetime, checkin_datetime
              FROM inbound_appointments)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
    attribution_df = arrival_delay_attribution(spark, tables)
    expected = [
        (*fields, pytest.approx(mean_delay))
        for *fields, mean_delay in sorted(connect_duckdb(tables).sql(query).fetchall())
    ]
    assert [row[:4] for row in collect_sorted_rows(attribution_df)] == expected
    assert_best_fit(attribution_df)


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param([(0, 0)], id="one pair"),
        pytest.param([(0, 0), (1, 1), (2, 1), (2, 2), (1, 2)], id="separate networks"),
        pytest.param(
            [(index, index + offset) for index in range(150) for offset in (0, 1)],
            id="long chain",
        ),
    ],
)
def test_attribution_handles_sparse_facility_carrier_graphs(spark, pairs):
    rng = random.Random(2)
    checkins = [
        {
            "appointment_id": str(index),
            "facility_code": f"F{facility}",
            "carrier_code": f"C{carrier}",
            "scheduled_datetime": HOLDOUT,
            "checkin_datetime": HOLDOUT + timedelta(hours=rng.uniform(-50, 500)),
        }
        for facility, carrier in pairs
        for index in range(rng.choice([1, 40]))
    ]
    assert_best_fit(attribute_delays(make_df(spark, "inbound_appointments", checkins)))


def test_forecast_beats_naive_last_week_baseline(spark, realistic_tables):
    arrivals = defaultdict(int)
    for visit in get_exact_visits(realistic_tables):
        if visit["checkin_time"] >= datetime(2025, 12, 15):
            arrivals[
                visit["facility_code"], (visit["checkin_time"] - HOLDOUT).days // 7
            ] += 1
    training_facilities = {code for code, week in arrivals if week < 0}

    rows = collect_sorted_rows(facility_arrival_forecast(spark, realistic_tables))
    assert [(code, week, actual) for code, week, _, actual in rows] == [
        (code, week, arrivals[code, week] if week < 2 else None)
        for code in sorted(training_facilities)
        for week in range(4)
    ]
    assert all(0 <= forecast < math.inf for _, _, forecast, _ in rows)
    holdout_rows = [
        (code, forecast, actual) for code, week, forecast, actual in rows if week < 2
    ]
    total_abs_error = sum(
        abs(forecast - actual) for _, forecast, actual in holdout_rows
    )
    assert total_abs_error < sum(
        abs(arrivals[code, -1] - actual) for code, _, actual in holdout_rows
    )


def test_network_projection_extrapolates_exponential_growth():
    assert project_network({-4: 100, -3: 200, -2: 400, -1: 800}) == pytest.approx(
        [1600, 3200, 6400, 12800]
    )


def test_prediction_ranks_long_dwells_above_short_dwells(spark, realistic_tables):
    holdout_visits = [
        visit
        for visit in get_exact_visits(realistic_tables)
        if 0 <= (visit["checkin_time"] - HOLDOUT).days < 14
    ]
    rows = collect_sorted_rows(long_dwell_prediction(spark, realistic_tables))
    assert [row[:3] for row in rows] == sorted(
        (
            visit["equipment_visit_id"],
            visit["facility_code"],
            visit["hours"] is None or visit["hours"] >= 72,
        )
        for visit in holdout_visits
    )
    long_scores, short_scores = (
        np.array([row[3] for row in rows if row[2] is label]) for label in (True, False)
    )
    roc_auc = (np.sign(long_scores[:, None] - short_scores).mean() + 1) / 2
    assert roc_auc >= 0.6
    assert all(0 < row[3] < 1 for row in rows)


def test_holdout_events_do_not_leak_into_models(spark, warehouse):
    def make_visit_events(visit_id, start, hours, facility):
        event_times = {"CHECK_IN": start, "CHECK_OUT": start + timedelta(hours=hours)}
        return [
            make_gate_event(visit_id, event_type, time, facility_code=facility)
            for event_type, time in event_times.items()
        ]

    def run_models():
        forecast_df = facility_arrival_forecast(
            spark, warehouse.path, first_date=date(2026, 1, 5)
        )
        prediction_df = long_dwell_prediction(spark, warehouse.path).filter(
            "equipment_visit_id LIKE 'new%'"
        )
        return collect_sorted_rows(forecast_df.drop("actual")), collect_sorted_rows(
            prediction_df, "facility_code", "probability"
        )

    for facility, hours in (("FAST", 5), ("SLOW", 100)):
        days = range(1, 50)
        training_events = [
            event
            for day in days
            for event in make_visit_events(
                f"{facility}{day}", HOLDOUT - timedelta(day), hours, facility
            )
        ]
        holdout_checkin = make_gate_event(
            f"new {facility}",
            "CHECK_IN",
            parse_datetime("2026-02-24"),
            facility_code=facility,
        )
        warehouse.add("yard_gate_events", [*training_events, holdout_checkin])
    forecast_rows, ((_, fast_probability), (_, slow_probability)) = baseline = (
        run_models()
    )
    assert {median for *_, median in forecast_rows} == {7.0}
    assert fast_probability < 0.5 < slow_probability

    surge_events = [
        event
        for index in range(50)
        for event in make_visit_events(f"surge{index}", HOLDOUT, 200, "FAST")
    ]
    warehouse.add(
        "yard_gate_events",
        [*surge_events, make_gate_event("new SLOW", "CHECK_OUT", "2026-02-25")],
    )
    assert run_models() == baseline

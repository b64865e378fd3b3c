"""Tests for the generic operators, checked against brute-force implementations on random input."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    session_settings,
)
from yardlight.operators import intervals
from yardlight.operators.balances import (
    Shifts,
    compute_period_balances,
    spans_to_movements,
)
from yardlight.operators.comparison import diff_tables, find_duplicate_keys
from yardlight.operators.graphs import (
    find_chain_ends,
    find_component_roots,
    reachable_from,
    shortest_paths,
)
from yardlight.operators.intervals import build_open_intervals
from yardlight.operators.joins import (
    COPY_BLOCK_SIZE,
    skewed_left_join,
    asof_join_forward,
    lookup_join,
    spell_out,
    spell_out_in_order,
)
from yardlight.operators.ranking import max_rows_per_key
from yardlight.operators.trends import with_lagged_values

DAY = date(2026, 3, 1)
MIDNIGHT = datetime(2026, 3, 1)
EDGES_SCHEMA = "upstream string, downstream string"


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.fixture
def edges(dice):
    """Return a chain too long to traverse in one pass, plus a random graph with cycles, duplicates and nulls."""
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(40)]
    nodes = [*(f"n{i}" for i in range(30)), None]
    random_edges = [(dice.choice(nodes), dice.choice(nodes)) for _ in range(35)]
    return [*chain, *random_edges, *random_edges[:5], ("c40", "c35"), ("c07", "c07")]


def reference_distances(edges, start):
    distances, frontier, hops = {start: 0}, {start}, 0
    while frontier:
        hops += 1
        frontier = {target for source, target in edges if source in frontier} - {
            None,
            *distances,
        }
        distances |= dict.fromkeys(frontier, hops)
    return distances


def reference_all_pairs_distances(edges):
    sources = {source for source, _ in edges if source}
    return [
        (source, *path)
        for source in sources
        for path in reference_distances(edges, source).items()
        if path[1]
    ]


def test_shortest_paths(spark, edges):
    assert_same_rows(
        collect_sorted_rows(shortest_paths(make_df(spark, EDGES_SCHEMA, edges))),
        reference_all_pairs_distances(edges),
    )


def test_shortest_paths_in_dense_graph(spark, dice):
    dense_edges = [
        (f"n{i}", f"n{dice.randrange(80)}") for i in range(80) for _ in range(3)
    ]
    assert_same_rows(
        collect_sorted_rows(shortest_paths(make_df(spark, EDGES_SCHEMA, dense_edges))),
        reference_all_pairs_distances(dense_edges),
    )


def test_reachable_from(spark, edges):
    starts = [("a", "c02"), ("a", "n3"), ("a", "absent"), ("b", "c38")]
    expected = {
        (origin, node)
        for origin, start in starts
        for node in reference_distances(edges, start)
    }
    assert_same_rows(
        collect_sorted_rows(
            reachable_from(
                make_df(spark, EDGES_SCHEMA, edges),
                make_df(spark, EDGES_SCHEMA, starts),
            )
        ),
        expected,
    )


def test_component_roots(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(reference_distances(undirected_edges, node))
        for node, _ in undirected_edges
        if node
    }
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        collect_sorted_rows(find_component_roots(make_df(spark, EDGES_SCHEMA, edges))),
        expected,
    )


def test_chain_ends(spark, dice):
    successors = {f"c{i}": f"c{i + 1}" for i in range(70)} | {
        "c70": None,
        "self": "self",
    }
    successors |= {f"n{i}": f"n{dice.randrange(44)}" for i in range(40)} | {
        "in": "self",
        "lost": "gone",
    }

    def follow_chain(node):
        for steps in range(len(successors)):
            if successors[node] not in successors:
                return node, steps, successors[node] is not None
            node = successors[node]
        return None, None, None

    ends_df = find_chain_ends(make_df(spark, EDGES_SCHEMA, successors.items()))
    assert_same_rows(
        collect_sorted_rows(ends_df),
        [(node, *follow_chain(node)) for node in successors],
    )


@pytest.mark.parametrize(
    "long_log", [0, 60, 1000], ids=["all keys sliced", "some sliced", "none sliced"]
)
def test_intervals_continue_across_partitions(spark, dice, monkeypatch, long_log):
    monkeypatch.setattr(intervals, "LONG_LOG", long_log)
    events = [
        (
            dice.choice([0, dice.randrange(9)]),
            MIDNIGHT + timedelta(minutes=dice.randrange(4)),
            event_id,
            is_open,
        )
        for event_id, is_open in enumerate(dice.choices([True, False], k=400))
    ]
    events += [(9, MIDNIGHT, 1000 + i, True) for i in range(100)]
    expected = defaultdict(list)
    for case_id, event_time, _, is_open in sorted(events):
        was_open = bool(expected[case_id]) and expected[case_id][-1][-1] is None
        if is_open and not was_open:
            expected[case_id].append(
                [case_id, len(expected[case_id]) + 1, event_time, None]
            )
        elif was_open and not is_open:
            expected[case_id][-1][-1] = event_time

    events_df = make_df(
        spark,
        "case_id int, event_time timestamp_ntz, event_id int, is_open boolean",
        events + events[:50],
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_partitions_conf):
        actual = collect_sorted_rows(
            build_open_intervals(events_df, "case_id"),
            "case_id",
            "interval_no",
            "event_time",
            "closed_at",
        )
    assert_same_rows(
        actual,
        [
            tuple(interval)
            for case_intervals in expected.values()
            for interval in case_intervals
        ],
    )


def test_period_balances_match_brute_force_counts(spark, dice):
    starts = [MIDNIGHT + timedelta(hours=6 * dice.randrange(-8, 40)) for _ in range(80)]
    spans = [
        (
            dice.choice("AB"),
            start,
            dice.choice([None, start, start + timedelta(hours=36)]),
        )
        for start in starts
    ]
    shifts = Shifts(
        DAY, DAY + timedelta(days=6), timedelta(hours=6), timedelta(hours=18)
    )

    def compute_expected_balance(yard, day):
        shift_start, shift_end = (
            MIDNIGHT + timedelta(days=day) + offset
            for offset in (shifts.start, shifts.end)
        )
        yard_spans = [
            (start, end or datetime.max)
            for span_yard, start, end in spans
            if span_yard == yard
        ]
        opening, closing = (
            sum(start <= instant < end for start, end in yard_spans)
            for instant in (shift_start, shift_end)
        )
        arrived, departed = (
            sum(shift_start < time <= shift_end for time in times)
            for times in zip(*yard_spans, strict=True)
        )
        return yard, shift_start.date(), opening, arrived, departed, closing

    spans_df = make_df(
        spark, "yard string, start timestamp_ntz, end timestamp_ntz", spans
    )
    balances_df = compute_period_balances(
        spans_to_movements(spans_df, "start", "end"), ["yard"], shifts
    )
    assert_same_rows(
        collect_sorted_rows(balances_df),
        [compute_expected_balance(yard, day) for yard in "AB" for day in range(7)],
    )


@pytest.mark.parametrize(
    "finish",
    [
        spell_out,
        partial(spell_out, day="day"),
        partial(spell_out_in_order, order=["key"]),
    ],
    ids=["in place", "by day", "in order"],
)
def test_skewed_left_join_matches_plain_join_cardinality(spark, finish):
    loads_df = make_df(
        spark,
        "key string, day date",
        [("hot", DAY), ("hot", DAY), ("lone", DAY), (None, DAY)],
    )
    num_copies = 2 * COPY_BLOCK_SIZE + 1
    first_df = make_df(
        spark,
        "key string, first int",
        [("hot", 1)] * num_copies + [("hot", None), (None, 2)],
    )
    second_df = make_df(
        spark, "key string, second int", [("hot", 5)] * 3 + [("lone", 6)]
    )
    joined_df = finish(
        skewed_left_join(
            skewed_left_join(loads_df, first_df, ["key"]), second_df, ["key"]
        )
    )
    assert Counter(collect_sorted_rows(joined_df, "key", "first", "second")) == {
        ("hot", 1, 5): 2 * num_copies * 3,
        ("hot", None, 5): 2 * 3,
        ("lone", None, 6): 1,
        (None, None, None): 1,
    }


@pytest.mark.parametrize(
    ("nulls_match", "for_null"), [(False, None), (True, "unnamed")]
)
def test_lookup_join_handles_mixed_width_keys_and_optional_null_matching(
    spark, nulls_match, for_null
):
    df = make_df(
        spark, "code string, number int", [("A", 1), ("A", 2), ("", 1), (None, 1)]
    )
    lookup_df = make_df(
        spark,
        "code string, number bigint, name string",
        [("A", 1, "first"), (None, 1, "unnamed")],
    )
    joined_df = lookup_join(df, lookup_df, ["code", "number"], nulls_match=nulls_match)
    assert collect_sorted_rows(joined_df) == [
        ("", 1, None),
        ("A", 1, "first"),
        ("A", 2, None),
        (None, 1, for_null),
    ]


def test_asof_join_forward_matches_earliest_date_on_or_after(spark, dice):
    days = [DAY + timedelta(days=offset) for offset in range(12)]
    schedule = [(key, day) for key in ("A", "B", None) for day in dice.sample(days, 4)]
    left_rows = [(key, day) for key in ("A", "B", "C", None) for day in (*days, None)]

    def find_next_day(key, since):
        return min(
            (
                day
                for schedule_key, day in schedule
                if key and since and schedule_key == key and day >= since
            ),
            default=None,
        )

    left_df = make_df(spark, "key string, since date", left_rows)
    schedule_df = make_df(spark, "key string, day date", schedule)
    joined_df = asof_join_forward(left_df, schedule_df, ["key"], "since", "day")
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, find_next_day(*row)) for row in left_rows],
    )


def test_max_rows_per_key_keeps_ties(spark):
    expected = [
        ("tied", 2),
        ("tied", 2),
        ("unknown", None),
        ("unknown", None),
        (None, 1),
    ]
    df = make_df(
        spark,
        "key string, version int",
        [*expected, ("tied", 1), ("tied", None), (None, 0)],
    )
    assert_same_rows(
        collect_sorted_rows(max_rows_per_key(df, ["key"], col("version"))), expected
    )


def test_lagged_value_is_null_for_missing_day(spark):
    daily_df = make_df(
        spark,
        "day date, total int",
        [(DAY + timedelta(days=offset), offset) for offset in (0, 1, 7)],
    )
    trend_df = with_lagged_values(
        daily_df, [], "day", "total", {"day_before": 1, "week_before": 7}
    )
    assert collect_sorted_rows(trend_df, "total", "day_before", "week_before") == [
        (0, None, None),
        (1, 0, None),
        (7, None, 0),
    ]


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("copy", 1), ("copy", 1), (None, 1), (None, None), ("once", 1)],
    )
    assert collect_sorted_rows(find_duplicate_keys(df, ["key"])) == [
        ("copy", 2, 1),
        (None, 2, 2),
    ]


def test_diff_tables_applies_numeric_tolerance(spark):
    schema = "key string, number double, text string"
    old_rows = [
        ("near", 1.0, "7"),
        ("nan", float("nan"), "a"),
        (None, 1.0, ""),
        ("gone", 1.0, None),
    ]
    new_rows = [
        ("near", 1.05, " 7.0"),
        ("nan", 1.0, "A"),
        (None, 2.0, None),
        ("new", None, "b"),
    ]
    assert collect_sorted_rows(
        diff_tables(
            make_df(spark, schema, old_rows),
            make_df(spark, schema, new_rows),
            ["key"],
            tolerance=0.1,
        )
    ) == [
        ("gone", "number", "removed", "1.0", None),
        ("nan", "text", "modified", "a", "A"),
        ("new", "text", "added", None, "b"),
        (None, "number", "modified", "1.0", "2.0"),
        (None, "text", "removed", "", None),
    ]


def test_diff_tables_keeps_first_row_per_key_and_detects_added_and_dropped_columns(
    spark,
):
    old_df = make_df(
        spark,
        "key string, line int, kept int, dropped string",
        [("A", 2, 1, "x"), ("A", 1, 5, "y")],
    )
    new_df = make_df(
        spark,
        "key string, line int, kept string, added boolean",
        [("A", 7, "5.0", True), ("A", 9, "1", None)],
    )
    assert collect_sorted_rows(
        diff_tables(old_df, new_df, ["key"], first_by=["line"])
    ) == [
        ("A", "added", "added", None, "true"),
        ("A", "dropped", "removed", "y", None),
    ]

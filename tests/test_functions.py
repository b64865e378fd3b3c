"""Tests for column expressions, validated against literal expected values and Python's standard library parsers."""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from tests.support import parse_datetime, make_df, session_settings
from yardlight.errors import ConfigError
from yardlight.functions import casts, freight, text, times


def apply(spark, column_fn, data_types, rows):
    """Evaluate a column function on each row of arguments and return the results in input order."""
    column_names = [f"argument_{index}" for index in range(len(data_types))]
    df = make_df(
        spark,
        ", ".join(map(" ".join, zip(column_names, data_types, strict=True))),
        rows,
    )
    return df.select(column_fn(*map(col, column_names))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, expected, data_type="string"):
    results = apply(spark, column_fn, [data_type], [(value,) for value in expected])
    assert dict(zip(expected, results, strict=True)) == expected


def test_safe_int_accepts_only_integers_in_range(spark):
    invalid = [
        "1.5",
        "",
        "x",
        "+5",
        "2147483648",
        "3\t",
        "3\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
        None,
    ]
    valid = {"12": 12, " -7 ": -7, "007": 7, "-2147483648": -(2**31)}
    assert_maps(spark, casts.safe_int, valid | dict.fromkeys(invalid))


def test_safe_decimal_accepts_only_plain_decimal_notation(spark):
    invalid = ["1e2", "NaN", "inf", ".5", "+1", "1d", "", None]
    assert_maps(
        spark,
        casts.safe_decimal,
        {"2": 2.0, " 2. ": 2.0, "-0.25": -0.25} | dict.fromkeys(invalid),
    )


def test_safe_number_parses_spreadsheet_number_formats(spark):
    valid = {" 7 ": 7.0, "+07": 7.0, "7e0": 7.0, ".5": 0.5, "-2.5E1": -25.0}
    invalid = ["NaN", "Infinity", "1e999", "1,204", "1d", "0x10", "\t4", "", None]
    assert_maps(spark, casts.safe_number, valid | dict.fromkeys(invalid))
    assert_maps(
        spark, casts.whole_number, {"7.0": 7, "7e1": 70, "7.5": None, "1e20": None}
    )


def test_safe_timestamp_requires_complete_valid_timestamp(spark):
    invalid = [
        "2026-02-30 10:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01",
        "2026-3-1 10:00:00",
        "2026",
        "now",
        "",
    ]
    valid = {"2026-03-08 02:30:00": parse_datetime("2026-03-08 02:30")}
    assert_maps(spark, casts.safe_timestamp, valid | dict.fromkeys(invalid))


def test_etas_are_converted_to_utc(spark):
    noon = parse_datetime("2026-03-09 12:00")
    assert_maps(
        spark,
        casts.utc_from_zulu,
        {"2026-03-09T12:00:00Z": noon, "2026-03-09T12:00:00": None},
    )
    offset_cases = {
        "2026-03-09T07:00:00-05:00": noon,
        "2026-03-09T11:30:00-00:30": noon,
        "2026-03-09T12:00:00Z": None,
    }
    assert_maps(spark, casts.utc_from_offset, offset_cases)
    assert_maps(
        spark,
        casts.utc_from_epoch,
        {"1773057600": noon, "1.5": None, str(10**18): None},
    )


@pytest.mark.parametrize(
    "date_format", ["%m/%d/%Y", "%Y-%m-%d", "%d-%b-%y", "%Y-%m-%d %H:%M:%S"]
)
def test_parse_date_matches_strptime(spark, date_format):
    def parse_with_strptime(value):
        try:
            return datetime.strptime(value, date_format).date()
        except ValueError:
            return None

    rng = random.Random(5)
    formatted = [
        f"{datetime(1969, 1, 1) + timedelta(hours=rng.randrange(876_000)):{date_format}}"
        for _ in range(200)
    ]
    mutated = [
        value.replace(rng.choice("0123"), rng.choice(["", "3", "9", "x"]), 1)
        for value in formatted
    ]
    inputs = [*formatted, *mutated, *map(str.upper, formatted), f"{formatted[0]} ", ""]
    assert_maps(
        spark,
        lambda value: casts.parse_date(value, date_format),
        {key: parse_with_strptime(key) for key in inputs},
    )


def test_unsupported_date_directive_raises_config_error(spark):
    with pytest.raises(ConfigError, match="%j"):
        casts.parse_date(lit("2026-068"), "%Y-%j")


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_split_fields_round_trips_csv_records(spark, delimiter):
    rng = random.Random(3)
    alphabet = ["a", " ", '"', ",", "|", "\t", "\\", "é"]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4)]
        for _ in range(200)
    ]
    records.append(['long "field", ' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator="\n").writerows(records)
    lines = [(line, delimiter) for line in buffer.getvalue().splitlines()]
    assert apply(spark, text.split_fields, ["string", "string"], lines) == records


def test_facility_codes_are_trimmed_truncated_and_uppercased(spark):
    cases = {
        " phx2-DOCK": "PHX2",
        "\tatl1\N{NO-BREAK SPACE}": "ATL1",
        "ab": "AB",
        " ": None,
        "": None,
        None: None,
    }
    assert_maps(spark, freight.facility_code, cases)


def test_yard_codes_returns_at_most_two_distinct_codes(spark):
    cases = {
        "A/B": ["A", "B"],
        "A/A": ["A"],
        "A": ["A", ""],
        "A/B/C": ["A", "B"],
        None: None,
    }
    assert_maps(spark, freight.yard_codes, cases)


def test_risk_tier_lower_bounds_are_inclusive(spark):
    cases = {
        None: "Normal",
        -5: "Normal",
        23: "Normal",
        24: "Watch",
        71: "Watch",
        72: "High",
        120: "Critical",
    }
    assert_maps(spark, freight.risk_tier, cases, "int")


def test_inbound_flag_allows_null_reason_and_load_state(spark):
    cases = {
        ("CLOSED", None, None): 1,
        ("NEW", "inbound", "FALSE"): 1,
        ("NEW", "Outbound", "false"): 0,
        ("NEW", "inbound", "TRUE"): 0,
        ("CANCELLED", None, None): 0,
        (None, None, None): 0,
    }
    assert apply(spark, freight.inbound_flag, ["string"] * 3, list(cases)) == list(
        cases.values()
    )


def test_cell_address_uses_a1_notation(spark):
    cases = {1: "A3", 26: "Z3", 28: "AB3", 702: "ZZ3", 703: "AAA3", 16384: "XFD3"}
    assert_maps(
        spark, lambda column: text.cell_address(lit(3), column), cases, "bigint"
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    def compute_durations(start, end):
        duration_fns = (
            times.hour_boundaries,
            times.second_boundaries,
            freight.dwell_hours,
        )
        return array(*(duration_fn(start, end) for duration_fn in duration_fns))

    cases = {
        (parse_datetime("2026-03-01 10:59"), parse_datetime("2026-03-01 11:01")): [
            1,
            120,
            0.03,
        ],
        (
            parse_datetime("2026-03-01 10:00:00.9"),
            parse_datetime("2026-03-01 10:00:01.1"),
        ): [0, 1, 0.0],
        (parse_datetime("2026-03-01 10:00:18"), parse_datetime("2026-03-01 10:00")): [
            0,
            -18,
            -0.01,
        ],
        (parse_datetime("2026-03-08 01:30"), parse_datetime("2026-03-08 02:30")): [
            1,
            3600,
            1.0,
        ],
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(
            spark, compute_durations, ["timestamp_ntz"] * 2, list(cases)
        ) == list(cases.values())
        assert_maps(
            spark,
            times.hour_start,
            {parse_datetime("2026-03-08 02:30"): parse_datetime("2026-03-08 02:00")},
            "timestamp_ntz",
        )
        assert_maps(
            spark,
            times.week_start,
            {parse_datetime("2026-01-04 23:59"): date(2025, 12, 29)},
            "timestamp_ntz",
        )

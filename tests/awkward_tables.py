"""Generate source tables from small pools of edge-case values to force duplicates, ties and key collisions.

All data is synthetic, including the deliberately corrupted files.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_landed_file
from yardlight.config.carriers import FEED_FIELDS, load_carriers
from yardlight.config.clock import EXTRACT_TIME

FACILITIES = [
    "AAA1",
    "BBB2",
    "CCC3",
    "DDD4",
    "EEE5",
    "aaa1",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "",
    None,
]
SHARED_YARDS = [
    "AAA1/BBB2",
    "AAA1/AAA1",
    "CCC3/",
    "/DDD4",
    "EEE5/CCC3/AAA1",
    "X/EEE5",
    "/",
]
TRAILERS = [*(f"T{number}" for number in range(12)), "C", "BC", "TBD", "", None]
VISITS = [*(f"V{number}" for number in range(70)), "", None]
APPOINTMENTS = [*(f"A{number}" for number in range(25)), "", None]
LOADS = [*(f"L{number}" for number in range(12)), "", None]
CARRIERS = [
    "CARRIER_A",
    "CARRIER_B",
    "CARRIER_C",
    "CARRIER_D",
    "CARRIER_E",
    "carrier_a",
]
STATUSES = [
    "NEW",
    "SCHEDULED",
    "ARRIVED",
    "CHECKED_IN",
    "CLOSED",
    "DEFECT",
    "CANCELLED",
    "new",
    None,
]
NUMBERS = [
    "7",
    " 7 ",
    "07",
    "7.0",
    "7e0",
    "+3",
    "-2.5",
    ".5",
    "5.",
    "0",
    "1,204",
    "NaN",
    "inf",
    "1d",
    "\t4",
    "",
    None,
]
TIME_TEXTS = [
    "2026-03-01 10:00:00",
    "2026-03-02 23:59:59",
    "2026-03-08 02:30:00",
    "2026-02-30 10:00:00",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00:60",
    "2026-03-01",
    "2026-03-01T10:00:00",
    "2026-3-1 10:00:00",
    " 2026-03-01 10:00:00",
    "2026-03-01 10:00:00\n",
    "",
    None,
]
DATE_TEXTS = {
    "CARRIER_A": [
        "03/09/2026",
        "3/9/2026",
        "02/29/2024",
        "02/30/2026",
        "03/09/26",
        " 03/09/2026",
        "2026-03-09",
    ],
    "CARRIER_B": [
        "2026-03-09",
        "2026-3-9",
        "2019-12-31",
        "2026-13-01",
        "2026-03-09 ",
        "2026-03-09 08:00:00",
        "46006",
    ],
    "CARRIER_C": [
        "09-Mar-26",
        "9-MAR-26",
        "29-feb-72",
        "31-Dec-68",
        "01-Jan-69",
        "09-March-26",
        "09-Mrz-26",
    ],
    "CARRIER_D": [
        "2026-03-08 02:30:00",
        "2026-3-9 8:3:0",
        "2026-03-01 23:59:59",
        "2026-03-09 24:00:00",
        "2026-03-09",
    ],
}
ETAS = {
    "CARRIER_A": [
        "2026-03-09T14:30:00Z",
        "2026-03-08T02:30:00Z",
        "2026-02-30T14:30:00Z",
        "2026-03-09T14:30:00",
        "soon",
    ],
    "CARRIER_B": [1772715300, 1772937000, 0, -5, 1.5, 10**18, "soon", True],
    "CARRIER_E": [
        "2026-03-09T09:30:00-05:00",
        "2026-03-08T02:30:00+05:30",
        "2026-03-09T00:10:00-00:30",
        "2026-03-09T09:30:00Z",
    ],
}

JOB_NAMES = ["job", "Job", "other", "", None]
SQL_FRAGMENTS = """
    FROM t1 a|join "T2" AS b|from t3 a|From #temp c|JOIN s."t4"|from|join|as|t5|;|;|,|(|)|)|WITH t3 AS (|, t5 as(
    insert into t6|DELETE FROM t1|update t7|truncate table t8|create table #temp|create table t9|is distinct from t2
    extract(day from t2|a.units|b.Units|a.other|b.a.units|a.|count(|SUM (|avg(|avg(greatest(0,|dwell|distinct|row_number
    ::numeric|: : NUMERIC(|x.active_vrid =|= active_vrid|checkin_time|interval '1 Year'|dateadd(year, -1,|é|-- from t0
    /*|*/|/* ; */|'from t0; it''s'|'|\N{KELVIN SIGN}
""".strip().replace("\n    ", "|").split("|")

# Boundary values for time-based rules: window bounds, DST transitions, year rollover and the staleness threshold.
BOUNDARY_TIMESTAMPS = [
    EXTRACT_TIME,
    EXTRACT_TIME - timedelta(days=8),
    EXTRACT_TIME - timedelta(days=3),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 10),
    datetime(2025, 11, 2, 8, 45),
    datetime(2025, 11, 2, 9, 15),
    datetime(2025, 12, 15, 6),
    datetime(2025, 12, 29),
    datetime(2025, 3, 12, 20, 30),
]


class RandomDataGenerator(random.Random):
    def day(self):
        return date(2026, 3, 1) + timedelta(days=self.randrange(13))

    def time(self):
        if self.random() < 0.2:
            timestamp = self.choice(BOUNDARY_TIMESTAMPS)
        else:
            seconds = self.choice(
                [0, 18, 6 * 3600, 18 * 3600, 86399, self.randrange(86400)]
            )
            timestamp = datetime.combine(self.day(), datetime.min.time()) + timedelta(
                seconds=seconds
            )
        return timestamp + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 500_000])
        )

    def or_null(self, value):
        return None if self.random() < 0.07 else value

    def rows(self, count, **columns):
        """Generate rows from each column's value pool or callable, then append some duplicates."""
        records = [
            {
                name: pool() if callable(pool) else self.choice(pool)
                for name, pool in columns.items()
            }
            for _ in range(count)
        ]
        return records + self.choices(records, k=count // 8)

    def delimited(self, header, generate_value, delimiter):
        """Generate delimited text that may have ragged rows and reordered, missing or duplicate columns."""
        names = [
            name for name in self.sample(header, len(header)) if self.random() > 0.06
        ]
        names += self.choice([[], ["remark"], header[:1]])
        lines = [names]
        for _ in range(self.randrange(9)):
            cells = [generate_value(name) for name in names]
            lines += self.choice(
                [
                    [cells],
                    [cells],
                    [cells, cells],
                    [cells[:3]],
                    [[*cells, "extra"]],
                    [[], cells],
                ]
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = self.choice(["\n", "\r\n"])
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=line_ending
        ).writerows(lines)
        return self.choice(
            [buffer.getvalue(), buffer.getvalue().removesuffix(line_ending)]
        )

    def json(self, value):
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        malformed = [
            text[:-2],
            f"{text} x",
            f"{text}]",
            text * 2,
            f"{text},{text}",
            f'{{"items":{text}}}',
            "7",
            "",
            None,
        ]
        return (
            self.choice([*malformed, text.replace('"', "'")])
            if self.random() < 0.2
            else text
        )


def _generate_feed_file(dice):
    sender = dice.choice(list(DATE_TEXTS))
    feed = load_carriers().feeds[sender]
    codes = [
        "AAA1",
        " bbb2\t",
        "ccc3-DOCK",
        "\N{NO-BREAK SPACE}straße",
        "ab  c",
        " ",
        "",
    ]
    pools = {
        "load": ["L1", "L2", " L3\N{NO-BREAK SPACE}", "\N{EM SPACE}L4", 'L"5"', ""],
        "trailer": ["T1", "T2\t", ""],
        "pickup": DATE_TEXTS[sender][:3] * 3 + DATE_TEXTS[sender] + [""],
        "delivery": [""] * 12 + DATE_TEXTS[sender],
        "next_run": ["", "", " ", "R1"],
    }
    column_pools = {
        feed.headers[field]: pools.get(field, codes) for field in FEED_FIELDS
    }
    remarks = ['said "hold", then|left\t', "back\\slash"]
    body = dice.delimited(
        list(column_pools),
        lambda name: dice.choice(column_pools.get(name, remarks)),
        feed.delimiter,
    )
    preamble = dice.choice(
        [
            "",
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}",
            f'Report on {feed.headers["load"]}\n\n"a, b"\r\n',
        ]
    )
    return (
        "feed",
        dice.choice([sender] * 9 + ["CARRIER_F"]),
        dice.choice([preamble + body] * 12 + ["", None]),
    )


def _generate_poll_response(dice):
    sender = dice.choice(list(ETAS))
    fields = load_carriers().polls[sender].fields
    pools = {
        "shipment_id": LOADS[:-1] * 4 + [None],
        "status": ["A", 'é "b"', None],
        "eta": [*ETAS[sender], None],
    }
    records = []
    for _ in range(dice.randrange(6)):
        record = {"notes": ["x", {"id": 1}]}
        for name, path in dice.sample(list(fields.items()), len(fields)):
            parent_key, _, key = path.rpartition(".")
            if name == "shipment_id" or dice.random() > 0.1:
                parent = record.setdefault(parent_key, {}) if parent_key else record
                parent[key] = dice.choice(pools.get(name, FACILITIES))
        if dice.random() < 0.1:
            record["lane"] = dice.choice([None, "unknown", 5])
        records.append(
            dice.choice([None, 7, "text", [record], {}])
            if dice.random() < 0.04
            else record
        )
    return "api", dice.choice([sender] * 9 + ["CARRIER_F"]), dice.json(records)


def _generate_dashboard_export(dice):
    names = [
        "facility",
        "forecast_p50",
        "weeks_from_now",
        "push_delay",
        "facility",
        None,
    ]
    header = dice.sample(names, dice.randrange(7))
    cells = [
        0,
        0,
        0,
        0,
        0.0,
        -0.0,
        "0",
        1,
        2.5,
        -1,
        "3.5",
        " 2 ",
        "n/a",
        "",
        None,
        False,
        "AAA1",
    ]
    rows = [
        dice.choices(cells, k=dice.choice([0, 2, 6, 6, 6]))
        for _ in range(dice.choice([0, 3, 50]))
    ]
    table = dice.choice(
        [[header, *rows]] * 9 + [[], [header, None], [header, *rows, 5], [{}]]
    )
    return (
        "dashboard",
        dice.choice(["forecast", "delay", "scheduling"]),
        dice.json(table),
    )


def _generate_shift_report(dice, day):
    start, new, resolved = (dice.randrange(4) for _ in range(3))
    metrics = {
        "SOS": start,
        "New": new,
        "Resolved": resolved,
        "EOS": start + new - resolved + (dice.random() < 0.15),
    }
    days = [str(day), f"{day} 00:00:00"]

    def fuzz_value(value):
        return dice.choice([value, str(value), value * 1.1, value or None, value or ""])

    rows = [
        ["W", "Cases", metric, dice.choice(days), fuzz_value(value)]
        for metric, value in metrics.items()
    ]
    for _ in range(dice.randrange(5)):
        other_day = dice.choice(
            [*days, str(day - timedelta(days=1)), "2026-3-9", "2026-02-30", None]
        )
        value = dice.choice(
            [3, -1.9, "1.5", " 4", "+4", "n/a", True, [1], 2**53 + 1, None]
        )
        row = [
            dice.choice(["W", 7, None]),
            dice.choice(["Cases", "Yard", None]),
            dice.choice(["SOS", "sos", None]),
        ]
        rows.insert(dice.randrange(len(rows) + 1), [*row, other_day, value])
    table = dice.choice([rows] * 12 + [[], rows[1:], [*rows, ["short"]], [*rows, None]])
    return "shift", dice.choice(["east", "west"]), dice.json(table)


def _generate_metric_upload(dice):
    header = [
        "week",
        "year",
        "grain",
        "node",
        "facility_type",
        "site_rank",
        "is_top_20",
        "avg_metric",
        "item_count",
    ]
    body = dice.delimited(
        header, lambda _: dice.choice([*NUMBERS, "1e999", "1e20", 'a "b"']), ","
    )
    return (
        "metric",
        "uploader",
        dice.choice([body] * 9 + [f"\n{body}", f" {body}", "", None]),
    )


def _generate_landed_files(dice):
    for file_id in dice.sample(range(10_000), 400):
        landed_at = dice.time()
        generate_file = dice.choice(
            [
                _generate_feed_file,
                _generate_poll_response,
                _generate_dashboard_export,
                _generate_metric_upload,
                lambda dice, day=landed_at.date(): _generate_shift_report(dice, day),
            ]
        )
        channel, sender, body = generate_file(dice)
        status = (
            dice.choice([200] * 12 + [399, 400, 503, None])
            if channel == "api"
            else None
        )
        yield make_landed_file(
            file_id,
            channel,
            sender,
            body,
            landed_at,
            file_name=f"f{dice.randrange(250)}",
            http_status=status,
        )


def _generate_case_events(dice):
    events = []
    for event_id in dice.sample(range(1000), 300):
        event_time = dice.time()
        events.append(
            {
                "event_id": event_id,
                "case_id": dice.choice([0, dice.randrange(25)]),
                "queue_name": dice.choice(
                    ["Queue A", "Queue B", "Queue C", "queue a", None]
                ),
                "facility_code": dice.choice(["AAA1", None]),
                "event_type": dice.choice(
                    [
                        "OPENED",
                        "REOPENED",
                        "RESOLVED",
                        "RESOLVED",
                        "COMMENT",
                        "opened",
                        None,
                    ]
                ),
                "event_time": dice.or_null(event_time),
                "recorded_at": event_time
                + timedelta(hours=dice.choice([0, 0, 12, 100, -30])),
            }
        )
    return events + dice.choices(events, k=40)


def _generate_metric_rows(dice):
    for report_id in range(7):
        weeks = dice.sample(
            ["1", "01", "2.0", " 3 ", "4", "5e0", "51", "52", "2.5", "n/a", None],
            report_id + 1,
        )
        for export_no in dice.sample(range(12), dice.randrange(1, 4)):
            lines = dice.rows(
                dice.choice([3, 150]),
                week=weeks,
                year=["2026", "2026", "2026.0", "2025", None],
                grain=[
                    "site",
                    "site",
                    "site",
                    "Site",
                    "network",
                    "NETWORK",
                    "region",
                    None,
                ],
                node=["Overall"] * 6
                + ["overall", None, *(f"S{number}" for number in range(30))],
                facility_type=["Sort", "", None],
                site_rank=["1", "2", "2.0", "20", "21", "0", "1.5", None],
                is_top_20=["1", "1.0000000001", "0"],
                avg_metric=NUMBERS,
                item_count=NUMBERS,
            )
            for line_no, line in zip(
                dice.sample(range(1000), len(lines)), lines, strict=True
            ):
                yield {
                    "report_id": report_id,
                    "export_no": export_no,
                    "line_no": line_no,
                    **line,
                }


def _generate_workbook_cells(dice):
    nan, infinity = float("nan"), float("inf")
    values = [
        ("5", 5.0),
        ("5", None),
        ("5.0", 5.0),
        ("5.0000000001", 5 + 1e-10),
        ("5.1", 5.1),
        ("nan", nan),
    ]
    values += [
        ("inf", infinity),
        ("True", 1.0),
        ("a", None),
        ("A", None),
        ("", None),
        (None, None),
        (None, 5.0),
    ]
    for workbook_id in range(8):
        for edition in ("old", "new", "draft"):
            for sheet_name in dice.sample(["Raw", "raw", "Summary"], dice.randrange(4)):
                for col_no in dice.sample(
                    [1, 26, 27, 28, 52, 702, 703, 16384, 2**63 - 1], dice.choice([1, 8])
                ):
                    for row_no in (1, 2):
                        text, number = dice.choice(values)
                        sheet_key = {
                            "workbook_id": workbook_id,
                            "edition": edition,
                            "sheet_name": sheet_name,
                        }
                        yield {
                            **sheet_key,
                            "row_no": row_no,
                            "col_no": col_no,
                            "cell_text": text,
                            "cell_number": number,
                        }


def _generate_sql_script(dice):
    """Concatenate SQL fragments in random order to fuzz combinations of adjacent tokens."""
    fragments = dice.choices(SQL_FRAGMENTS, k=dice.randrange(30))
    return dice.or_null(
        "".join(
            fragment + dice.choice([" ", " ", " ", "\r\n", "\N{EM SPACE}", ""])
            for fragment in fragments
        )
    )


def write_edge_case_tables(warehouse, seed):
    """Populate every source table with edge-case data and return the warehouse."""
    rng = RandomDataGenerator(seed)

    def time_or_null():
        return rng.or_null(rng.time())

    def day_or_null():
        return rng.or_null(rng.day())

    events = rng.rows(
        500,
        equipment_visit_id=VISITS,
        equipment_number=["T1"] * 6 + ["T2", "", None],
        event_type=["CHECK_IN"] * 3
        + ["LOCATION_AUDIT"] * 2
        + ["CHECK_OUT", "REMOVE_EQUIPMENT", "check_in", None],
        event_time=time_or_null,
        region_id=[1] * 8 + [2, None],
        facility_code=FACILITIES,
    )
    delays = [timedelta(0)] * 6 + [
        timedelta(days=3),
        timedelta(days=8),
        timedelta(days=8, microseconds=1),
    ]
    latest_day = datetime(2026, 3, 12 + seed % 2)
    last_update = latest_day + timedelta(hours=21)
    tables = {
        "yard_gate_events": [
            {
                **event,
                "received_at": (event["event_time"] or EXTRACT_TIME)
                + rng.choice(delays),
            }
            for event in events
        ],
        "yard_snapshot_raw": rng.rows(
            600,
            appointment_id=[*APPOINTMENTS, *[None] * 8, "unknown"],
            yard_building_codes=FACILITIES + SHARED_YARDS,
            equipment_id=TRAILERS,
            is_empty=["false", "false", "true", "TRUE", "", None],
            visit_reason=["INBOUND", "INBOUND", "Outbound", " outbound", None],
            updated_timestamp=lambda: rng.or_null(
                min(rng.choice([rng.time(), latest_day]), last_update)
            ),
            owner=["A", "AB", "Z", "", None],
            operator=["A", "", None],
            location_code=["DOOR-1", "SLIP-2", None],
            equipment_visit_id=VISITS,
            asset_type=["TRAILER", "Reefer trailer", None, "CONTAINER", ""],
        ),
        "inbound_appointments": rng.rows(
            160,
            appointment_id=APPOINTMENTS,
            record_version=[
                "2",
                "2.0",
                " 2 ",
                "2.",
                "9",
                "10",
                "-0",
                "0",
                "-1",
                "1e2",
                "+11",
                "12\n",
                "NaN",
                "",
                None,
            ],
            facility_code=FACILITIES,
            carrier_code=[*CARRIERS, None],
            trailer_id=TRAILERS,
            status=STATUSES,
            unit_count=[
                "12",
                " -7 ",
                "007",
                "2147483647",
                "2147483648",
                "-2147483648",
                "+5",
                "1.5",
                "3\t",
                "",
                None,
            ],
            creation_datetime=TIME_TEXTS,
            arrival_datetime=TIME_TEXTS,
            scheduled_datetime=time_or_null,
            checkin_datetime=time_or_null,
        ),
        "facility_nodes": rng.rows(
            25,
            node_code=FACILITIES,
            node_group=["SORT", "HUB", None],
            scope=["US", "US", "CA", "us", None],
            snapshot_date=[date(2026, 3, 1), date(2026, 3, 10), None],
            region_id=[1, 1, 1, 2, None],
        ),
        "appointments_hourly": rng.rows(
            20,
            facility_code=FACILITIES,
            facility_type=["Sort", None],
            facility_region=["East", "", None],
            country=["US", "US", "CA", "USA", None],
            slot_hour=time_or_null,
            dock_slots=[0, 1, 2, None],
        ),
        "load_summary": rng.rows(
            40,
            shipment_id=[*LOADS[4:], *["other"] * 10],
            final_destination=["AAA1", "ZZZ9", "", None, None, None],
            account_type=["TRANSFER", "VENDOR", None],
            unit_count=[5, None],
            active_vrid=[*(f"R{number}" for number in range(25)), "", None],
            next_vrid=[*(f"R{number}" for number in range(25)), "", None, None, None],
        ),
        "carrier_dwell_raw": rng.rows(
            250,
            load_id=LOADS,
            carrier_code=CARRIERS,
            trailer_id=["T1"] * 5 + TRAILERS,
            origin_facility=FACILITIES,
            raw_destination=["AAA1", "BBB2", "RELAY", "", None, None, None],
            next_facility=["CCC3", "LOT", None, None],
            pickup_date=day_or_null,
            delivery_date=day_or_null,
            current_stage=["AT_DESTINATION", "AT_DESTINATION", "IN_TRANSIT", None],
            load_date=lambda: rng.choice([rng.day(), EXTRACT_TIME.date()]),
        ),
        "landed_files": _generate_landed_files(rng),
        "case_events": _generate_case_events(rng),
        "metric_rows": _generate_metric_rows(rng),
        "workbook_cells": _generate_workbook_cells(rng),
        "lineage_edges": rng.rows(
            45,
            upstream_table=[
                *(f"t{number}" for number in range(25)),
                "yard_snapshot_raw",
                "",
                None,
            ],
            downstream_table=[*(f"t{number}" for number in range(25)), "", None],
            job_name=JOB_NAMES[1:],
        ),
        "job_scripts": [
            {
                "script_id": n,
                "job_name": rng.choice(JOB_NAMES),
                "sql_text": _generate_sql_script(rng),
            }
            for n in range(300)
        ],
        "table_registry": rng.rows(
            12,
            table_name=["t1", "T1", "T2", "t3", "t6", " t7", None],
            is_snapshot=[True, False, None],
            column_names=[["UNITS"], ["id", None], [], None],
        ),
    }
    for name, rows in tables.items():
        warehouse.add(name, rows)
    return warehouse

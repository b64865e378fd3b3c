"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_seconds`` convert their input using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These functions use subtraction instead, so
their results do not depend on the session time zone.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    explode,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    trunc,
    unix_micros,
    when,
)

UNIX_EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def day_start(day: Column) -> Column:
    """Return midnight at the start of a date."""
    return day.cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(to_date(time)) + make_dt_interval(hours=hour(time))


def week_start(time: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_date(time), "week")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date in the inclusive range, or no rows if ``end_date`` is before ``start_date``."""
    return explode(
        when(lit(start_date <= end_date), sequence(lit(start_date), lit(end_date)))
    )


def _to_whole_seconds(time: Column) -> Column:
    return (time - timestamp_ntz_literal(datetime.min)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed hours, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_HOUR


def second_boundaries(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed, e.g. one from 0.9 s to 1.1 s."""
    return _to_whole_seconds(end) - _to_whole_seconds(start)


def hour_boundaries(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed, e.g. one from 10:59 to 11:01."""
    return floor(_to_whole_seconds(end) / SECONDS_PER_HOUR) - floor(
        _to_whole_seconds(start) / SECONDS_PER_HOUR
    )


def utc_to_local(time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), time)


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(UNIX_EPOCH) + unix_micros(instant) * lit(
        timedelta.resolution
    )


def descending_time_key(time: Column) -> Column:
    """Return a latest-first sort key, for use ahead of the tie-breakers in a ``min(struct(...))``."""
    return (timestamp_ntz_literal(UNIX_EPOCH) - time).alias("recency")


def in_date_range(
    time: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown. A bound of None is open-ended."""
    lower_bound = datetime.combine(start_date or date.min, datetime.min.time())
    upper_bound = datetime.combine(end_date or date.max, datetime.max.time())
    return time.between(
        timestamp_ntz_literal(lower_bound), timestamp_ntz_literal(upper_bound)
    )


def is_on_any_date(time: Column, dates: Iterable[date]) -> Column:
    """Check whether a timestamp falls on any of ``dates``, using one :func:`in_date_range` per contiguous range."""

    def in_any_range(ranges: list[tuple[date, date]]) -> Column:
        mid = len(ranges) // 2
        return (
            in_any_range(ranges[:mid]) | in_any_range(ranges[mid:])
            if mid
            else in_date_range(time, *ranges[0])
        )

    ranges = []
    for day in sorted(set(dates)):
        is_consecutive = ranges and (day - ranges[-1][1]).days == 1
        ranges.append((ranges.pop()[0] if is_consecutive else day, day))
    return in_any_range(ranges) if ranges else lit(False)

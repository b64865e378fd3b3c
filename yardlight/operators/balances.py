"""Point-in-time inventory balances from a log of arrivals and departures.

Joining every stay to every instant it covers multiplies the row count by the stay duration. Instead, each
arrival and departure is counted once, in its own period, and the balance is a running sum over the periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    stack,
    to_date,
    when,
)

from yardlight.functions.times import day_start, week_start


@dataclass(frozen=True)
class Shifts:
    """Daily periods from ``start`` (exclusive) to ``end`` (inclusive), both given as offsets from midnight."""

    first: date
    last: date
    start: timedelta
    end: timedelta
    days_apart = 1

    def period_of(self, timestamp: Column) -> Column:
        """Return the date of the first shift that ends at or after ``timestamp``."""
        return date_add(to_date(timestamp - lit(self.end + timedelta.resolution)), 1)

    def covers(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` falls within its assigned shift rather than in the gap before it."""
        return timestamp > day_start(self.period_of(timestamp)) + lit(self.start)


@dataclass(frozen=True)
class Weeks:
    """Weekly periods from Monday (inclusive) to the next Monday (exclusive)."""

    first: date
    last: date
    days_apart = 7

    @classmethod
    def spanning(cls, first: date, last: date) -> "Weeks":
        """Return the weeks that cover the dates from ``first`` to ``last``."""
        return cls(
            first - timedelta(days=first.weekday()),
            last - timedelta(days=last.weekday()),
        )

    def period_of(self, timestamp: Column) -> Column:
        """Return the Monday of the week containing ``timestamp``."""
        return week_start(timestamp)

    def covers(self, timestamp: Column) -> Column:
        """Return true for any non-null ``timestamp``, since there are no gaps between weeks."""
        return timestamp.isNotNull()


def spans_to_movements(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Unpivot each span into an arrival at ``start`` and a departure at ``end``, dropping null timestamps."""
    events = spans.select(
        "*",
        stack(lit(2), col(start), lit(1), col(end), lit(-1)).alias("time", "change"),
    )
    return events.filter(isnotnull("time"))


def compute_period_balances(
    movements: DataFrame, keys: Sequence[str], periods: Shifts | Weeks
) -> DataFrame:
    """Compute ``opening``, ``arrived``, ``departed`` and ``closing`` for every key and ``period``, including zeros.

    ``movements`` has the columns ``time`` and ``change``: 1 for an arrival, -1 for a departure, or 0 to include
    a key that may have neither.
    """
    time = col("time")
    change = col("change")
    period = col("period")
    range_start = lit(periods.first)
    range_stop = lit(periods.last + timedelta(days=periods.days_apart))

    with_period = movements.withColumns(
        {"period": periods.period_of(time), "_inside": periods.covers(time)}
    )
    in_period = col("_inside") & (period >= range_start)
    period_totals = with_period.groupBy(
        *keys, greatest(range_start, least(period, range_stop)).alias("_active")
    ).agg(
        count_if(in_period & (change > 0)).alias("_arrived"),
        count_if(in_period & (change < 0)).alias("_departed"),
        F.sum(change).alias("_net"),
    )

    # Gap filling: each active period generates the empty periods after it, and a key's first also those before it.
    window = Window.partitionBy(*keys).orderBy("_active")
    active_period = col("_active")
    spans = period_totals.withColumns(
        {
            "_stock": F.sum("_net").over(window),
            "_from": when(
                lag(active_period).over(window).isNull(), range_start
            ).otherwise(active_period),
            "_until": coalesce(lead(active_period).over(window), range_stop),
        }
    ).filter(col("_from") < col("_until"))
    step = lit(timedelta(days=periods.days_apart))
    filled = spans.withColumn(
        "period", explode(sequence("_from", date_sub("_until", 1), step))
    )

    arrived = when(period == active_period, col("_arrived")).otherwise(0)
    departed = when(period == active_period, col("_departed")).otherwise(0)
    closing = when(period >= active_period, col("_stock")).otherwise(0)
    return filled.select(
        *keys,
        period,
        (closing - arrived + departed).alias("opening"),
        arrived.alias("arrived"),
        departed.alias("departed"),
        closing.alias("closing"),
    )

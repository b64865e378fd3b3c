"""Forecast weekly arrivals per facility top-down, as the facility's share of the network trend.

Weekly counts for a single facility are too noisy to estimate growth, so the trend is fitted on network totals.
Shares are estimated over many weeks, which makes them more stable than a single week's count.
"""

from collections.abc import Mapping
from datetime import date, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    to_date,
    when,
)

from yardlight.config.clock import (
    EXTRACT_TIME,
    HOLDOUT_WEEKS,
    HISTORY_START,
    get_holdout_start,
)
from yardlight.functions.times import in_date_range
from yardlight.plans.yard.visits import CHECK_IN, build_facility_stays, is_event_type
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

HORIZON_WEEKS = 4
# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.9


def project_network(weekly_totals: Mapping[int, int]) -> list[float]:
    """Forecast network arrivals from week 0 onward by fitting an exponential trend to earlier weekly totals."""
    weeks = np.array(list(weekly_totals))
    counts = np.array(list(weekly_totals.values()), dtype=float)
    weights = counts * WEEKLY_DECAY ** (weeks.max() - weeks)
    slope = (
        np.polyfit(weeks, np.log(counts), 1, w=np.sqrt(weights))[0]
        if len(weekly_totals) > 1
        else 0.0
    )
    intercept = np.average(np.log(counts) - slope * weeks, weights=weights)
    return np.exp(intercept + slope * np.arange(HORIZON_WEEKS)).tolist()


def forecast_arrivals(
    events: DataFrame, start_date: date, origin: date, holdout_weeks: int
) -> DataFrame:
    """Forecast median weekly arrivals from ``origin`` onward, training on check-ins from ``start_date`` until then.

    The first ``holdout_weeks`` forecast weeks also include the ``actual`` count.
    """
    week, arrivals = col("week"), col("count")
    visits = build_facility_stays(events.filter(is_event_type(CHECK_IN))).filter(
        in_date_range(col("checkin_time"), start_date, None)
    )
    weeks_after_origin = floor(datediff(to_date("checkin_time"), lit(origin)) / 7)
    weekly_counts = materialize(
        visits.groupBy("facility_code", weeks_after_origin.alias("week")).count()
    )

    # Safe to collect: there is only one row per calendar week.
    network_totals = dict(
        weekly_counts.filter(week < 0).groupBy("week").sum("count").collect()
    )
    weighted_total = sum(
        total * WEEKLY_DECAY**-week_offset
        for week_offset, total in network_totals.items()
    )
    scale_factors = (
        [forecast / weighted_total for forecast in project_network(network_totals)]
        if network_totals
        else [0.0]
    )

    actuals = [
        F.sum(when(week == week_offset, arrivals).otherwise(0))
        for week_offset in range(holdout_weeks)
    ]
    facility_totals = weekly_counts.groupBy("facility_code").agg(
        F.sum(when(week < 0, arrivals * F.pow(lit(WEEKLY_DECAY), -week))).alias(
            "weighted"
        ),
        array(*actuals).cast("array<bigint>").alias("actuals"),
    )
    facility_weeks = facility_totals.filter(isnotnull("weighted")).select(
        "*", posexplode(lit(scale_factors)).alias("weeks_from_now", "per_unit")
    )
    # Approximate the Poisson median as floor(mean + 1/3).
    median = floor(col("weighted") * col("per_unit") + 1 / 3).cast("double")
    actual = get("actuals", "weeks_from_now")
    return facility_weeks.select(
        "facility_code",
        "weeks_from_now",
        median.alias("forecast_p50"),
        actual.alias("actual"),
    )


def facility_arrival_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    first_date: date = HISTORY_START,
    held_back_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Forecast four weeks of arrivals per facility, starting with the holdout weeks used for backtesting."""
    events = read_table(spark, data_dir, "yard_gate_events")
    return forecast_arrivals(
        events, first_date, get_holdout_start(as_of, held_back_weeks), held_back_weeks
    )

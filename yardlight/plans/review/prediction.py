"""Predict long trailer stays from features available at check-in.

The model is additive in log odds: a network-wide baseline plus one effect each for facility, fleet and
weekday. Fitting requires a single aggregation, regardless of the length of the history.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    exp,
    lit,
    log,
    regexp_replace,
    to_date,
    upper,
)

from yardlight.config.clock import EXTRACT_TIME, HOLDOUT_WEEKS, get_holdout_start
from yardlight.functions.freight import RISK_TIERS
from yardlight.functions.times import timestamp_ntz_literal, in_date_range
from yardlight.operators.joins import lookup_join
from yardlight.plans.yard.visits import build_facility_stays, is_stale
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

LONG_STAY_THRESHOLD = timedelta(hours=RISK_TIERS["High"])
FEATURES = ("facility_code", "fleet", "weekday")
# Pseudo-count for additive smoothing: shrinks the rates of rare feature values towards the network base rate.
PRIOR_VISITS = 10


def build_stay_features(events: DataFrame) -> DataFrame:
    """Return visits with their features and the ``long_stay`` label, which is also true for visits with no check-out."""
    is_short_stay = col("checkout_time") < col("checkin_time") + lit(
        LONG_STAY_THRESHOLD
    )
    return build_facility_stays(events, "equipment_number").withColumns(
        {
            "fleet": upper(
                regexp_replace(coalesce("equipment_number", lit("")), "[0-9]+", "")
            ),
            "weekday": dayofweek(to_date("checkin_time")).cast("string"),
            "long_stay": ~is_short_stay.eqNullSafe(True),
        }
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def fit_long_stays(events: DataFrame, cutoff: datetime) -> tuple[float, DataFrame]:
    """Fit on events before ``cutoff`` and return the network base rate and each feature value's log-odds ``effect``.

    Visits that began less than ``LONG_STAY_THRESHOLD`` before the cutoff are excluded, as their labels may be censored.
    """
    training_visits = build_stay_features(
        events.filter(col("event_time") < timestamp_ntz_literal(cutoff))
    ).filter(
        (col("checkin_time") <= timestamp_ntz_literal(cutoff - LONG_STAY_THRESHOLD))
        & ~is_stale(cutoff)
    )
    counts = materialize(
        training_visits.unpivot("long_stay", list(FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(count_if("long_stay").alias("long"), count("*").alias("visits"))
    )
    long_stay_count, visit_count = (
        counts.filter(col("feature") == FEATURES[0])
        .agg(F.sum("long"), F.sum("visits"))
        .first()
    )
    base_rate = ((long_stay_count or 0) + 1) / ((visit_count or 0) + 2)
    smoothed_rate = (col("long") + PRIOR_VISITS * base_rate) / (
        col("visits") + PRIOR_VISITS
    )
    return base_rate, counts.select(
        "feature",
        "value",
        (_log_odds(smoothed_rate) - _log_odds(lit(base_rate))).alias("effect"),
    )


def predict_long_stays(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Train on earlier events and predict long-stay ``probability`` for check-ins from ``start_date`` to ``end_date``."""
    base_rate, effects = fit_long_stays(events, datetime.combine(start_date, time.min))
    scored = build_stay_features(events).filter(
        in_date_range(col("checkin_time"), start_date, end_date)
    )
    log_odds = _log_odds(lit(base_rate))
    for feature in FEATURES:
        feature_effects = (
            effects.filter(col("feature") == feature)
            .select("value", "effect")
            .toDF(feature, f"{feature}_effect")
        )
        scored = lookup_join(scored, feature_effects, [feature])
        log_odds += coalesce(f"{feature}_effect", lit(0.0))
    probability = 1 / (1 + exp(-log_odds))
    return scored.select(
        "equipment_visit_id",
        "facility_code",
        "long_stay",
        probability.alias("probability"),
    )


def long_dwell_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    held_back_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Predict stays of three days or more for the holdout weeks, or for the current week if there is no holdout."""
    start_date = get_holdout_start(as_of, held_back_weeks)
    end_date = start_date + timedelta(weeks=max(held_back_weeks, 1), days=-1)
    return predict_long_stays(
        read_table(spark, data_dir, "yard_gate_events"), start_date, end_date
    )

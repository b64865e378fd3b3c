"""Attribute check-in delays to facility and carrier effects."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, get, isnotnull, lit

from yardlight.functions.times import hours_between
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

FACTORS = ("facility", "carrier")
# The features are collinear. Minimal regularization selects a unique solution with negligible effect on the fit.
SOLVER_PARAMS = {"regParam": 1e-11, "tol": 1e-14, "maxIter": 10_000}


def aggregate_pair_delays(appointment_versions: DataFrame) -> DataFrame:
    """Return the number of distinct check-ins and their mean delay per facility and carrier."""
    appointments = appointment_versions.select(
        "appointment_id",
        "facility_code",
        "carrier_code",
        "scheduled_datetime",
        "checkin_datetime",
    )
    delay_hours = hours_between(col("scheduled_datetime"), col("checkin_datetime"))
    return (
        appointments.filter(isnotnull("checkin_datetime"))
        .dropna()
        .distinct()
        .groupBy("facility_code", "carrier_code")
        .agg(
            count("*").alias("observations"), avg(delay_hours).alias("mean_delay_hours")
        )
    )


def _with_fitted_effects(pair_delays: DataFrame) -> DataFrame:
    """Add a least-squares coefficient per factor; each is identifiable only up to an additive constant."""
    label_columns, index_columns, one_hot_columns = (
        [f"{factor}_{suffix}" for factor in FACTORS]
        for suffix in ("label", "index", "flags")
    )
    # Prefix the codes because they may be empty, and feature names must not be.
    labelled = pair_delays.withColumns(
        {f"{name}_label": concat(lit(f"{name} "), f"{name}_code") for name in FACTORS}
    )
    indexer = StringIndexer(
        inputCols=label_columns, outputCols=index_columns, handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns)
    assembler = VectorAssembler(inputCols=one_hot_columns, outputCol="features")
    regression = LinearRegression(
        labelCol="mean_delay_hours", weightCol="observations", **SOLVER_PARAMS
    )
    model = Pipeline(stages=[indexer, encoder, assembler, regression]).fit(labelled)

    coefficients = model.stages[-1].coefficients.toArray()
    carrier_count = len(model.stages[0].labelsArray[-1])
    carrier_effect = get(
        lit(coefficients[-carrier_count:]), col("carrier_index").cast("int")
    )
    return model.transform(labelled).select(
        *pair_delays.columns,
        (col("prediction") - carrier_effect).alias("facility"),
        carrier_effect.alias("carrier"),
    )


def attribute_delays(appointment_versions: DataFrame) -> DataFrame:
    """Fit delay = mean + facility effect + carrier effect, with each effect averaging zero over all check-ins.

    Fitting the facility-carrier means weighted by count is equivalent to fitting individual check-ins, so the
    regression needs only one row per pair.
    """
    pair_delays = materialize(aggregate_pair_delays(appointment_versions))
    if pair_delays.isEmpty():
        fitted = pair_delays.withColumns(dict.fromkeys(FACTORS, lit(0.0)))
    else:
        fitted = _with_fitted_effects(pair_delays)
    weight = col("observations")
    means = fitted.agg(
        *(
            (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
            for name in ("mean_delay_hours", *FACTORS)
        )
    ).first()
    effects = {
        f"{factor}_effect_hours": col(factor) - means[factor] for factor in FACTORS
    }
    fitted_delay = sum(effects.values(), lit(means["mean_delay_hours"]))
    return fitted.withColumns({**effects, "fitted_delay_hours": fitted_delay}).drop(
        *FACTORS
    )


def arrival_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose check-in delays into facility and carrier effects for the delay dashboard."""
    return attribute_delays(read_table(spark, data_dir, "inbound_appointments"))

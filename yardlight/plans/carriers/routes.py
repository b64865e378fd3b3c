"""Resolve multi-stop routes, where a load moves through a chain of vehicle runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from yardlight.functions.branching import first_match
from yardlight.operators.graphs import find_chain_ends
from yardlight.sources.warehouse import read_table


def find_final_runs(summaries: DataFrame) -> DataFrame:
    """Return the final run on each run's route, using the smallest ``next_vrid`` when rows conflict."""
    successors = (
        summaries.filter(isnotnull("active_vrid"))
        .groupBy("active_vrid")
        .agg(F.min("next_vrid"))
    )
    outcome = first_match(
        [(isnull("last"), "cycle"), (col("dangling"), "dangling")], "complete"
    )
    return find_chain_ends(successors).select(
        col("node").alias("active_vrid"),
        col("last").alias("final_vrid"),
        col("steps").cast("int").alias("legs_remaining"),
        outcome.alias("outcome"),
    )


def multi_stop_final_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each active vehicle run to the final run of its route, for use as a join key."""
    return find_final_runs(read_table(spark, data_dir, "load_summary"))

"""Downstream impact analysis, and reconciliation of the recorded lineage against job SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    lower,
    transform,
)

from yardlight.functions.branching import first_match, evaluate_once
from yardlight.functions.sql_text import (
    split_statements,
    extract_table_reads,
    written_tables,
)
from yardlight.operators.comparison import compare_row_presence
from yardlight.operators.graphs import reachable_from, shortest_paths
from yardlight.operators.joins import lookup_join
from yardlight.session import materialize
from yardlight.sources.warehouse import read_table

EDGE_COLUMNS = ["upstream_table", "downstream_table"]


def count_downstream_tables(lineage: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the tables that each job writes or transitively feeds.

    Intended for a small set of ``jobs``. Jobs that write no table are omitted.
    """
    outputs = lookup_join(
        lineage, jobs.select("job_name").distinct(), ["job_name"], "left_semi"
    )
    reachable = reachable_from(
        lineage.select(*EDGE_COLUMNS), outputs.select("job_name", "downstream_table")
    )
    return reachable.groupBy(col("origin").alias("job_name")).agg(
        count("*").alias("tables_reached")
    )


def count_all_downstream_tables(lineage: DataFrame) -> DataFrame:
    """Compute :func:`count_downstream_tables` for all jobs, sharing one transitive closure as traversals overlap."""
    outputs = (
        lineage.select("job_name", col("downstream_table").alias("source"))
        .dropna()
        .distinct()
    )
    downstream = (
        shortest_paths(lineage.select(*EDGE_COLUMNS))
        .join(outputs, "source")
        .select("job_name", "target")
    )
    return (
        downstream.union(outputs)
        .groupBy("job_name")
        .agg(count_distinct("target").alias("tables_reached"))
    )


def extract_edges(scripts: DataFrame) -> DataFrame:
    """Return an edge from every table a script reads to every table it writes, covering lineage via temp tables."""

    def flatten_distinct(tables: Column) -> Column:
        return array_distinct(flatten(tables))

    reads = flatten_distinct(
        transform(
            "statements", lambda statement: extract_table_reads(statement)["table_name"]
        )
    )
    return (
        scripts.select(
            "job_name",
            evaluate_once(split_statements(col("sql_text"))).alias("statements"),
        )
        .withColumn(
            "written",
            evaluate_once(flatten_distinct(transform("statements", written_tables))),
        )
        .withColumn("upstream_table", explode(reads))
        .select(
            "job_name", "upstream_table", explode("written").alias("downstream_table")
        )
    )


def reconcile_edges(extracted: DataFrame, recorded: DataFrame) -> DataFrame:
    """Return each job's extracted and recorded edges with a reconciliation status.

    A recorded-only edge is obsolete if any other edge was extracted from the job's SQL, and unverified otherwise.
    """
    recorded = recorded.select(
        "job_name", *(lower(name).alias(name) for name in EDGE_COLUMNS)
    )
    edges = materialize(compare_row_presence(extracted.dropna(), recorded.dropna()))
    is_extracted = col("in_left")
    is_recorded = col("in_right")
    parsed_jobs = (
        edges.filter(is_extracted)
        .select("job_name", lit(True).alias("has_found"))
        .distinct()
    )
    status_rules = [
        (is_extracted & is_recorded, "confirmed"),
        (is_extracted, "unrecorded"),
        (col("has_found"), "obsolete"),
    ]
    status = first_match(status_rules, "unverified")
    return lookup_join(edges, parsed_jobs, ["job_name"]).select(
        "job_name", *EDGE_COLUMNS, status.alias("status")
    )


def lineage_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every table's direct and transitive downstream tables, with the minimum number of hops to each."""
    edges = read_table(spark, data_dir, "lineage_edges").select(*EDGE_COLUMNS)
    return shortest_paths(edges).toDF("changed_table", "affected_table", "hops")


def lineage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lineage from job SQL and reconcile it with the recorded lineage to find undocumented consumers."""
    extracted = extract_edges(read_table(spark, data_dir, "job_scripts"))
    return reconcile_edges(extracted, read_table(spark, data_dir, "lineage_edges"))

"""Static analysis of warehouse job SQL: table usage and validation against the schema registry.

Scripts are read as text and never executed. Each is parsed in the task that reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    bool_or,
    col,
    collect_set,
    create_map,
    explode,
    explode_outer,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    substring_index,
    transform,
    when,
)

from yardlight.functions.branching import evaluate_once
from yardlight.functions.sql_text import (
    extract_qualified_names,
    split_statements,
    extract_table_reads,
    written_tables,
)
from yardlight.operators.joins import lookup_join
from yardlight.sources.warehouse import read_table

STATEMENT_KEY = ["script_id", "statement_no"]


def parse_statements(scripts: DataFrame) -> DataFrame:
    """Split scripts into one row per statement, numbered from 1, with its ``job_name``, ``text`` and ``reads``."""
    statements = scripts.select(
        "script_id", "job_name", posexplode(split_statements(col("sql_text")))
    )
    return statements.select(
        "script_id",
        (col("pos") + 1).alias("statement_no"),
        "job_name",
        col("col").alias("text"),
        evaluate_once(extract_table_reads(col("col"))).alias("reads"),
    )


def extract_table_usage(scripts: DataFrame) -> DataFrame:
    """Return one row per statement, table and ``access`` type (read or write)."""
    tables_by_access = create_map(
        lit("read"),
        array_distinct("reads.table_name"),
        lit("write"),
        written_tables(col("text")),
    )
    access_df = parse_statements(scripts).select(
        *STATEMENT_KEY, "job_name", explode(tables_by_access).alias("access", "tables")
    )
    return access_df.select(
        *STATEMENT_KEY, explode("tables").alias("table_name"), "access", "job_name"
    )


def get_registered_tables(registry: DataFrame) -> DataFrame:
    """Merge registry entries per table, lowercasing names: all their ``columns``, and whether any is a snapshot."""
    entries = registry.select(
        lower("table_name").alias("table_name"),
        "is_snapshot",
        explode_outer("column_names"),
    )
    return entries.groupBy("table_name").agg(
        collect_set(lower("col")).alias("columns"),
        bool_or("is_snapshot").alias("is_snapshot"),
    )


def find_schema_mismatches(scripts: DataFrame, registry: DataFrame) -> DataFrame:
    """Find referenced tables and columns that are missing from the registry.

    A column is only checked if it is qualified by an alias that resolves to exactly one table.
    """
    table, reads = col("table_name"), col("reads")
    unambiguous_aliases = array_except(
        F.filter(reads, lambda read: read["table_name"] == table)["alias"],
        F.filter(reads, lambda read: read["table_name"] != table)["alias"],
    )
    column_refs = F.filter(
        "names", lambda name: array_contains("aliases", substring_index(name, ".", 1))
    )
    usage_df = (
        parse_statements(scripts)
        .withColumn("names", evaluate_once(extract_qualified_names(col("text"))))
        .withColumn(
            "table_name",
            explode(array_union(reads["table_name"], written_tables(col("text")))),
        )
        .withColumn("aliases", evaluate_once(unambiguous_aliases))
        .withColumn(
            "used", transform(column_refs, lambda name: substring_index(name, ".", -1))
        )
    )
    is_unknown_table = isnull("columns")
    unknown_columns = when(is_unknown_table, array(lit(None))).when(
        size("columns") > 0, array_except("used", "columns")
    )
    return lookup_join(
        usage_df, get_registered_tables(registry), ["table_name"]
    ).select(
        *STATEMENT_KEY,
        table,
        explode(unknown_columns).alias("column_name"),
        when(is_unknown_table, "unknown_table")
        .otherwise("unknown_column")
        .alias("finding"),
        "job_name",
    )


def job_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every job's SQL into statements, and index the tables that each statement reads and writes."""
    return extract_table_usage(read_table(spark, data_dir, "job_scripts"))


def job_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and columns in job SQL that are missing from the schema registry, before the jobs run."""
    return find_schema_mismatches(
        read_table(spark, data_dir, "job_scripts"),
        read_table(spark, data_dir, "table_registry"),
    )

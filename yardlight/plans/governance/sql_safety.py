"""Lint SQL for anti-patterns that are known to produce incorrect freight metrics."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    lower,
    row_number,
    when,
)

from yardlight.config.sql_rules import SqlRule, load_sql_rules
from yardlight.functions.sql_text import IDENTIFIER_PATTERN, extract_call_arguments
from yardlight.operators.joins import lookup_join
from yardlight.plans.governance.lineage import count_all_downstream_tables
from yardlight.plans.governance.scripts import STATEMENT_KEY, parse_statements
from yardlight.session import materialize
from yardlight.sources.literals import create_literal_df
from yardlight.sources.schemas import SCHEMAS, SNAPSHOT_SOURCES
from yardlight.sources.warehouse import read_table, table_exists


def _violates_rule(rule: SqlRule, statement: Column) -> Column:
    def has_violation(text: Column) -> Column:
        pattern_checks = [
            text.rlike(pattern.replace("NAME", IDENTIFIER_PATTERN))
            for pattern in rule.signs
        ]
        missing_fix_checks = (
            [~text.rlike(rule.remedy.replace("NAME", IDENTIFIER_PATTERN))]
            if rule.remedy
            else []
        )
        return reduce(
            lambda left, right: left & right, pattern_checks + missing_fix_checks
        )

    return (
        exists(extract_call_arguments(statement, rule.within), has_violation)
        if rule.within
        else has_violation(statement)
    )


def find_rule_violations(
    scripts: DataFrame, registry: DataFrame, rules: Sequence[SqlRule]
) -> DataFrame:
    """Return one row per statement and violated ``rule``, with the statement's ``job_name``."""
    violated_rules = array_compact(
        array(*(when(_violates_rule(rule, col("text")), rule.name) for rule in rules))
    )
    is_snapshot_rule = col("rule").isin(
        [rule.name for rule in rules if rule.reads_snapshot]
    )
    candidates = (
        parse_statements(scripts)
        .withColumn("rule", explode(violated_rules))
        .withColumn(
            "table_name", explode_outer(when(is_snapshot_rule, col("reads.table_name")))
        )
    )
    snapshots = registry.filter("is_snapshot").select(
        lower("table_name").alias("table_name"), "is_snapshot"
    )
    violations = lookup_join(candidates, snapshots.distinct(), ["table_name"]).filter(
        ~is_snapshot_rule | col("is_snapshot")
    )
    return violations.select(*STATEMENT_KEY, "rule", "job_name").distinct()


def rank_by_downstream_impact(findings: DataFrame, lineage: DataFrame) -> DataFrame:
    """Add the downstream table count of each finding's job and its dense rank, in descending order.

    The unpartitioned window ranks only the distinct counts. These fit in a single task, because n distinct
    counts require about n * n / 2 downstream tables summed over all jobs.
    """
    findings = materialize(findings)
    jobs = findings.select("job_name").distinct()
    impact = materialize(
        jobs.join(count_all_downstream_tables(lineage), "job_name", "left").fillna(
            {"tables_reached": 0}
        )
    )
    rank_window = Window.orderBy(desc("tables_reached"))
    ranks = (
        impact.select("tables_reached")
        .distinct()
        .withColumn("reach_rank", row_number().over(rank_window))
    )
    return lookup_join(
        findings,
        lookup_join(impact, ranks, ["tables_reached"]),
        ["job_name"],
        nulls_match=True,
    )


def find_hazards(
    spark: SparkSession, data_dir: str, queries: Sequence[str | None]
) -> list[list[str]]:
    """Check a small batch of queries against the built-in rules and return the suggested corrections for each."""
    if table_exists(spark, data_dir, "table_registry"):
        registry = read_table(spark, data_dir, "table_registry")
    else:
        registry = create_literal_df(
            spark,
            [(name, True, None) for name in SNAPSHOT_SOURCES],
            SCHEMAS["table_registry"],
        )
    scripts = create_literal_df(
        spark,
        [(index, None, sql) for index, sql in enumerate(queries)],
        SCHEMAS["job_scripts"],
    )
    rules = load_sql_rules()
    violations = set(
        find_rule_violations(scripts, registry, rules)
        .select("script_id", "rule")
        .collect()
    )
    return [
        [rule.correction for rule in rules if (index, rule.name) in violations]
        for index in range(len(queries))
    ]


def run_read_only_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run a query, preserving its row order. The SQL is parenthesized so that mutating statements fail to parse."""
    without_semicolon = re.sub(r";\s*(--[^\n]*\s*)*\Z", "", sql)
    return spark.sql(f"(\n{without_semicolon}\n)")


def job_sql_audit(
    spark: SparkSession, data_dir: str, *, config: str | None = None
) -> DataFrame:
    """Check every job's SQL for known anti-patterns and rank the findings by downstream table count."""
    scripts, registry = (
        read_table(spark, data_dir, name) for name in ("job_scripts", "table_registry")
    )
    findings = find_rule_violations(scripts, registry, load_sql_rules(config))
    return rank_by_downstream_impact(
        findings, read_table(spark, data_dir, "lineage_edges")
    )

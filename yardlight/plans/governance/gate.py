"""Governance gate that evaluates a proposed job change before and after running its new query.

Each phase produces four scores from 0 to 1:

================  ====================================  ==========================================
score             before                                after
================  ====================================  ==========================================
schema_match      share of columns kept with same type  unchanged
sql_safety        1 minus 0.25 per hazard               unchanged
completeness      share of healthy source tables        share of current keys in the new result
grain_integrity   1 if all key columns are present      distinct keys per row of the new result
================  ====================================  ==========================================
"""

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from yardlight.config.changes import QueryChange, load_change
from yardlight.config.clock import EXTRACT_TIME
from yardlight.config.tables import MonitoredTable, load_registry
from yardlight.errors import (
    QUERY_ERRORS,
    DataQualityError,
    ConfigError,
    get_error_message,
)
from yardlight.plans.governance.health import check_tables
from yardlight.plans.governance.lineage import count_downstream_tables
from yardlight.plans.governance.sql_safety import find_hazards, run_read_only_query
from yardlight.sources.literals import create_literal_df
from yardlight.sources.schemas import SCHEMAS
from yardlight.sources.warehouse import references_table, read_table, register_views

HAZARD_PENALTY = 0.25
# Thresholds apply to the lowest score. Changes that affect downstream tables must meet a stricter threshold.
BLOCK_THRESHOLD = 0.5
PROCEED_THRESHOLD = 0.9
PROCEED_WITH_CONSUMERS_THRESHOLD = 0.995

MAX_CONCURRENT_CHANGES = 8
VERDICT_SCHEMA = """
    change_id bigint, job_name string, phase string, schema_match double, sql_safety double, completeness double,
    grain_integrity double, confidence double, affected_tables bigint, verdict string, findings string"""


class Scores(NamedTuple):
    """Scores and findings for one phase. The defaults represent a query that fails planning or execution."""

    phase: str
    findings: Sequence[str]
    schema_match: float = 0.0
    sql_safety: float = 0.0
    completeness: float = 0.0
    grain_integrity: float = 0.0


def _key_columns(change: QueryChange) -> list[str]:
    return [name.lower() for name in change.key_columns or () if name]


def _source_tables(sql: str | None) -> list[str]:
    return [name for name in SCHEMAS if references_table(sql or "", name)]


def score_pre_run(
    change: QueryChange,
    current: DataFrame,
    proposed: DataFrame,
    hazards: Sequence[str],
    health: Mapping[str, str],
) -> Scores:
    """Score the proposed query on its SQL text, schema and source table health, without running it."""
    proposed_types = {name.lower(): dtype for name, dtype in proposed.dtypes}
    sources = _source_tables(change.proposed_sql)
    schema_issues = [
        f"drops or retypes the column {name}"
        for name, dtype in current.dtypes
        if proposed_types.get(name.lower()) != dtype
    ]
    health_issues = [
        f"{name} is {health[name]}" for name in sources if health[name] != "ok"
    ]
    key_issues = [
        f"lacks the key column {name}"
        for name in _key_columns(change)
        if name not in proposed_types
    ]
    key_issues = key_issues if _key_columns(change) else ["names no key"]
    return Scores(
        "before",
        [*schema_issues, *hazards, *key_issues, *health_issues],
        schema_match=1 - len(schema_issues) / len(current.columns),
        sql_safety=max(0.0, 1 - HAZARD_PENALTY * len(hazards)),
        completeness=1 - len(health_issues) / max(len(sources), 1),
        grain_integrity=0.0 if key_issues else 1.0,
    )


def score_post_run(
    change: QueryChange, current: DataFrame, proposed: DataFrame, pre_run_scores: Scores
) -> Scores:
    """Run both queries and compare their keys to score completeness and grain integrity."""
    old, new = col("old"), col("new")
    key = struct(*(col(name).cast("string") for name in _key_columns(change))).alias(
        "key"
    )
    (
        old_key_count,
        new_key_count,
        new_row_count,
        missing_key_count,
        duplicate_key_count,
    ) = (
        current.select(key, lit(False).alias("is_new"))
        .union(proposed.select(key, lit(True)))
        .groupBy("key")
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
        .agg(
            count_if(old > 0),
            count_if(new > 0),
            F.sum(new),
            count_if(new == 0),
            count_if(new > 1),
        )
        .first()
    )
    key_issues = [
        f"{verb} {count} keys"
        for verb, count in (
            ("loses", missing_key_count),
            ("repeats", duplicate_key_count),
        )
        if count
    ]
    return pre_run_scores._replace(
        phase="after",
        findings=[*pre_run_scores.findings, *key_issues],
        completeness=1 - missing_key_count / max(old_key_count, 1),
        grain_integrity=new_key_count / new_row_count if new_row_count else 1.0,
    )


def score_change(
    spark: SparkSession,
    change: QueryChange,
    hazards: Sequence[str],
    health: Mapping[str, str],
) -> Iterator[Scores]:
    """Yield the pre-run scores, then the post-run scores unless the change is already blocked."""
    phase = "before"
    try:
        current, proposed = (
            run_read_only_query(spark, sql or "")
            for sql in (change.current_sql, change.proposed_sql)
        )
        yield (
            pre_run_scores := score_pre_run(change, current, proposed, hazards, health)
        )
        if decide_verdict(pre_run_scores, has_consumers=False) != "BLOCKED":
            phase = "after"
            yield score_post_run(change, current, proposed, pre_run_scores)
    except QUERY_ERRORS as error:
        yield Scores(phase, get_error_message(error).splitlines()[:1])


def decide_verdict(scores: Scores, has_consumers: bool) -> str:
    """Return PROCEED, REVIEW_REQUIRED or BLOCKED based on the lowest score."""
    _, _, *values = scores
    if min(values) < BLOCK_THRESHOLD:
        return "BLOCKED"
    threshold = PROCEED_WITH_CONSUMERS_THRESHOLD if has_consumers else PROCEED_THRESHOLD
    return "PROCEED" if min(values) >= threshold else "REVIEW_REQUIRED"


def evaluate_changes(
    spark: SparkSession, data_dir: str, changes: Sequence[QueryChange], as_of: datetime
) -> DataFrame:
    """Return a verdict for each change and phase, with the mean score as ``confidence``.

    ``affected_tables`` counts the job's output tables in the lineage and all tables downstream of them. The traversal
    takes many small steps, so it runs concurrently with the changes' queries, which also run in parallel.
    """
    jobs = create_literal_df(
        spark, [(change.job_name,) for change in changes], "job_name string"
    )
    monitored_tables = {table.name: table for table in load_registry()}
    sources = {
        monitored_tables.get(name, MonitoredTable(name))
        for change in changes
        for name in _source_tables(change.proposed_sql)
    }

    def count_affected_tables() -> dict[str, int]:
        return dict(
            count_downstream_tables(
                read_table(spark, data_dir, "lineage_edges"), jobs
            ).collect()
        )

    def collect_scores(change: QueryChange, hazards: Sequence[str]) -> list[Scores]:
        return list(score_change(spark, change, hazards, health))

    with ThreadPoolExecutor(MAX_CONCURRENT_CHANGES) as pool:
        lineage_future = pool.submit(
            inheritable_thread_target(spark)(count_affected_tables)
        )
        register_views(
            spark,
            data_dir,
            " ".join(
                f"{change.current_sql} {change.proposed_sql}" for change in changes
            ),
        )
        health = dict(
            check_tables(spark, data_dir, sources, as_of.date())
            .select("table_name", "status")
            .collect()
        )
        hazards = find_hazards(
            spark, data_dir, [change.proposed_sql for change in changes]
        )
        score_futures = [
            pool.submit(inheritable_thread_target(spark)(collect_scores), *args)
            for args in zip(changes, hazards)
        ]

    rows = []
    for change, score_future in zip(changes, score_futures, strict=True):
        affected_count = lineage_future.result().get(change.job_name, 0)
        for scores in score_future.result():
            phase, findings, *values = scores
            outcome = (
                sum(values) / len(values),
                affected_count,
                decide_verdict(scores, affected_count > 0),
                "; ".join(findings),
            )
            rows.append((change.change_id, change.job_name, phase, *values, *outcome))
    return create_literal_df(spark, rows, VERDICT_SCHEMA)


def read_pending_changes(
    spark: SparkSession, data_dir: str, change_id: int | None
) -> list[QueryChange]:
    """Read all changes from ``job_changes``, or only the one matching ``change_id``.

    Rows are collected to the driver: they are hand-written, so few, and Spark needs their SQL text to plan the queries.
    """
    pending_df = read_table(spark, data_dir, "job_changes")
    rows = (
        pending_df.collect()
        if change_id is None
        else pending_df.filter(col("change_id") == change_id).collect()
    )
    if change_id is not None and not rows:
        raise ConfigError(f"no change has the id {change_id}")
    return [QueryChange(**row.asDict()) for row in rows]


def change_governance_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    change_id: int | None = None,
    config: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score the pending changes in ``job_changes`` before and after running them, and return their verdicts.

    ``change_id`` selects one pending change, while ``config`` loads a change from a config file instead. If ``strict``,
    a blocked change raises ``DataQualityError``.
    """
    changes = (
        [load_change(config)]
        if config
        else read_pending_changes(spark, data_dir, change_id)
    )
    verdicts = evaluate_changes(spark, data_dir, changes, as_of)
    if strict and (blocked := verdicts.filter(col("verdict") == "BLOCKED").first()):
        raise DataQualityError(
            f"{blocked['job_name']}: blocked {blocked['phase']} the run: {blocked['findings']}"
        )
    return verdicts

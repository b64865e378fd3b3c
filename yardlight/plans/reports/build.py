"""Build the sections of all reports in a single batch."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from yardlight.config.reports import RankedSection, Report, RollupSection, load_report
from yardlight.functions.text import fill_template
from yardlight.operators.ranking import first_per_key
from yardlight.plans.reports.exports import read_exports
from yardlight.plans.reports.rollups import (
    in_grain,
    in_total,
    top_nodes,
    aggregate_by_node,
    compute_node_values,
    period_key,
    require_columns,
    share_of,
    get_display_periods,
    total_of,
)
from yardlight.session import materialize, resolve_output_folder
from yardlight.sinks.table import Table

log = logging.getLogger(__name__)


def _rollup_rows(
    periods: DataFrame, section: RollupSection, report: Report
) -> DataFrame:
    node = lit(section.total.node)
    value = share_of(total_of(section.total, report), section.denominator, report)
    return periods.withColumns(
        {"position": lit(0), "node": node, "label": node, "value": value}
    )


def _ranked_rows(
    aggregates: DataFrame, periods: DataFrame, section: RankedSection, report: Report
) -> DataFrame:
    """Rank nodes by the latest period, then look up each top node's value in every displayed period."""
    join_keys = period_key(report)
    latest = aggregates.join(
        periods.filter(col("recency") == 1), join_keys, "left_semi"
    )
    if report.rank_column:
        ranked = latest.filter(
            in_grain(section.grain)
            & isnotnull("node")
            & col("rank").between(1, section.top_n)
        )
        top_ranked = first_per_key(
            ranked, [*join_keys, "rank"], ["first_line"]
        ).withColumnRenamed("rank", "position")
    else:
        top_ranked = top_nodes(latest, section, report)
    label = fill_template(
        section.label_format,
        {name: col("first_line")[name] for name in report.label_columns},
    )
    rows = top_ranked.select("report_id", "position", "node", label.alias("label"))
    cells = rows.join(periods, "report_id").join(
        compute_node_values(aggregates, section, report), [*join_keys, "node"], "left"
    )
    return cells.withColumn(
        "value", share_of(coalesce("value", lit(0.0)), section.denominator, report)
    )


def build_sections(aggregates: DataFrame, report: Report) -> DataFrame:
    """Return one row per report, section, position and displayed period.

    The period columns and ``node`` are lookup keys; ``header`` and ``label`` are for display only.
    """
    periods = materialize(get_display_periods(aggregates, report))

    def build_section_rows(section: RollupSection | RankedSection) -> DataFrame:
        if isinstance(section, RollupSection):
            rows = _rollup_rows(periods, section, report)
        else:
            rows = _ranked_rows(aggregates, periods, section, report)
        section_name = lit(section.name).alias("section")
        return rows.select(
            "report_id",
            section_name,
            "position",
            *report.period,
            "header",
            "node",
            "label",
            "value",
        )

    return reduce(DataFrame.union, map(build_section_rows, report.sections))


def check_completeness(
    aggregates: DataFrame, section_rows: DataFrame, report: Report
) -> DataFrame:
    """Set ``warning`` for each report section that has matching source rows but no non-zero values."""

    def count_source_rows(section: RollupSection | RankedSection) -> Column:
        in_section = (
            in_total(section.total)
            if isinstance(section, RollupSection)
            else in_grain(section.grain)
        )
        row_count = F.sum(when(in_section, col("lines")).otherwise(0))
        return struct(
            lit(section.name).alias("section"), row_count.alias("source_rows")
        )

    source_counts = aggregates.groupBy("report_id").agg(
        inline(array(*map(count_source_rows, report.sections)))
    )
    value_counts = section_rows.groupBy("report_id", "section").agg(
        count_if(col("value") != 0).alias("filled_values")
    )
    return (
        source_counts.join(value_counts, ["report_id", "section"], "left")
        .fillna(0, "filled_values")
        .withColumn("warning", (col("source_rows") > 0) & (col("filled_values") == 0))
    )


def publish_report(export_rows: DataFrame, report: Report, path: str) -> DataFrame:
    """Validate an export's columns, then write the report to ``path`` and its blank sections to ``<path>_warnings``."""
    aggregates = aggregate_by_node(export_rows, report)
    section_rows = Table(export_rows.sparkSession, path).replace(
        build_sections(aggregates, report)
    )
    warnings_table = Table(export_rows.sparkSession, f"{path}_warnings")
    if warning_count := warnings_table.replace(
        check_completeness(aggregates, section_rows, report).filter("warning")
    ).count():
        log.warning(
            "%d sections have source rows but no values; see %s",
            warning_count,
            warnings_table.path,
        )
    return section_rows


def metric_report_build(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    csv: str | None = None,
    output: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Weekly: write every report's configured sections to ``report`` and any warnings to ``report_warnings``.

    ``validate_only`` validates the export's columns and returns its row count without writing anything.
    """
    report = load_report(config)
    export_rows = read_exports(spark, data_dir, csv)
    if validate_only:
        require_columns(export_rows, report)
        return export_rows.agg(count("*").alias("row_count"))
    return publish_report(
        export_rows, report, f"{resolve_output_folder(spark, output)}/report"
    )


def metric_completeness_check(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Flag report sections that are blank even though the export has matching rows."""
    report = load_report(config)
    aggregates = aggregate_by_node(read_exports(spark, data_dir, csv), report)
    return check_completeness(aggregates, build_sections(aggregates, report), report)

"""Metric aggregates by node and period, with pivoted and ranked views."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    lower,
    row_number,
    struct,
    try_divide,
    when,
)

from yardlight.config.reports import RankedSection, Report, MetricTotal, load_report
from yardlight.errors import DataQualityError, ConfigError
from yardlight.functions.casts import safe_number, whole_number
from yardlight.functions.text import fill_template, equals_ignore_case
from yardlight.operators.joins import lookup_join
from yardlight.operators.ranking import top_per_key
from yardlight.plans.reports.exports import read_exports
from yardlight.session import materialize


def require_columns(export_rows: DataFrame, report: Report) -> None:
    """Raise ``DataQualityError`` if the export is missing a column required by the report configuration."""
    if missing := [
        name for name in report.required_columns if name not in export_rows.columns
    ]:
        raise DataQualityError(f"the export lacks the columns {', '.join(missing)}")


def period_key(report: Report) -> list[str]:
    """Return the key columns that identify a report and period."""
    return ["report_id", *report.period]


def sum_or_zero(value: Column) -> Column:
    """Sum ``value``, returning 0 if there are no non-null values, like a spreadsheet ``SUM``."""
    return coalesce(F.sum(value), lit(0.0))


def in_grain(grain: str) -> Column:
    """Return a predicate matching the :func:`aggregate_by_node` rows at ``grain``."""
    return col("grain") == grain.lower()


def in_total(total: MetricTotal) -> Column:
    """Return a predicate matching the :func:`aggregate_by_node` rows that contribute to ``total``."""
    return in_grain(total.grain) & equals_ignore_case(col("node"), total.node)


def total_of(total: MetricTotal, report: Report) -> Column:
    """Extract the value of ``total`` from a :func:`compute_period_totals` row."""
    return col("totals")[report.totals.index(total)]


def share_of(value: Column, denominator: MetricTotal | None, report: Report) -> Column:
    """Divide ``value`` by its period's total (null if the total is 0), or return it as is without a denominator."""
    return try_divide(value, total_of(denominator, report)) if denominator else value


def aggregate_by_node(export_rows: DataFrame, report: Report) -> DataFrame:
    """Aggregate the export in a single scan by period, lowercased grain, node, source ``rank`` and label columns.

    Each row holds the metric sums, the source row count in ``lines``, and the label columns in ``first_line``.
    Rows with an unparseable period are kept with a null period.
    """
    require_columns(export_rows, report)
    rank = (
        whole_number(col(report.rank_column))
        if report.rank_column
        else lit(None).cast("int")
    )
    label_aliases = {name: f"_label_{name}" for name in report.label_columns}
    aggregates = export_rows.groupBy(
        "report_id",
        *(whole_number(col(name)).alias(name) for name in report.period),
        lower("grain").alias("grain"),
        "node",
        rank.alias("rank"),
        *(col(name).alias(alias) for name, alias in label_aliases.items()),
    ).agg(
        count("*").alias("lines"),
        F.min("line_no").alias("line_no"),
        *(
            sum_or_zero(safe_number(col(metric))).alias(metric)
            for metric in report.metrics
        ),
    )
    first_line = struct(
        "line_no", *(col(alias).alias(name) for name, alias in label_aliases.items())
    )
    return materialize(aggregates).withColumn("first_line", first_line)


def compute_period_totals(aggregates: DataFrame, report: Report) -> DataFrame:
    """Return one row per report and period with its ``header`` and the configured ``totals``."""
    totals = array(
        *(
            sum_or_zero(when(in_total(total), col(total.metric)))
            for total in report.totals
        )
    )
    header_fields = {
        "value": col(report.period_column),
        **{name: col(name) for name in report.period},
    }
    return (
        aggregates.dropna(subset=report.period)
        .groupBy(*period_key(report))
        .agg(totals.alias("totals"))
        .withColumn("header", fill_template(report.header_format, header_fields))
    )


def get_display_periods(aggregates: DataFrame, report: Report) -> DataFrame:
    """Return :func:`compute_period_totals` for each report's latest periods, ranked by ``recency`` (1 is the latest)."""
    newest_first = [desc(name) for name in report.period]
    return top_per_key(
        compute_period_totals(aggregates, report),
        ["report_id"],
        newest_first,
        report.period_count,
        "recency",
    )


def compute_node_values(
    aggregates: DataFrame, section: RankedSection, report: Report
) -> DataFrame:
    """Sum the section's metric into ``value`` for each period and non-null node at the section's grain."""
    nodes = aggregates.filter(in_grain(section.grain)).dropna(
        subset=["node", *report.period]
    )
    return nodes.groupBy(*period_key(report), "node").agg(
        F.sum(section.metric).alias("value"), F.min("first_line").alias("first_line")
    )


def top_nodes(
    aggregates: DataFrame, section: RankedSection, report: Report
) -> DataFrame:
    """Return the top N :func:`compute_node_values` rows per period, with their rank in ``position``."""
    return top_per_key(
        compute_node_values(aggregates, section, report),
        period_key(report),
        [desc("value"), "node"],
        section.top_n,
    )


def pivot_periods(aggregates: DataFrame, report: Report) -> DataFrame:
    """Pivot to one row per grain, node and metric, with the displayed periods as columns, oldest first.

    Period columns are named by position, so reports with different periods share one query plan and schema.
    """
    report_window = Window.partitionBy("report_id").orderBy(desc("recency"))
    all_periods_window = report_window.rowsBetween(
        -report.period_count, report.period_count
    )
    period_slots = get_display_periods(aggregates, report).select(
        *period_key(report),
        row_number().over(report_window).alias("slot"),
        count("*").over(all_periods_window).alias("slots"),
        array_join(collect_list("header").over(all_periods_window), ",").alias(
            "headers"
        ),
    )
    with_slots = lookup_join(
        aggregates.dropna(subset=["grain", "node"]),
        period_slots,
        period_key(report),
        "inner",
    )
    row_key = ["report_id", "grain", "node"]
    return (
        with_slots.unpivot(
            [*row_key, "headers", "slots", "slot"],
            list(report.metrics),
            "metric",
            "value",
        )
        .groupBy(*row_key, "metric", "headers")
        .agg(
            *(
                when(
                    F.max("slots") >= slot,
                    sum_or_zero(when(col("slot") == slot, col("value"))),
                ).alias(f"period_{slot}")
                for slot in range(1, report.period_count + 1)
            )
        )
    )


def top_shares(
    aggregates: DataFrame, section: RankedSection, report: Report
) -> DataFrame:
    """Return the top N nodes per period with their share of the section's denominator."""
    top_ranked = top_nodes(aggregates, section, report).join(
        compute_period_totals(aggregates, report), period_key(report)
    )
    share = (
        share_of(col("value"), section.denominator, report)
        if section.denominator
        else lit(None).cast("double")
    )
    value = col("value").alias(section.metric)
    return top_ranked.select(
        *period_key(report), "position", "node", value, share.alias("share")
    )


def metric_rollup_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Roll up every metric by grain and node into a wide table with the latest weeks as columns."""
    report = load_report(config)
    return pivot_periods(
        aggregate_by_node(read_exports(spark, data_dir, csv), report), report
    )


def metric_top_sites(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Rank each week's top sites by volume, ignoring any source rank, and add their share of the network total."""
    report = load_report(config)
    if not report.ranked:
        raise ConfigError("the report has no ranked section")
    return top_shares(
        aggregate_by_node(read_exports(spark, data_dir, csv), report),
        report.ranked[0],
        report,
    )

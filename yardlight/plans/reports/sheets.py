"""Lay out reports as spreadsheet cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    dense_rank,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from yardlight.config.layouts import ReportLayout, load_layout
from yardlight.config.reports import Report, load_report
from yardlight.functions.branching import map_lookup
from yardlight.functions.text import cell_address
from yardlight.plans.reports.build import build_sections
from yardlight.plans.reports.exports import read_exports
from yardlight.plans.reports.rollups import aggregate_by_node


def _cell(
    role: str,
    row: Column | int,
    col: Column,
    text: Column | None = None,
    number: Column | None = None,
) -> Column:
    return struct(
        lit(row).alias("row_no"),
        col.cast("int").alias("col_no"),
        lit(role).alias("role"),
        lit(text).cast("string").alias("cell_text"),
        lit(number).cast("double").alias("cell_number"),
    )


def build_sheet_cells(
    section_rows: DataFrame, report: Report, layout: ReportLayout
) -> DataFrame:
    """Return the populated cells of each report's sheet, with periods ordered left to right, oldest first.

    Keys are written to a dedicated row and column, so lookups do not need to parse headers or labels.
    The configuration limits the rows per report, which also bounds the window partition size.
    """
    period_window = Window.partitionBy("report_id").orderBy(*report.period)
    with_slots = section_rows.withColumn("slot", dense_rank().over(period_window))
    slot = F.col("slot")
    with_header_flag = with_slots.withColumn(
        "heads_column", ~slot.eqNullSafe(lag(slot).over(period_window))
    )

    placements = layout.places.items()
    first_row = map_lookup(
        "section", {name: placement.rows.start for name, placement in placements}
    )
    label_col = map_lookup(
        "section", {name: placement.label_col for name, placement in placements}
    )
    key_col = map_lookup(
        "section", {name: placement.key_col for name, placement in placements}
    )
    row = first_row + greatest(F.col("position") - 1, lit(0))
    col = slot + (layout.period_cols.start - 1)
    header_col = when(F.col("heads_column"), col)
    cells = array(
        _cell("period_key", layout.key_row, header_col, concat_ws("-", *report.period)),
        _cell("header", layout.header_row, header_col, F.col("header")),
        _cell("label", row, when(slot == 1, label_col), F.col("label")),
        _cell("key", row, when(slot == 1, key_col), F.col("node")),
        _cell("value", row, col, number=F.col("value")),
    )
    is_populated = isnotnull("col_no") & (
        isnotnull("cell_text") | isnotnull("cell_number")
    )
    sheet = with_header_flag.select("report_id", inline(cells)).filter(is_populated)
    return sheet.withColumn("cell", cell_address(F.col("row_no"), F.col("col_no")))


def metric_report_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    csv: str | None = None
) -> DataFrame:
    """Lay out each report as spreadsheet cells: period headers, labels, lookup keys and values."""
    report = load_report(config)
    layout = load_layout(config)
    return build_sheet_cells(
        build_sections(
            aggregate_by_node(read_exports(spark, data_dir, csv), report), report
        ),
        report,
        layout,
    )

"""Diff the old and new versions of report workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from yardlight.errors import ConfigError
from yardlight.functions.text import cell_address
from yardlight.operators.comparison import CHANGE_TYPES, TOLERANCE, change_type
from yardlight.operators.joins import lookup_join
from yardlight.session import materialize, resolve_output_folder
from yardlight.sinks.table import Table
from yardlight.sources.warehouse import read_table
from yardlight.sources.workbooks import read_workbooks

SHEET = ["workbook_id", "sheet_name"]
CELL_KEY = [*SHEET, "row_no", "col_no"]
WHOLE_SHEET = "SHEET"


def diff_workbooks(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return one row per changed cell in sheets common to both versions, plus one row per added or removed sheet."""
    version = col("edition")

    def get_populated_cells(side: str) -> DataFrame:
        values = cells.filter((version == side) & isnotnull("cell_text")).select(
            *CELL_KEY, "cell_text", "cell_number"
        )
        return values.toDF(*CELL_KEY, f"{side}_value", f"{side}_number")

    diff_type = change_type(
        col("old_value"),
        col("new_value"),
        col("old_number"),
        col("new_number"),
        tolerance,
    )
    joined = get_populated_cells("old").join(
        get_populated_cells("new"), CELL_KEY, "full"
    )
    changed = joined.withColumn("change_type", diff_type).filter(
        isnotnull("change_type")
    )
    sheets = cells.groupBy(*SHEET).agg(
        *(bool_or(version == side).alias(f"in_{side}") for side in ("old", "new"))
    )
    unmatched_sheets = sheets.filter(col("in_old") != col("in_new"))

    cell_changes = lookup_join(
        changed, unmatched_sheets, SHEET, "left_anti", nulls_match=True
    ).select(
        *SHEET,
        cell_address(col("row_no"), col("col_no")).alias("cell"),
        "change_type",
        "old_value",
        "new_value",
    )
    sheet_changes = unmatched_sheets.select(
        *SHEET,
        lit(WHOLE_SHEET).alias("cell"),
        when(col("in_new"), "added").otherwise("removed").alias("change_type"),
    )
    return cell_changes.unionByName(sheet_changes, allowMissingColumns=True)


def summarize_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Count affected sheets and changes by type for each workbook, including unchanged workbooks."""
    counts = changes.groupBy("workbook_id").agg(
        count("*").alias("total_changes"),
        count_distinct("sheet_name").alias("sheets_affected"),
        *(
            count_if(col("change_type") == diff_type).alias(diff_type)
            for diff_type in CHANGE_TYPES
        ),
    )
    return (
        cells.select("workbook_id")
        .distinct()
        .join(counts, "workbook_id", "left")
        .fillna(0)
    )


def read_workbook_versions(
    spark: SparkSession, data_dir: str, old: str | None, new: str | None
) -> DataFrame:
    """Read cells from the ``old`` and ``new`` workbook files or folders, or from ``workbook_cells`` by default."""
    if old and new:
        return materialize(
            read_workbooks(spark, old, "old").union(read_workbooks(spark, new, "new"))
        )
    if old or new:
        raise ConfigError("give both the old and the new workbooks, or neither")
    return read_table(spark, data_dir, "workbook_cells")


def workbook_cell_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = TOLERANCE,
    old: str | None = None,
    new: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Diff each workbook's versions cell by cell and write ``workbook_changes`` and ``workbook_summary``.

    Pass ``old`` and ``new`` to compare two ``.xlsx`` files, or two folders matched by file name, instead of the table.
    """
    cells = read_workbook_versions(spark, data_dir, old, new)
    folder = resolve_output_folder(spark, output)
    changes = Table(spark, f"{folder}/workbook_changes").replace(
        diff_workbooks(cells, tolerance)
    )
    Table(spark, f"{folder}/workbook_summary").replace(
        summarize_changes(cells, changes)
    )
    return changes


def workbook_diff_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = TOLERANCE,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """Count each workbook's affected sheets and changes by type, without writing the changes."""
    cells = read_workbook_versions(spark, data_dir, old, new)
    return summarize_changes(cells, diff_workbooks(cells, tolerance))

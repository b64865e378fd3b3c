"""End-to-end weekly review pipeline: gate events to CSV export to report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yardlight.config.clock import EXTRACT_TIME
from yardlight.config.reports import load_report
from yardlight.operators.joins import lookup_join
from yardlight.plans.reports.build import publish_report
from yardlight.plans.reports.exports import read_csv_export
from yardlight.plans.review.throughput import build_metric_cube
from yardlight.plans.yard.facilities import facility_dimension
from yardlight.plans.yard.visits import build_facility_stays
from yardlight.session import resolve_output_folder
from yardlight.sinks.exports import export_csv
from yardlight.sources.warehouse import read_table


def with_facility_types(cube: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``facility_type`` to site-level rows, using the minimum type per facility to avoid join fan-out."""
    types = facilities.groupBy(col("facility_code").alias("node")).agg(
        F.min("facility_type").alias("facility_type")
    )
    return lookup_join(cube, types, ["node"], where=col("grain") == "site")


def weekly_review_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXTRACT_TIME,
    config: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Weekly job: export metrics for all weeks to CSV, validate the file, and build the ``weekly_review`` report.

    The report is built from the export so that the two always match. If the file is missing a column required by
    the report's ``config``, the run fails and the previous report is left in place.
    """
    report = load_report(config)
    output_dir = resolve_output_folder(spark, output)
    cube = build_metric_cube(
        build_facility_stays(read_table(spark, data_dir, "yard_gate_events")), as_of
    )
    metrics = with_facility_types(cube, facility_dimension(spark, data_dir))
    exported = read_csv_export(
        spark,
        export_csv(metrics, f"{output_dir}/weekly_review_csv", as_of),
        verbatim=True,
    )
    return publish_report(exported, report, f"{output_dir}/weekly_review").drop(
        "report_id"
    )

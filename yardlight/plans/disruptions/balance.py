"""Balance check for the shift tracker: start-of-shift cases + new - resolved must equal end-of-shift cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from yardlight.functions.branching import first_match

CASES_SECTION = "Cases"

# Maps the tracker's four shift metric names to their column names.
METRIC_COLUMNS = {
    "SOS": "sos",
    "New": "new_cases",
    "Resolved": "resolved",
    "EOS": "eos",
}


def balance_outcome() -> Column:
    """Classify a row as 'incomplete', 'balanced' or 'unbalanced' based on the four metric columns."""
    start, new, resolved, end = (
        col(name).cast("decimal(20,0)") for name in METRIC_COLUMNS.values()
    )
    is_balanced = start + new - resolved == end
    return first_match(
        [(is_balanced, "balanced"), (~is_balanced, "unbalanced")], "incomplete"
    )


def find_unbalanced_dates(tracker_rows: DataFrame) -> DataFrame:
    """Return the dates whose case metrics are incomplete or unbalanced. Assumes one row per date and metric."""
    cases = tracker_rows.filter(col("section") == CASES_SECTION)
    metrics = cases.groupBy("report_date").agg(
        *(
            F.max(when(col("metric") == metric, col("value"))).alias(name)
            for metric, name in METRIC_COLUMNS.items()
        )
    )
    return metrics.filter(balance_outcome() != "balanced")

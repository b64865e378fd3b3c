"""Preview a query against the full dataset before adding it to a job."""

import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from yardlight.errors import QUERY_ERRORS, DataQualityError, get_error_message
from yardlight.folder import Folder
from yardlight.plans.governance.sql_safety import find_hazards, run_read_only_query
from yardlight.session import materialize
from yardlight.sinks.table import Table
from yardlight.sources.literals import create_literal_df
from yardlight.sources.warehouse import references_table, register_views

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
TIMEOUT_SECONDS = 120.0
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
ROW_NUMBER_BITS = 33
# A query runs as a sequence of Spark jobs, so cancellation is repeated at this interval until it stops.
CANCEL_INTERVAL_SECONDS = 0.1

GATE_ACTIVITY_SQL = """
    SELECT facility_code, event_type, count(*) AS events
    FROM yard_gate_events
    GROUP BY facility_code, event_type
    ORDER BY events DESC, facility_code NULLS LAST, event_type NULLS LAST
"""


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel any of the block's Spark jobs still running after ``seconds``, and raise ``TimeoutError``."""
    sc = spark.sparkContext
    tag = f"preview-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(
            CANCEL_INTERVAL_SECONDS if timed_out.is_set() else seconds
        ):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except QUERY_ERRORS as error:
        if timed_out.is_set():
            raise TimeoutError(f"still running after {seconds:g} seconds") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows, numbered, each with the full result's row count and column names.

    The query runs once, collecting each partition's row count and first rows. The count and column names are also
    logged, because an empty result has no row to hold them.
    """
    partition_id = spark_partition_id()
    row_index = col("place")
    row_index_expr = monotonically_increasing_id() - shiftleft(
        partition_id.cast("long"), ROW_NUMBER_BITS
    )
    indexed_df = df.select(
        partition_id.alias("task"),
        row_index_expr.alias("place"),
        struct("*").alias("row"),
    )
    first_rows = collect_list(when(row_index < limit, struct(row_index, "row")))
    partition_summaries = materialize(
        indexed_df.groupBy("task").agg(
            count("*").alias("rows"), first_rows.alias("first_rows")
        )
    )
    (total_rows,) = partition_summaries.agg(zeroifnull(F.sum("rows"))).first()
    log.info("%d rows of %s", total_rows, ", ".join(df.columns))
    head = (
        partition_summaries.select("task", inline("first_rows"))
        .orderBy("task", row_index)
        .limit(limit)
        .coalesce(1)
    )
    return head.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"),
        "row.*",
        lit(total_rows).cast("long").alias("total_rows"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def register_published_views(spark: SparkSession, folder: str, sql: str) -> None:
    """Register a temporary view for each table in ``folder`` that ``sql`` references."""
    for name in Folder(spark, folder).names("*"):
        if (
            references_table(sql, name)
            and (table := Table(spark, f"{folder}/{name}")).exists
        ):
            table.read().createOrReplaceTempView(name)


def query_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = GATE_ACTIVITY_SQL,
    published: str | None = None,
    timeout: float = TIMEOUT_SECONDS,
    lint: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run an ad hoc query over the source tables and return its first 20 rows, row count and column names.

    The query may also reference job output tables in the ``published`` folder. With ``lint``, known SQL hazards are
    logged. A statement that is not a query, fails or exceeds ``timeout`` seconds returns one row with ``status`` and
    ``error`` instead, or raises ``DataQualityError`` if ``strict``.
    """
    for correction in find_hazards(spark, data_dir, [sql])[0] if lint else ():
        log.warning("the query should %s", correction)
    try:
        with time_limit(spark, timeout):
            register_views(spark, data_dir, sql)
            if published:
                register_published_views(spark, published, sql)
            return preview(run_read_only_query(spark, sql))
    except TimeoutError as error:
        outcome = ("timed_out", str(error))
    except QUERY_ERRORS as error:
        outcome = ("failed", get_error_message(error))
    if strict:
        raise DataQualityError(": ".join(outcome))
    return create_literal_df(spark, [outcome], "status string, error string")

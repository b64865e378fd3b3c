"""Spark session setup and helpers for the jobs' shared working directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yardlight.errors import ConfigError

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Use AQE to split skewed partitions and switch to shuffled hash joins when partitions are small enough.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Limit the size of the checkpoint directory.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce the overhead of building, explaining and compiling a job's many small query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs produce the same results in any other session."""
    builder = SparkSession.builder.appName("yardlight").config(
        map={**SETTINGS, **(config_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="yardlight-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared directory for a trial run."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def bucketed_store(
    spark: SparkSession, keys: Sequence[str], **options: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends rows to a bucketed table in the shared directory and returns the full table.

    The table can be joined on ``keys`` without a shuffle. Spark stores bucketing metadata only in its catalog;
    the catalog entry is dropped on exit, but the data files remain. ``options`` are passed to the Parquet writer.
    """
    table_name = f"yardlight_{uuid.uuid4().hex}"
    path = resolve_output_folder(spark, None)
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def append_rows(rows: DataFrame) -> DataFrame:
        writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
        writer.saveAsTable(table_name, "parquet", "append", path=path, **options)
        return spark.table(table_name)

    try:
        yield append_rows
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

"""Helpers for writing streams to tables with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from yardlight.folder import Folder
from yardlight.sinks.table import Table
from yardlight.sources.literals import create_empty_df, get_schema_ddl

NO_BATCH_ID = -1


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on all input that is new since the last checkpoint, blocking until it finishes.

    An interrupted batch is replayed with the same id and rows. A stream that has never had input
    gets one empty batch, so that its output tables are created.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    if (
        Folder(stream_df.sparkSession, checkpoint_dir).last_name("commits/[0-9]*")
        is None
    ):
        process_batch(
            create_empty_df(stream_df.sparkSession, get_schema_ddl(stream_df)),
            NO_BATCH_ID,
        )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch has yet to be written to ``table``. Writes must record their batch id as ``batch``."""
    return not table.exists or table.notes["batch"] < batch_id

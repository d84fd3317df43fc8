"""Shared helpers for building and running streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from musterbook.storage.store import Store

# For jobs whose cost is proportional to batch size: split a large backlog into micro-batches of this size.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3)}


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch and checkpoints under the store root.

    Spark may replay the last batch after a restart, so `process_batch` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return writer.option("checkpointLocation", f"{store.root}/streams/{job_name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

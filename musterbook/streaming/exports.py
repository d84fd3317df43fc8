"""Streaming jobs that import downloaded files and monitor download health."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.plans.downloads.validation import inspect_pieces
from musterbook.plans.importing.figures import table_figures
from musterbook.plans.importing.importer import import_feed
from musterbook.plans.loading.table_loads import loaded_through
from musterbook.schema import VERSION_HISTORY
from musterbook.sources.exports import ExportFeed
from musterbook.sources.landed import read_table_stream
from musterbook.sources.pieces import PIECES_TABLE, PIECE_SCHEMA
from musterbook.storage.scratch import temporary_folder
from musterbook.storage.store import Store
from musterbook.streaming.running import (
    BATCH_LIMIT_OPTIONS,
    run_available_now,
    build_store_writer,
)

DOWNLOAD_HEALTH_TABLE = "download_health"

_HTTP_TOO_MANY_REQUESTS = 429


def import_batch(store: Store, pieces: DataFrame) -> None:
    """Import the exports in `pieces` that are newer than the last loaded export and pass the version check."""
    last_loaded_id = loaded_through(store.current(), VERSION_HISTORY)
    new_pieces_df = (
        pieces
        if last_loaded_id is None
        else pieces.filter(F.col("export_id") > last_loaded_id)
    )
    with temporary_folder(store.spark) as folder:
        import_feed(store, ExportFeed(new_pieces_df, folder))


def build_exports_writer(pieces: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that imports exports. They must arrive in order, and none may span micro-batches."""
    return build_store_writer(pieces, store, "exports", partial(import_batch, store))


def stream_import_exports(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Import all available exports and return each table's row count and oldest and newest insert times."""
    store = Store(spark, output_path)
    run_available_now(
        build_exports_writer(
            read_table_stream(spark, path, PIECES_TABLE, PIECE_SCHEMA), store
        )
    )
    return table_figures(store.current()).select(
        "file_name", "row_count", "oldest_insert", "newest_insert"
    )


def download_health(
    pieces: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Aggregate failures, rate limiting, issues and volume per export and tumbling window of `fetched_at`.

    There is no watermark, so late data is never dropped. The state is one row of counters per window.
    """
    return (
        inspect_pieces(pieces)
        .groupBy(
            "export_id",
            F.window("fetched_at", window_duration).start.alias("window_start"),
        )
        .agg(
            F.expr("count(*) AS pieces"),
            F.expr("count_if(NOT success) AS failed"),
            F.expr(
                f"count_if(http_status = {_HTTP_TOO_MANY_REQUESTS}) AS rate_limited"
            ),
            F.expr("count_if(has_issues) AS with_issues"),
            F.expr("sum(row_count) AS total_rows"),
            F.expr("sum(file_size) AS total_bytes"),
        )
    )


def build_download_health_writer(pieces: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that validates incoming pieces and refreshes the store's `download_health` table."""
    health_df = download_health(pieces)
    store.declare(DOWNLOAD_HEALTH_TABLE, health_df.schema)

    def publish_batch(batch_df: DataFrame) -> None:
        draft = store.begin()
        draft.replace(DOWNLOAD_HEALTH_TABLE, batch_df)
        store.publish(draft)

    return build_store_writer(
        health_df, store, DOWNLOAD_HEALTH_TABLE, publish_batch
    ).outputMode("complete")


def stream_validate_files(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Validate all available pieces and return download metrics in ten-minute windows."""
    store = Store(spark, output_path)
    run_available_now(
        build_download_health_writer(
            read_table_stream(
                spark, path, PIECES_TABLE, PIECE_SCHEMA, **BATCH_LIMIT_OPTIONS
            ),
            store,
        )
    )
    return store.current().read(DOWNLOAD_HEALTH_TABLE)

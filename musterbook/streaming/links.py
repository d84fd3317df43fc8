"""Streaming job that accepts or quarantines link rows based on whether both foreign keys resolve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from musterbook.plans.loading.parents import materialize_known_ids
from musterbook.plans.loading.screening import extract_key_entries, validate_entries
from musterbook.schema import LINK_TABLES
from musterbook.sources.landed import (
    LandedFeed,
    get_landed_schema,
    read_table_stream,
    select_declared_columns,
)
from musterbook.storage.scratch import new_scratch_path
from musterbook.streaming.running import BATCH_LIMIT_OPTIONS, run_available_now

_RAW_LINKS_TABLE = "raw_links"


def build_links_writer(
    landed_df: DataFrame, known_ids_df: DataFrame, output_path: str
) -> DataStreamWriter:
    """Build a writer that routes valid links to `links/route=accepted` and the rest to `links/route=quarantine`.

    Quarantined rows have a `reason`. Both partitions share one file sink, whose log commits each batch to both
    exactly once. Every micro-batch reads `known_ids_df`, so it should be materialized to avoid recomputation.
    """
    scan = select_declared_columns(landed_df, _RAW_LINKS_TABLE, LINK_TABLES)
    entries_df = extract_key_entries([scan], extra=lambda _: {"target_id": "target_id"})
    routed_df = validate_entries(entries_df, known_ids_df).selectExpr(
        "row_id",
        "snapshot_id",
        "file_name",
        "owner AS datasheet_id",
        "target_id",
        "reason",
        "IF(reason IS NULL, 'accepted', 'quarantine') AS route",
    )
    return (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .options(
            path=f"{output_path}/links",
            checkpointLocation=f"{output_path}/streams/links",
        )
    )


def read_routed_links(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the committed rows of both partitions. Filtering on `route` enables partition pruning."""
    return spark.read.schema(
        f"{get_landed_schema(_RAW_LINKS_TABLE)}, reason string, route string"
    ).parquet(f"{output_path}/links")


def stream_route_orphan_links(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Route all available link rows and return accepted and orphaned counts per snapshot and file."""
    output_path = output_path or new_scratch_path(spark, "routed")
    landed_df = read_table_stream(
        spark,
        path,
        _RAW_LINKS_TABLE,
        get_landed_schema(_RAW_LINKS_TABLE),
        **BATCH_LIMIT_OPTIONS,
    )
    known_ids_df = materialize_known_ids(LandedFeed(spark, path), LINK_TABLES)
    run_available_now(build_links_writer(landed_df, known_ids_df, output_path))
    return (
        read_routed_links(spark, output_path)
        .groupBy("snapshot_id", "file_name")
        .agg(
            F.expr("count_if(reason IS NULL) AS accepted"),
            F.expr("count_if(reason = 'unknown_datasheet') AS unknown_datasheet"),
            F.expr("count_if(reason = 'unknown_target') AS unknown_target"),
        )
    )

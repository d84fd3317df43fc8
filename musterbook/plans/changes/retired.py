"""Detection of parent rows that the publisher no longer delivers. Upserts alone would retain them indefinitely."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.frames import create_literal_df, union_all
from musterbook.schema import PARENT_TABLES, Table
from musterbook.sources.feed import Feed
from musterbook.sources.landed import LandedFeed


def find_undelivered_ids(feed: Feed, tables: Sequence[Table]) -> DataFrame:
    """Return IDs absent from the latest delivery of their file. A file missing from a snapshot retires no IDs."""
    delivery_counts, superseded = Counter(), []
    for file_name, snapshot_id in sorted(feed.deliveries(tables), reverse=True):
        if newer_count := delivery_counts[file_name]:
            superseded.append(
                {
                    "file_name": file_name,
                    "last_seen_in": snapshot_id,
                    "deliveries_missed": newer_count,
                }
            )
        delivery_counts[file_name] += 1
    # Safe to broadcast: at most one row per file and snapshot, regardless of catalog size.
    superseded_df = create_literal_df(
        feed.spark,
        superseded,
        "file_name: string, last_seen_in: bigint, deliveries_missed: bigint",
    )
    ids_df = union_all(
        scan.rows.select("file_name", "id", "snapshot_id")
        for scan in feed.scans(tables)
    )
    return (
        ids_df.dropna(subset=["id"])
        .groupBy("file_name", "id")
        .agg(
            F.min("snapshot_id").alias("first_seen_in"),
            F.max("snapshot_id").alias("last_seen_in"),
        )
        .join(F.broadcast(superseded_df), ["file_name", "last_seen_in"])
        .select("file_name", "id", "first_seen_in", "last_seen_in", "deliveries_missed")
    )


def retired_rows(spark: SparkSession, path: str) -> DataFrame:
    """List the factions, sources, rules and datasheets that are no longer exported, and when they were last seen."""
    return find_undelivered_ids(LandedFeed(spark, path), PARENT_TABLES)

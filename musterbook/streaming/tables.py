"""Streaming upserts into stored tables from landed rows that may arrive out of order.

Stored rows retain their `snapshot_id` and `row_id`, and a merge keeps the highest. The result is therefore
independent of batch boundaries, arrival order and batch replays, and no watermark is needed. Files are
range-partitioned by key, and a batch rewrites only the files that contain one of its keys.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from musterbook.functions.convert import convert_fields
from musterbook.operators.joins import skew_join
from musterbook.operators.merge import deduplicate_keep_last
from musterbook.plans.loading.merging import (
    DELIVERY_ORDER,
    get_last_mentions,
    merge_snapshots,
    fill_date_imported,
    with_lineage,
)
from musterbook.plans.loading.parents import materialize_known_ids
from musterbook.schema import OWNER, Table, table_named
from musterbook.sources.landed import LandedFeed, get_landed_schema, read_table_stream
from musterbook.storage.store import Commit, Store
from musterbook.streaming.running import run_available_now, build_store_writer

LIVE_DATASHEETS_TABLE = "live_datasheets"
LIVE_KEYWORDS_TABLE = "live_keywords"

_DATASHEETS = table_named("Datasheets")
_KEYWORDS = table_named("Datasheets_keywords")


def _build_live_schema(table: Table) -> StructType:
    return table.schema.add("snapshot_id", "long").add("row_id", "long")


def _merge_batch(
    store: Store,
    name: str,
    table: Table,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `merge_fn` to the rows of the files that share a datasheet with the batch, and commit the result."""
    draft = store.begin()
    draft.create(name, _build_live_schema(table), table.key)
    matched_files = draft.count_matches(name, batch_df.select(table.key[0]).distinct())
    draft.rewrite(
        name,
        matched_files,
        lambda existing_df: fill_date_imported(merge_fn(existing_df), draft),
    )
    store.publish(draft)


def upsert_datasheet_batch(store: Store, landed: DataFrame) -> None:
    """Upsert landed datasheet rows into the store. An older row never overwrites a newer one."""
    batch_df = convert_fields(landed, _DATASHEETS.fields)
    _merge_batch(
        store,
        LIVE_DATASHEETS_TABLE,
        _DATASHEETS,
        batch_df,
        lambda existing_df: merge_snapshots(_DATASHEETS, batch_df, None, existing_df),
    )


def build_datasheets_writer(landed: DataFrame, store: Store) -> DataStreamWriter:
    """Build a writer that upserts into the store's `live_datasheets` table."""
    store.declare(LIVE_DATASHEETS_TABLE, _build_live_schema(_DATASHEETS))
    return build_store_writer(
        landed, store, LIVE_DATASHEETS_TABLE, partial(upsert_datasheet_batch, store)
    )


def stream_upsert_datasheets(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Upsert all available datasheet rows and return the latest row for each datasheet."""
    store = Store(spark, output_path)
    run_available_now(
        build_datasheets_writer(
            read_table_stream(
                spark, path, "raw_datasheets", get_landed_schema("raw_datasheets")
            ),
            store,
        )
    )
    output_columns = [
        "id",
        "name",
        "faction_id",
        "source_id",
        "role",
        "virtual",
        *DELIVERY_ORDER,
        "inserted_in",
    ]
    return store.current().read(LIVE_DATASHEETS_TABLE, *output_columns)


def replace_keyword_batch(store: Store, known: DataFrame, landed: DataFrame) -> None:
    """Merge landed keyword rows. A newer snapshot replaces a datasheet's keywords; the same snapshot adds to them.

    Null keywords are stored too. If a snapshot has only a null keyword for a datasheet, that row acts as a
    tombstone: it records the snapshot and prevents late-arriving older rows from being reinserted.
    """
    batch_df = with_lineage(_KEYWORDS, convert_fields(landed, _KEYWORDS.fields))

    def merge_keywords(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(batch_df)
        latest_df = skew_join(
            combined_df,
            get_last_mentions(_KEYWORDS, combined_df, known),
            [OWNER, "snapshot_id"],
            "semi",
        )
        return deduplicate_keep_last(
            latest_df, _KEYWORDS.key, ["row_id"], lowest=["date_imported"]
        )

    _merge_batch(store, LIVE_KEYWORDS_TABLE, _KEYWORDS, batch_df, merge_keywords)


def build_keywords_writer(
    landed: DataFrame, known: DataFrame, store: Store
) -> DataStreamWriter:
    """Build a writer that maintains the store's `live_keywords` table, given the `known` datasheet ids."""
    store.declare(LIVE_KEYWORDS_TABLE, _build_live_schema(_KEYWORDS))
    return build_store_writer(
        landed, store, LIVE_KEYWORDS_TABLE, partial(replace_keyword_batch, store, known)
    )


def live_keywords(commit: Commit) -> DataFrame:
    """Return the current non-null keywords of every datasheet."""
    return commit.read(LIVE_KEYWORDS_TABLE, *_KEYWORDS.columns, "inserted_in").filter(
        "keyword IS NOT NULL"
    )


def stream_replace_keywords(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Merge all available keyword rows and return the latest set of keywords for each datasheet."""
    store = Store(spark, output_path)
    landed = read_table_stream(
        spark, path, "raw_keywords", get_landed_schema("raw_keywords")
    )
    run_available_now(
        build_keywords_writer(
            landed, materialize_known_ids(LandedFeed(spark, path), [_KEYWORDS]), store
        )
    )
    return live_keywords(store.current())

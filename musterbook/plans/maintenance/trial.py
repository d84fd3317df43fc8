"""Build scratch stores for dry runs of maintenance jobs."""

from collections.abc import Collection, Sequence
from functools import partial

from musterbook.plans.loading.merging import merge_into
from musterbook.plans.loading.parents import materialize_known_ids
from musterbook.schema import Table
from musterbook.session import run_concurrently
from musterbook.sources.feed import Feed
from musterbook.storage.store import Store


def open_or_build_store(
    store_path: str | None,
    feed: Feed,
    tables: Sequence[Table],
    snapshot_ids: Collection[int] | None = None,
    indexed: bool = False,
) -> Store:
    """Open the store at `store_path`, or build a scratch store with `tables` loaded from `snapshot_ids` (default: all).

    A scratch store is sorted and indexed only if `indexed` is set, since most dry runs do no lookups.
    """
    store = Store(feed.spark, store_path)
    if store_path:
        return store
    draft = store.begin()
    known_ids_df = materialize_known_ids(feed, tables)
    filtered_feed = feed if snapshot_ids is None else feed.only(snapshot_ids)

    def populate_table(table: Table) -> None:
        if not indexed:
            draft.create(table.name, table.schema)
        merge_into(draft, table, filtered_feed.rows(table), known_ids_df)

    run_concurrently(feed.spark, [partial(populate_table, table) for table in tables])
    store.publish(draft)
    return store

"""Load a single table from the landing folder, without the importer's version check.

Each table loader takes the session, the landing folder and, optionally, the root of the target store
(by default a new one in scratch space). It merges the snapshots not yet loaded into the table,
publishes the table together with its load report, and returns the stored table.

Child rows are validated against the ids in the landed parent files, so the loads can run in any order.
To handle late-arriving data, each commit records the row count per snapshot, including for the parent files,
and the next load reprocesses from the first snapshot whose count has changed.
These loads accept snapshots that the importer would skip, so use a separate store for them.
"""

from collections.abc import Iterable
from functools import partial
from math import inf

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.loading.merging import merge_into
from musterbook.plans.loading.parents import get_parent_tables, materialize_known_ids
from musterbook.plans.loading.report import count_rows, log_report
from musterbook.schema import Table, table_named
from musterbook.session import run_concurrently
from musterbook.sources.feed import Feed
from musterbook.sources.landed import LandedFeed
from musterbook.storage.store import Commit, Draft, Store

_LOADED_THROUGH_KEY = "loaded_through"
_ROWS_SEEN_KEY = "rows_seen"


def loaded_through(commit: Commit, table: Table) -> int | None:
    """Return the id of the last snapshot merged into a table, if any."""
    return commit.properties.get(_LOADED_THROUGH_KEY, {}).get(table.name)


def mark_loaded(draft: Draft, tables: Iterable[Table], snapshot_id: int) -> None:
    """Record `snapshot_id` as the high-water mark of `tables`, in the same commit as their rows."""
    draft.properties.setdefault(_LOADED_THROUGH_KEY, {}).update(
        {table.name: snapshot_id for table in tables}
    )


def reset_table(draft: Draft, table: Table) -> None:
    """Truncate a table and clear its load state."""
    draft.clear(table.name)
    for property_key in (_LOADED_THROUGH_KEY, _ROWS_SEEN_KEY):
        draft.properties.get(property_key, {}).pop(table.name, None)


def load_table(store: Store, feed: Feed, table: Table) -> Commit:
    """Incrementally load one table from a feed in a single merge. Rerunning without new data is a no-op."""
    draft = store.begin()
    previous_counts = set(
        map(tuple, draft.properties.get(_ROWS_SEEN_KEY, {}).get(table.name, []))
    )
    deliveries = feed.deliveries([table, *get_parent_tables([table])])
    landed_counts = sorted(
        (id_, file_name, count) for (file_name, id_), count in deliveries.items()
    )
    first_changed_id = min(
        (delivery[0] for delivery in set(landed_counts) - previous_counts), default=inf
    )
    pending_ids = [
        id_
        for id_, file_name, _ in landed_counts
        if file_name == table.file_name and id_ >= first_changed_id
    ]
    if not pending_ids:
        return store.declare(table.name, table.schema)
    known_ids_df = materialize_known_ids(feed, [table])
    batch = feed.only(pending_ids)
    merge_task = partial(merge_into, draft, table, batch.rows(table), known_ids_df)
    _, draft.report = run_concurrently(
        store.spark,
        [merge_task, partial(count_rows, batch, pending_ids, [table], known_ids_df)],
    )
    draft.properties.setdefault(_ROWS_SEEN_KEY, {})[table.name] = landed_counts
    mark_loaded(draft, [table], max(pending_ids))
    commit = store.publish(draft)
    log_report(commit.report)
    return commit


def _load_and_read_table(
    spark: SparkSession, path: str, store_path: str | None, table_name: str
) -> DataFrame:
    table = table_named(table_name)
    commit = load_table(Store(spark, store_path), LandedFeed(spark, path), table)
    return commit.read(table_name, *table.columns, "inserted_in")


def load_version_history(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Load every parseable data version ever announced, deduplicated regardless of formatting."""
    return _load_and_read_table(spark, path, store_path, "Last_update")


def load_factions(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the factions."""
    return _load_and_read_table(spark, path, store_path, "Factions")


def load_sources(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the source rulebooks. Errata dates are parsed day-first, and invalid dates become null."""
    return _load_and_read_table(spark, path, store_path, "Source")


def load_stratagems(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the stratagems.

    A blank faction defaults to the universal faction, and `detachment_id` takes precedence over `detachment`.
    """
    return _load_and_read_table(spark, path, store_path, "Stratagems")


def load_abilities(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the shared unit abilities. A blank faction defaults to the universal faction."""
    return _load_and_read_table(spark, path, store_path, "Abilities")


def load_enhancements(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the enhancements, with the same cleaning rules as stratagems. The cost is kept as a string."""
    return _load_and_read_table(spark, path, store_path, "Enhancements")


def load_detachment_abilities(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the detachment abilities, with the same cleaning rules as stratagems."""
    return _load_and_read_table(spark, path, store_path, "Detachment_abilities")


def load_datasheets(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the unit datasheets. `virtual` becomes a boolean, and a blank faction or source gets its default."""
    return _load_and_read_table(spark, path, store_path, "Datasheets")


def load_unit_abilities(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's ability rows. A row may reference a shared ability, which must exist."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_abilities")


def load_keywords(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's keywords. Variants that differ in case or surrounding whitespace are all kept."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_keywords")


def load_models(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's model statistics, kept as strings because many are not numeric."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_models")


def load_options(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's equipment options."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_options")


def load_wargear(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's weapon profiles. Both line numbers of a profile are required."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_wargear")


def load_unit_composition(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's composition rows, which list its models."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_unit_composition")


def load_model_costs(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's point costs, kept as strings."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_models_cost")


def load_stratagem_links(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's stratagem links. Both foreign keys must be valid."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_stratagems")


def load_enhancement_links(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's enhancement links. Both foreign keys must be valid."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_enhancements")


def load_detachment_ability_links(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace each incoming unit's detachment ability links. Both foreign keys must be valid."""
    return _load_and_read_table(
        spark, path, store_path, "Datasheets_detachment_abilities"
    )


def load_leader_links(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Replace the units that each incoming leader may join. Links are directed and may form cycles."""
    return _load_and_read_table(spark, path, store_path, "Datasheets_leader")

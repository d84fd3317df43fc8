"""Merge snapshots into a table.

Parent tables are upserted: the latest row for each id is kept and nothing is deleted. Child tables are
replaced per datasheet: a snapshot that references a datasheet supplies all of its rows.

Any number of snapshots can be merged in one pass, with the same result as applying them sequentially. This
works because only the latest version of a key matters, and because the `known` ids record whether a child
row's parent existed as of that row's snapshot.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.bloom import build_bloom_prefilter
from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.operators.merge import (
    UNSENT,
    deduplicate_keep_last,
    replace_groups,
    upsert,
)
from musterbook.operators.partitions import is_large
from musterbook.plans.loading.parents import get_foreign_key_ids, filter_known_parents
from musterbook.schema import OWNER, Table
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Draft

DELIVERY_ORDER = ["snapshot_id", "row_id"]


def merge_into(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    known: DataFrame | None,
    sizes: Collection[int] = (),
) -> None:
    """Merge incoming rows into a table of the draft. Inserted rows get the draft's timestamp.

    Only files that contain an incoming id or datasheet are rewritten. If `sizes` (the row count per snapshot)
    indicates a large batch, its keys are read first to avoid shuffling superseded rows.
    """
    keys, last_mentions = rows.select(table.key[0]).distinct(), None
    if is_large(sum(sizes)) and table.is_child:
        last_mentions = materialize(get_last_mentions(table, rows, known), "mentions")
        keys = last_mentions.select(OWNER)
        if len(sizes) > 1:
            rows = build_bloom_prefilter(last_mentions)(rows)
    elif is_large(sum(sizes)) and len(sizes) > 1 and UNSENT not in rows.columns:
        rows = _reduce_upsert_rows(table, rows)

    def apply_merge(existing_rows: DataFrame | None) -> DataFrame:
        return fill_date_imported(
            merge_snapshots(table, rows, known, existing_rows, last_mentions), draft
        )

    draft.create_declared(table)
    if matched_files := draft.count_matches(table.name, keys):
        draft.rewrite(table.name, matched_files, apply_merge)
    else:
        draft.append(table.name, apply_merge(None))


def _reduce_upsert_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Prefilter to each id's last snapshot plus a key-only row for its first. The upsert result is unchanged."""
    range_aggs = [
        F.expr("min(snapshot_id) AS first_in"),
        F.expr("max(snapshot_id) AS snapshot_id"),
    ]
    snapshot_ranges = materialize(rows.groupBy(*table.key).agg(*range_aggs), "spans")
    first_seen_keys = snapshot_ranges.filter("first_in < snapshot_id").selectExpr(
        *table.key, "first_in AS snapshot_id"
    )
    return union_all(
        [build_bloom_prefilter(snapshot_ranges.drop("first_in"))(rows), first_seen_keys]
    )


def fill_date_imported(rows: DataFrame, draft: Draft) -> DataFrame:
    """Fill null `date_imported` values with the draft's timestamp."""
    return rows.withColumn("date_imported", F.coalesce("date_imported", draft.stamp))


def merge_snapshots(
    table: Table,
    rows: DataFrame,
    known: DataFrame | None,
    existing_rows: DataFrame | None = None,
    last_mentions: DataFrame | None = None,
) -> DataFrame:
    """Return the table contents after applying all snapshots in `rows`.

    Only child tables need the `known` ids. Their `last_mentions` are computed with `get_last_mentions` if omitted.
    """
    if table.is_child:
        if last_mentions is None:
            last_mentions = get_last_mentions(table, rows, known)
        latest_rows = skew_join(rows, last_mentions, [OWNER, "snapshot_id"], "semi")
        replacement_rows = with_lineage(
            table, _filter_and_deduplicate(table, latest_rows, known)
        )
        return replace_groups(
            existing_rows, last_mentions.select(OWNER), replacement_rows
        )
    if UNSENT in rows.columns:
        # Deduplicate first so that an id's earlier rows in a snapshot cannot fill columns omitted from its last row.
        rows = deduplicate_keep_last(rows, [*table.key, "snapshot_id"], ["row_id"])
    batch = with_lineage(table, rows)
    return upsert(
        existing_rows,
        batch,
        table.key,
        DELIVERY_ORDER,
        lowest=["inserted_in", "date_imported"],
    )


def with_lineage(table: Table, rows: DataFrame) -> DataFrame:
    """Add the lineage columns to incoming rows. `date_imported` stays null until they are written."""
    lineage_exprs = [f"snapshot_id AS {column}" for column in table.lineage]
    return rows.selectExpr(
        "*", *lineage_exprs, "CAST(NULL AS timestamp_ntz) AS date_imported"
    )


def get_last_mentions(table: Table, rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the latest `snapshot_id` that references each datasheet, if the datasheet existed as of that snapshot."""
    latest_snapshots = rows.groupBy(OWNER).agg(
        F.expr("max(snapshot_id) AS snapshot_id")
    )
    # Both sides have one row per datasheet, so a plain join is safe from skew and reuses the aggregation's shuffle.
    return (
        latest_snapshots.join(get_foreign_key_ids(known, table.owner), OWNER)
        .filter("known_since <= snapshot_id")
        .drop("known_since")
    )


def get_inserted_rows(table: Table, rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the child rows that each snapshot inserts, including those that a later snapshot replaces."""
    return _filter_and_deduplicate(
        table, filter_known_parents(rows, known, table.owner), known
    )


def _filter_and_deduplicate(
    table: Table, rows: DataFrame, known: DataFrame
) -> DataFrame:
    rows = rows.dropna(subset=table.key)
    if table.target:
        rows = filter_known_parents(rows, known, table.target)
    if not table.values:
        return rows.select(*table.key, "snapshot_id").distinct()
    return deduplicate_keep_last(rows, [*table.key, "snapshot_id"], ["row_id"])

"""Back up and restore a published commit of a store.

A backup is self-contained and has the same layout as a store, without indexes. Its commit is written last
and records each table's definition, the import progress, and a checksum of each table's rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.frames import union_all
from musterbook.plans.importing.figures import as_text_rows
from musterbook.plans.importing.importer import import_feed, with_declared_tables
from musterbook.plans.maintenance.reset import reset
from musterbook.session import run_concurrently
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import new_scratch_path
from musterbook.storage.store import Commit, Draft, Store

_BACKUP = "backup"


class BackupError(ValueError):
    """Raised when a location has no complete backup, or contains data that a backup must not overwrite."""


def create_backup(store: Store, backup_path: str) -> Commit:
    """Copy all tables of the latest commit to `backup_path`. The store is only read, and earlier backups are kept."""
    source = with_declared_tables(store)
    backup_store = Store(store.spark, backup_path)
    draft = backup_store.begin()
    if draft.base.number and _BACKUP not in draft.properties:
        raise BackupError(f"{backup_path} holds a store, not a backup")
    draft.drop_all()
    for name in source.tables:
        draft.create(name, source.schema(name))
    _copy_tables(source, draft)
    draft.properties[_BACKUP] = {
        "layouts": {
            name: {"key": source.key(name), "indexes": source.indexes(name)}
            for name in source.tables
        },
        "properties": source.properties,
        "fingerprints": _compute_table_checksums(draft),
    }
    return backup_store.publish(draft)


def restore(store: Store, backup_path: str) -> Commit:
    """Overwrite a new or existing store with the latest backup at `backup_path`, in a single commit.

    Rows are restored as is, with their original timestamps and no constraint checks. If the backup is incomplete
    or its checksums no longer match, `BackupError` is raised and nothing is published.
    """
    backup_commit = Store(store.spark, backup_path).current()
    draft = store.begin()
    if (manifest := backup_commit.properties.get(_BACKUP)) is None:
        raise BackupError(f"{backup_path} holds no finished backup")
    draft.drop_all()
    draft.properties.update(manifest["properties"])
    for name, layout in manifest["layouts"].items():
        draft.create(name, backup_commit.schema(name), **layout)
    _copy_tables(backup_commit, draft)
    if _compute_table_checksums(draft) != manifest["fingerprints"]:
        raise BackupError(
            f"the backup at {backup_path} no longer has the rows that were backed up"
        )
    return store.publish(draft)


def _copy_tables(source: Commit, draft: Draft) -> None:
    non_empty_tables = filter(source.holds, draft.tables)
    run_concurrently(
        draft.spark,
        [partial(draft.replace, name, source.read(name)) for name in non_empty_tables],
    )


def _compute_table_checksums(commit: Commit) -> dict[str, list[int]]:
    """Return the row count and the order-independent sum of row hashes for each non-empty table."""
    hashes_df = union_all(
        commit.read(name).select(
            F.lit(name).alias("name"),
            F.expr("CAST(xxhash64(*) AS decimal(38, 0)) AS hash"),
        )
        for name in commit.tables
    )
    totals = hashes_df.groupBy("name").agg(F.count("*"), F.sum("hash")).collect()
    return {name: [row_count, int(hash_sum)] for name, row_count, hash_sum in totals}


def backup_and_restore_store(
    spark: SparkSession, path: str, backup_path: str | None = None
) -> DataFrame:
    """Test recovery: import into a scratch store, back it up, reset it, restore it, and return it as text rows."""
    store = Store(spark)
    location = backup_path or new_scratch_path(spark, "backup")
    import_feed(store, LandedFeed(spark, path))
    create_backup(store, location)
    reset(store)
    return as_text_rows(restore(store, location))

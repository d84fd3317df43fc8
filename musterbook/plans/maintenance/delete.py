"""Delete stored rows by id. Only the data files that contain matching rows are rewritten."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import skew_join
from musterbook.plans.changes.retired import find_undelivered_ids
from musterbook.plans.importing.figures import table_figures
from musterbook.plans.maintenance.trial import open_or_build_store
from musterbook.schema import CHILD_TABLES, TABLES, Table, table_named
from musterbook.session import run_concurrently
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Draft, Store

# A single-column DataFrame of any size, or a Python collection.
Ids = DataFrame | Iterable[str | None]


def delete_by_ids(store: Store, table_name: str, column: str, ids: Ids) -> int:
    """Delete the rows of a table whose `column` is in `ids`, and return the number of deleted rows.

    Null, duplicate and unmatched ids are ignored. An unknown table or column raises an error before
    anything is written. Nothing is published if no rows match, or if the delete would orphan other rows.
    """
    table = table_named(table_name)
    draft = store.begin()
    schema = draft.schema(table.name)
    if column not in schema.names:
        raise ValueError(f"{table.name} has no column {column!r}")
    typed_ids_df = _ids_to_dataframe(store.spark, ids).select(
        F.col("id").try_cast(schema[column].dataType)
    )
    deleted_count = _delete_matching_rows(
        draft, table, column, materialize(typed_ids_df.dropna().distinct(), "ids")
    )
    if deleted_count:
        _check_no_new_orphans(draft, table)
        store.publish(draft)
    return deleted_count


def _check_no_new_orphans(draft: Draft, parent: Table) -> None:
    for table, columns in _get_referencing_columns(parent).items():
        for column in columns if draft.holds(table.name) else []:
            deleted_ids_df = draft.base.read(parent.name, "id").subtract(
                draft.read(parent.name, "id")
            )
            if not skew_join(
                draft.read(table.name, column),
                deleted_ids_df.toDF(column),
                column,
                "semi",
            ).isEmpty():
                raise ValueError(
                    f"{table.name}.{column} still points to some of these rows of {parent.name}"
                )


def _get_referencing_columns(parent: Table) -> dict[Table, list[str]]:
    """Return the foreign key columns that reference `parent`, grouped by table."""
    columns_by_table = {
        table: [f.name for f in table.foreign_keys if f.parent == parent.name]
        for table in TABLES
    }
    return {table: columns for table, columns in columns_by_table.items() if columns}


def purge_datasheets(store: Store, ids: Ids) -> dict[str, int]:
    """Delete datasheets, cascading to their child rows, and return the number of deleted rows per table.

    All tables are updated in one commit, so readers never see orphaned child rows.
    """
    draft = store.begin()
    ids_df = materialize(_ids_to_dataframe(store.spark, ids).dropna().distinct(), "ids")
    datasheets = table_named("Datasheets")
    id_columns = {datasheets: ["id"]} | _get_referencing_columns(datasheets)

    def purge_table(table: Table) -> tuple[str, int]:
        return table.name, sum(
            _delete_matching_rows(draft, table, column, ids_df)
            for column in id_columns[table]
        )

    deleted_counts = dict(
        run_concurrently(
            store.spark, [partial(purge_table, table) for table in id_columns]
        )
    )
    if any(deleted_counts.values()):
        store.publish(draft)
    return deleted_counts


def _ids_to_dataframe(spark: SparkSession, ids: Ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.toDF("id")
    if isinstance(ids, str):
        raise TypeError("pass a collection of ids, not a single text")
    return spark.createDataFrame([(id_,) for id_ in ids], "id string")


def _delete_matching_rows(
    draft: Draft, table: Table, column: str, ids_df: DataFrame
) -> int:
    keys_df = ids_df.toDF(column)
    match_counts = draft.count_matches(table.name, keys_df)
    if match_counts:
        draft.rewrite(
            table.name, match_counts, lambda df: skew_join(df, keys_df, column, "anti")
        )
    return sum(match_counts.values())


def bulk_delete_by_ids(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Delete the links to stratagems that the publisher has withdrawn.

    Returns the remaining links, each with the total `rows_deleted`.
    """
    link_table = table_named("Datasheets_stratagems")
    feed = LandedFeed(spark, path)
    store = open_or_build_store(store_path, feed, [link_table])
    withdrawn_ids_df = find_undelivered_ids(feed, [table_named("Stratagems")]).select(
        "id"
    )
    deleted_count = delete_by_ids(
        store, link_table.name, "stratagem_id", withdrawn_ids_df
    )
    return (
        store.current()
        .read(link_table.name, *link_table.key)
        .withColumn("rows_deleted", F.lit(deleted_count).cast("bigint"))
    )


def purge_retired_datasheets(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Purge the datasheets that are no longer in the feed, along with their child rows.

    Returns the row counts of the 12 affected tables before and after the purge, read from the two commits.
    """
    datasheets = table_named("Datasheets")
    feed = LandedFeed(spark, path)
    tables = [datasheets, *CHILD_TABLES]
    store = open_or_build_store(store_path, feed, tables)
    counts_before_df = table_figures(store.current()).selectExpr(
        "file_name", "row_count AS rows_before"
    )
    purge_datasheets(store, find_undelivered_ids(feed, [datasheets]).select("id"))
    return (
        counts_before_df.join(table_figures(store.current()), "file_name")
        .filter(F.col("file_name").isin([table.file_name for table in tables]))
        .selectExpr(
            "file_name",
            "rows_before",
            "rows_before - row_count AS rows_deleted",
            "row_count AS rows_after",
        )
    )

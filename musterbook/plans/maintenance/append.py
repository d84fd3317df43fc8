"""Append rows to a stored table under its declared constraints, without rewriting or revalidating existing rows."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import nested_literal
from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.plans.importing.importer import with_declared_tables
from musterbook.plans.loading.parents import (
    get_parent_tables,
    get_known_ids,
    filter_known_parents,
)
from musterbook.plans.maintenance.trial import open_or_build_store
from musterbook.schema import (
    DATA_TABLES,
    OWNER,
    TABLES,
    VERSION_HISTORY,
    Table,
    dependency_waves,
    table_named,
)
from musterbook.session import run_concurrently
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Commit, Draft, Store

# Constraint types, in order of precedence when reporting a violation.
CONSTRAINTS = ("length", "required", "key", "reference")
INSERTED = "inserted"


class ConstraintError(ValueError):
    """Raised when appended rows violate a declared constraint."""


def fill_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the columns missing from `df`, set to their declared default or null. Explicit nulls are preserved."""
    if unknown_columns := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.select(
        "*",
        *[
            F.lit(field.default).cast(field.type).alias(field.name)
            for field in missing_fields
        ],
    )


def validate_inserts(
    commit: Commit, table: Table, df: DataFrame, enforced: Collection[str] = CONSTRAINTS
) -> DataFrame:
    """Validate rows against the table's constraints, treating rows with the same first key value as one insert.

    Returns:
        One row per `first_key`, with `rows_sent`, the `outcome` (the first of the `CONSTRAINTS` that any of
        its rows violates, otherwise 'inserted') and the `column_name` of that constraint.
    """
    checks: dict[tuple[str, str], Column] = {}
    checks |= {
        ("length", f.name): F.length(f.name) > f.limit for f in table.fields if f.limit
    }
    checks |= {
        ("required", f.name): F.isnull(f.name) for f in table.fields if f.required
    }
    checks["key", ", ".join(table.key)] = F.lit(False)
    key_check_index = len(checks) - 1
    for field in table.foreign_keys if "reference" in enforced else []:
        parent_ids_df = commit.read(field.parent).selectExpr(
            f"id AS {field.name}", f"true AS has_{field.name}"
        )
        df = skew_join(df, parent_ids_df, field.name, "left")
        checks["reference", field.name] = F.expr(
            f"{field.name} IS NOT NULL AND has_{field.name} IS NULL"
        )
    # Tag each row with the index of its first failed check, so both aggregations can take the minimum without sorting.
    violation_indexes = [
        F.when(is_violated, i)
        for i, ((kind, _), is_violated) in enumerate(checks.items())
        if kind in enforced
    ]
    checked_df = df.select(
        *table.key, F.coalesce(*violation_indexes, F.lit(len(checks))).alias("fault")
    )
    is_duplicate = F.lit("key" in enforced) & (F.count("*") > 1)
    outcomes = [
        {"outcome": kind, "column_name": column}
        for kind, column in [*checks, (INSERTED, None)]
    ]
    outcome = nested_literal(
        outcomes, "array<struct<outcome: string, column_name: string>>"
    )[F.min("fault")]
    return (
        union_all([checked_df, commit.read(table.name, *table.key)])
        .groupBy(*table.key)
        .agg(
            F.count("fault").alias("sent"),
            F.least(F.min("fault"), F.when(is_duplicate, key_check_index)).alias(
                "fault"
            ),
        )
        .filter("sent > 0")
        .groupBy(F.col(table.key[0]).alias("first_key"))
        .agg(F.sum("sent").alias("rows_sent"), outcome.alias("verdict"))
        .select("first_key", "rows_sent", "verdict.*")
    )


def append_rows(
    store: Store,
    table_name: str,
    df: DataFrame,
    enforced: Collection[str] = CONSTRAINTS,
) -> Commit:
    """Atomically append rows to a table as new files, or raise `ConstraintError` naming a violated constraint."""
    table = table_named(table_name)
    draft = with_declared_tables(store)
    # Materialize first, so that the rows written are exactly the rows that were validated.
    df = materialize(fill_missing_columns(df, table), "sent")
    if (
        violation := validate_inserts(draft, table, df, enforced)
        .filter(F.col("outcome") != INSERTED)
        .first()
    ):
        raise ConstraintError(
            f"{table.name}: the rows of {violation.first_key!r} break '{violation.outcome}' on {violation.column_name}"
        )
    draft.append(table.name, df.withColumn("date_imported", draft.stamp))
    return store.publish(draft)


def insert_rows(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Insert or reject each first-key group of rows as a whole, and return the results of `validate_inserts`."""
    table = table_named(table_name)
    draft = with_declared_tables(store)
    results_df = _insert_valid_rows(
        draft, table, materialize(fill_missing_columns(df, table), "sent")
    )
    store.publish(draft)
    return results_df


def _insert_valid_rows(draft: Draft, table: Table, df: DataFrame) -> DataFrame:
    results_df = materialize(validate_inserts(draft, table, df), "verdicts")
    valid_keys_df = results_df.filter(F.col("outcome") == INSERTED).selectExpr(
        f"first_key AS {table.key[0]}"
    )
    if not valid_keys_df.isEmpty():
        valid_df = skew_join(df, valid_keys_df, table.key[0], "semi")
        draft.append(table.name, valid_df.withColumn("date_imported", draft.stamp))
    return results_df


def insert_under_constraints(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Insert the latest snapshot, enforcing all declared constraints as a database would, and report the outcomes.

    Rows of a file with the same first key value form one insert. Parents are inserted first so that children can
    reference them, and all tables are published together. A dry run starts from the earlier snapshots.

    Returns:
        Per `file_name` and `first_key`: the `outcome`, `rows_sent`, and `rows_stored` under that key afterwards.
    """
    feed = LandedFeed(spark, path)
    deliveries = feed.deliveries(TABLES)
    latest_ids = sorted(
        id_ for file_name, id_ in deliveries if file_name == VERSION_HISTORY.file_name
    )[-1:]
    store = open_or_build_store(
        store_path,
        feed,
        DATA_TABLES,
        {id_ for _, id_ in deliveries if latest_ids and id_ < latest_ids[0]},
    )
    draft = with_declared_tables(store)

    def insert_latest_snapshot(table: Table) -> DataFrame:
        df = (
            feed.only(latest_ids)
            .rows(table)
            .withColumnRenamed("snapshot_id", "inserted_in")
        )
        return _insert_valid_rows(draft, table, df).withColumn(
            "file_name", F.lit(table.file_name)
        )

    result_dfs = []
    for level in dependency_waves(DATA_TABLES):
        result_dfs += run_concurrently(
            spark, [partial(insert_latest_snapshot, table) for table in level]
        )
    stored_df = store.publish(draft).read_across(
        [table.name for table in DATA_TABLES], f"id string, {OWNER} string"
    )
    grouped_by_key = stored_df.groupBy(
        F.expr("table_name || '.csv' AS file_name"),
        F.coalesce("id", OWNER).alias("first_key"),
    )
    return (
        union_all(result_dfs)
        .join(grouped_by_key.count(), ["file_name", "first_key"], "left")
        .selectExpr(
            "file_name",
            "first_key",
            "outcome",
            "rows_sent",
            "zeroifnull(count) AS rows_stored",
        )
    )


def append_with_defaults(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Append only the new rows from the latest keyword file, leaving the stored keywords unchanged.

    Only the key of each new (datasheet, keyword) pair is supplied, so the other columns take their declared
    defaults. `appended` flags these rows in the returned table. As in a load, the datasheet must have landed
    and keyword length is not enforced. A dry run starts from the earlier snapshots.
    """
    table = table_named("Datasheets_keywords")
    feed = LandedFeed(spark, path)
    snapshot_ids = feed.snapshots_with(table)
    store = open_or_build_store(store_path, feed, [table], snapshot_ids[:-1])
    known_ids_df = get_known_ids(feed, get_parent_tables([table]))
    latest_df = filter_known_parents(
        feed.only(snapshot_ids[-1:]).rows(table), known_ids_df, table.owner
    )
    new_keys_df = (
        latest_df.select(*table.key)
        .dropna()
        .distinct()
        .join(store.current().read(table.name), table.key, "anti")
    )
    commit = append_rows(store, table.name, new_keys_df, enforced=["required", "key"])
    is_appended = F.col("date_imported") == commit.stamp
    return commit.read(table.name).select(*table.columns, is_appended.alias("appended"))

"""Change detection between snapshots. Exports are always full, so changes are derived by comparison."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.convert import replace_empty_string, to_int
from musterbook.operators.history import changed_columns, drop_unchanged_versions
from musterbook.operators.joins import skew_join
from musterbook.operators.merge import deduplicate_keep_last
from musterbook.plans.loading.merging import (
    get_inserted_rows,
    get_last_mentions,
    merge_snapshots,
)
from musterbook.plans.loading.parents import get_parent_tables, get_known_ids
from musterbook.schema import OWNER, UNIVERSAL_FACTION, table_named
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize

# Tracked columns that affect gameplay. A change to the flavor text alone does not create a new version.
_RULE_STATE_COLUMNS = ["faction_id", "name", "cp_cost", "cost", "description"]


def datasheet_changes(spark: SparkSession, path: str) -> DataFrame:
    """List the datasheets that each snapshot inserts or modifies, along with the changed columns."""
    table = table_named("Datasheets")
    rows = LandedFeed(spark, path).rows(table).dropna(subset=table.key)
    versions = deduplicate_keep_last(rows, ["id", "snapshot_id"], ["row_id"])
    return drop_unchanged_versions(
        versions, table.key, "snapshot_id", table.values
    ).select(
        "snapshot_id",
        "id",
        F.expr("IF(previous IS NULL, 'insert', 'update') AS change_type"),
        changed_columns(table.values).alias("changed_columns"),
    )


def rule_history(
    spark: SparkSession, path: str, history_path: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the rules, with `valid_from` inclusive and `valid_to` exclusive.

    The table is written to the new directory `history_path` (scratch space by default). Query it with `as_of`.
    """
    key_columns = ["file_name", "id"]
    rules = (
        LandedFeed(spark, path)
        .landed("raw_rules")
        .dropna(subset=["id"])
        .withColumn(
            "faction_id", replace_empty_string(F.col("faction_id"), UNIVERSAL_FACTION)
        )
        .select(
            *key_columns,
            F.col("snapshot_id").alias("valid_from"),
            "row_id",
            *_RULE_STATE_COLUMNS,
        )
    )
    versions = drop_unchanged_versions(
        deduplicate_keep_last(rules, [*key_columns, "valid_from"], ["row_id"]),
        key_columns,
        "valid_from",
        _RULE_STATE_COLUMNS,
    )
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy(*key_columns).orderBy("valid_from"))
        .alias("valid_to")
    )
    return materialize(
        versions.select(*key_columns, "valid_from", valid_to, *_RULE_STATE_COLUMNS),
        "history",
        history_path,
    )


def as_of(history: DataFrame, snapshot_id: int) -> DataFrame:
    """Return the rows of a `rule_history` table that are valid as of the given snapshot."""
    valid_to = F.col("valid_to")
    return history.filter(
        (F.col("valid_from") <= snapshot_id)
        & (valid_to.isNull() | (valid_to > snapshot_id))
    )


def ability_changes(spark: SparkSession, path: str) -> DataFrame:
    """List the ability rows added, removed or modified by the latest snapshot that contains the abilities file."""
    table = table_named("Datasheets_abilities")
    feed = LandedFeed(spark, path)
    snapshot_ids = feed.snapshots_with(table)
    known_ids = get_known_ids(feed, get_parent_tables([table]))
    latest_rows = feed.only(snapshot_ids[-1:]).rows(table)
    previous_rows = merge_snapshots(
        table, feed.only(snapshot_ids[:-1]).rows(table), known_ids
    )
    replaced_rows = skew_join(
        previous_rows,
        get_last_mentions(table, latest_rows, known_ids).select(OWNER),
        OWNER,
        "semi",
    )

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(*table.key, F.struct(*table.values).alias(struct_name))

    return (
        pack_values(replaced_rows, "old")
        .join(
            pack_values(get_inserted_rows(table, latest_rows, known_ids), "new"),
            table.key,
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *table.key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'modified' END AS change_type",
            "old.ability_id AS old_ability_id",
            "new.ability_id AS new_ability_id",
            "old.name AS old_name",
            "new.name AS new_name",
        )
    )


def points_cost_changes(spark: SparkSession, path: str) -> DataFrame:
    """List every change in points cost. Non-numeric costs, such as 'free', are ignored."""
    table = table_named("Datasheets_models_cost").only(["cost"])
    feed = LandedFeed(spark, path)
    costs = (
        get_inserted_rows(
            table, feed.rows(table), get_known_ids(feed, get_parent_tables([table]))
        )
        .select(*table.key, "snapshot_id", to_int(F.col("cost")).alias("new_cost"))
        .dropna(subset=["new_cost"])
    )
    # Rows are already deduplicated, so each key has at most one row per snapshot.
    snapshot_window = Window.partitionBy(*table.key).orderBy("snapshot_id")
    return (
        costs.select(
            *table.key,
            "snapshot_id",
            F.lag("snapshot_id").over(snapshot_window).alias("previous_snapshot_id"),
            F.lag("new_cost").over(snapshot_window).alias("old_cost"),
            "new_cost",
        )
        .filter("new_cost <> old_cost")
        .withColumn("cost_change", F.expr("bigint(new_cost) - old_cost"))
    )

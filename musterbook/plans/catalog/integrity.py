"""Integrity checks for problems that are tolerated on load, such as unknown parents and missing child rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.plans.audits.cells import packed, unpacked
from musterbook.plans.catalog.access import Catalog, open_catalog, stacked
from musterbook.schema import DATA_TABLES, OWNER, PARENT_TABLES, Field, Table

# Child tables in which every playable unit must have rows, keyed by the flag column that marks them as missing.
_REQUIRED_CHILD_TABLES = {
    "no_models": "Datasheets_models",
    "no_keywords": "Datasheets_keywords",
    "no_wargear": "Datasheets_wargear",
    "no_composition": "Datasheets_unit_composition",
    "no_cost": "Datasheets_models_cost",
}


def _count_unknown_factions(catalog: Catalog) -> DataFrame:
    """Return the `count` of datasheets per unmatched `faction_id`, including null."""
    counts_df = catalog.read("Datasheets", "faction_id").groupBy("faction_id").count()
    return counts_df.join(
        catalog.read("Factions", "id").toDF("faction_id"), "faction_id", "anti"
    )


def orphan_faction_ids(spark: SparkSession, path: str) -> DataFrame:
    """List faction IDs that are referenced by datasheets but missing from the factions table.

    As with SQL's NOT IN, null is returned only if the factions table is empty. Spark's NOT IN would
    broadcast that table regardless of its size, so this uses an anti join and a count instead.
    """
    catalog = open_catalog(spark, path)
    no_factions = catalog.read("Factions", "id").agg(F.count("*")).scalar() == 0
    return (
        _count_unknown_factions(catalog)
        .filter(F.col("faction_id").isNotNull() | no_factions)
        .select("faction_id")
    )


def orphan_datasheet_count(spark: SparkSession, path: str) -> DataFrame:
    """Count the datasheets whose faction is null or unknown."""
    unmatched_df = _count_unknown_factions(open_catalog(spark, path))
    return unmatched_df.agg(F.expr("zeroifnull(sum(count)) AS orphaned_datasheets"))


def incomplete_datasheets(spark: SparkSession, path: str) -> DataFrame:
    """List units that are missing a known source, models, keywords, wargear, a composition or a cost."""
    catalog = open_catalog(spark, path)
    child_flags_df = (
        union_all(
            catalog.read(name, OWNER).withColumn("child", F.lit(name))
            for name in _REQUIRED_CHILD_TABLES.values()
        )
        .groupBy(OWNER)
        .agg(
            *[
                F.expr(f"NOT bool_or(child = '{name}') AS {flag}")
                for flag, name in _REQUIRED_CHILD_TABLES.items()
            ]
        )
    )
    units_df = catalog.read("Datasheets", "id", "name", "source_id").withColumnRenamed(
        "id", OWNER
    )
    sources_df = catalog.read("Source", "id").selectExpr(
        "id AS source_id", "false AS no_source"
    )
    flag_cols = ["no_source", *_REQUIRED_CHILD_TABLES]
    return (
        skew_join(units_df, sources_df, "source_id", "left")
        .join(child_flags_df, OWNER, "left")
        .fillna(True, flag_cols)
        .filter(" OR ".join(flag_cols))
        .select(OWNER, "name", *flag_cols)
    )


def stored_violations(spark: SparkSession, path: str) -> DataFrame:
    """Count the stored rows that violate a 'not_null', 'length' or 'foreign_key' constraint, per column.

    Parquet does not enforce constraints, and the standard importer loads values that it cannot fix. An empty
    result means the catalog could be copied into a database that enforces all the declared constraints.
    """

    def build_cell_expr(field: Field) -> str | None:
        if not (field.required or field.limit):
            return None
        column = f"`{field.name}`"
        is_null = f"{column} IS NULL" if field.required else "false"
        is_too_long = f"length({column}) > {field.limit}" if field.limit else "false"
        parent_id = column if field.parent else "string(NULL)"
        return f"{is_null} AS not_null, {is_too_long} AS length, {parent_id} AS id, '{field.parent or ''}' AS parent"

    def select_candidate_cells(table: Table) -> dict[str, str]:
        cells_expr = packed(table, build_cell_expr)["cells"]
        return {
            "cells": f"filter({cells_expr}, cell -> cell.not_null OR cell.length OR cell.id IS NOT NULL)"
        }

    catalog = open_catalog(spark, path)
    group_cols = ["file_name", "column_name"]
    candidates_df = (
        unpacked(stacked(catalog, DATA_TABLES, select_candidate_cells))
        .groupBy(*group_cols, "not_null", "length", "id", "parent")
        .count()
    )
    parents_df = union_all(
        catalog.read(table.name, "id").selectExpr(
            "id", f"'{table.name}' AS parent", "true AS is_known"
        )
        for table in PARENT_TABLES
    )
    return (
        skew_join(candidates_df, parents_df, ["id", "parent"], "left")
        .withColumn("foreign_key", F.expr("id IS NOT NULL AND is_known IS NULL"))
        .unpivot(
            [*group_cols, "count"],
            ["not_null", "length", "foreign_key"],
            "kind",
            "is_broken",
        )
        .filter("is_broken")
        .groupBy(*group_cols, "kind")
        .agg(F.sum("count").alias("row_count"))
    )

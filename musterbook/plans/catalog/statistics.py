"""Counts and rankings over the loaded catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.convert import to_int
from musterbook.operators.frames import create_literal_df, union_all
from musterbook.operators.joins import skew_join
from musterbook.operators.ranking import top_n_per_group
from musterbook.plans.catalog.access import open_catalog, row_counts
from musterbook.schema import (
    CHILD_TABLES,
    OWNER,
    RULE_TABLES,
    TABLES,
    UNIVERSAL_FACTION,
    Table,
)


def latest_data_version(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest version in the version history."""
    versions_df = open_catalog(spark, path).read("Last_update", "last_update")
    return versions_df.agg(F.max("last_update").alias("latest_data_version"))


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count the rows in each of the 19 tables, including empty tables."""
    zero_counts = [{"file_name": table.file_name, "row_count": 0} for table in TABLES]
    return (
        create_literal_df(spark, zero_counts, "file_name: string, row_count: bigint")
        .unionByName(row_counts(open_catalog(spark, path)))
        .groupBy(F.expr("replace(file_name, '.csv') AS table_name"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def faction_overview(spark: SparkSession, path: str) -> DataFrame:
    """Count each faction's units, distinct sources and rules of each type."""
    catalog = open_catalog(spark, path)
    units_df = catalog.read(
        "Datasheets", "faction_id", "source_id", "virtual"
    ).withColumn("kind", F.lit("Datasheets"))
    rule_dfs = [
        catalog.read(table.name, "faction_id").withColumn("kind", F.lit(table.name))
        for table in RULE_TABLES
    ]
    counts_df = (
        union_all([units_df, *rule_dfs])
        .groupBy("faction_id")
        .agg(
            F.expr("count_if(kind = 'Datasheets') AS datasheets"),
            F.expr("count_if(virtual) AS virtual_datasheets"),
            F.expr("count(DISTINCT source_id) AS sources"),
            *[
                F.expr(f"count_if(kind = '{table.name}') AS {table.name.lower()}")
                for table in RULE_TABLES
            ],
        )
    )
    factions_df = catalog.read("Factions", "id", "name").toDF("faction_id", "faction")
    return factions_df.join(counts_df, "faction_id", "left").fillna(0)


def rule_usage(spark: SparkSession, path: str) -> DataFrame:
    """Count the units and factions that use each rule, to identify unused rules and cross-faction usage.

    `foreign_datasheets` counts units from a faction other than the rule's, and is 0 for universal rules.
    Usage is pre-aggregated by faction before the join to the rules, so widely used rules do not cause skew.
    """
    catalog = open_catalog(spark, path)
    rule_key = ["id", "file_name"]

    def read_rule_links(table: Table) -> DataFrame:
        links_df = catalog.read(table.name, OWNER, table.target.name).toDF(OWNER, "id")
        if table.target not in table.key_fields:
            links_df = links_df.dropna().distinct()
        return links_df.withColumn("file_name", F.lit(table.target.parent_file))

    rule_table_names = [table.name for table in RULE_TABLES]
    usage_df = union_all(
        read_rule_links(table)
        for table in CHILD_TABLES
        if table.target and table.target.parent in rule_table_names
    )
    units_df = catalog.read("Datasheets", "id", "faction_id").toDF(
        OWNER, "user_faction"
    )
    faction_counts_df = (
        skew_join(usage_df, units_df, OWNER).groupBy(*rule_key, "user_faction").count()
    )
    rules_df = union_all(
        catalog.read(table.name, "id", "name", "faction_id").withColumn(
            "file_name", F.lit(table.file_name)
        )
        for table in RULE_TABLES
    )
    is_cross_faction = f"faction_id NOT IN (user_faction, '{UNIVERSAL_FACTION}')"
    return (
        union_all([rules_df, skew_join(faction_counts_df, rules_df, rule_key)])
        .groupBy("file_name", "id", "name")
        .agg(
            F.expr("zeroifnull(sum(count)) AS datasheets"),
            F.expr("count(user_faction) AS factions"),
            F.expr(f"sum(IF({is_cross_faction}, count, 0)) AS foreign_datasheets"),
        )
    )


def cheapest_units(spark: SparkSession, path: str, n: int = 3) -> DataFrame:
    """Return the `n` cheapest units per faction and role, ranked by their minimum numeric cost."""
    catalog = open_catalog(spark, path)
    min_costs_df = (
        catalog.read("Datasheets_models_cost", OWNER, "cost")
        .groupBy(OWNER)
        .agg(F.min(to_int(F.col("cost"))).alias("points"))
        .dropna()
    )
    units_df = catalog.read(
        "Datasheets", "id", "faction_id", "role", "name"
    ).withColumnRenamed("id", OWNER)
    ranked_df = top_n_per_group(
        units_df.join(min_costs_df, OWNER),
        ["faction_id", "role"],
        ["points", OWNER],
        n,
        "rank_no",
    )
    return ranked_df.select(OWNER, "faction_id", "role", "rank_no", "name", "points")

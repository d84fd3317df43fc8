"""Graph queries over leaders and the units they can attach to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.frames import union_all
from musterbook.operators.graph import find_component_roots, shortest_paths
from musterbook.operators.joins import fan_out_join, skew_join
from musterbook.plans.catalog.access import Catalog, open_catalog
from musterbook.schema import OWNER
from musterbook.storage.scratch import materialize


def _read_attachments(
    catalog: Catalog, leader_alias: str, unit_alias: str
) -> DataFrame:
    return catalog.read("Datasheets_leader", OWNER, "attached_datasheet_id").toDF(
        leader_alias, unit_alias
    )


def leader_groups(spark: SparkSession, path: str) -> DataFrame:
    """Group units by connected component of the attachment graph. `group_id` is the component's smallest ID."""
    catalog = open_catalog(spark, path)
    members_df = find_component_roots(
        _read_attachments(catalog, "source", "target")
    ).toDF(OWNER, "group_id")
    sizes_df = members_df.groupBy("group_id").agg(F.expr("count(*) + 1 AS group_size"))
    unit_groups_df = (
        catalog.read("Datasheets", "id")
        .toDF(OWNER)
        .join(members_df, OWNER, "left")
        .withColumn("group_id", F.coalesce("group_id", OWNER))
    )
    return skew_join(unit_groups_df, sizes_df, "group_id", "left").fillna(
        1, ["group_size"]
    )


def leader_chains(spark: SparkSession, path: str) -> DataFrame:
    """List the units reachable from each leader through attachments, with the shortest path length in hops.

    A leader that is reachable from itself is part of a cycle.
    """
    paths_df = shortest_paths(
        _read_attachments(open_catalog(spark, path), "source", "target")
    )
    return paths_df.toDF("leader_id", "reached_id", "hops")


def attached_unit_stratagems(spark: SparkSession, path: str) -> DataFrame:
    """For each leader-unit pair, count the stratagems of each side, their intersection and their union.

    The intersection is computed by probing the longer stratagem list with the shorter one, which avoids
    a row explosion for units that have both many stratagems and many attachments.
    """
    catalog = open_catalog(spark, path)
    pair_cols = ["leader_id", "attached_id"]
    links_df = materialize(
        catalog.read("Datasheets_stratagems", OWNER, "stratagem_id"), "links"
    )
    counts_df = links_df.groupBy(OWNER).count()
    pairs_df = skew_join(
        _read_attachments(catalog, *pair_cols),
        counts_df.toDF("leader_id", "leader_stratagems"),
        "leader_id",
        "left",
    )
    pairs_df = skew_join(
        pairs_df,
        counts_df.toDF("attached_id", "unit_stratagems"),
        "attached_id",
        "left",
    )
    pairs_df = materialize(pairs_df.fillna(0), "pairs")

    oriented_df = pairs_df.selectExpr(
        *pair_cols,
        "IF(leader_stratagems <= unit_stratagems, leader_id, attached_id) AS shorter",
        "IF(leader_stratagems <= unit_stratagems, attached_id, leader_id) AS longer",
    )
    candidate_count = pairs_df.selectExpr(
        "zeroifnull(sum(least(leader_stratagems, unit_stratagems)))"
    ).first()[0]
    candidates_df = fan_out_join(
        links_df.toDF("shorter", "stratagem_id"),
        oriented_df,
        "shorter",
        candidate_count,
    )
    shared_df = skew_join(
        candidates_df,
        links_df.toDF("longer", "stratagem_id"),
        ["longer", "stratagem_id"],
        "semi",
    )
    return (
        union_all([pairs_df, shared_df.select(*pair_cols, "stratagem_id")])
        .groupBy(*pair_cols)
        .agg(
            F.max("leader_stratagems").alias("leader_stratagems"),
            F.max("unit_stratagems").alias("unit_stratagems"),
            F.count("stratagem_id").alias("shared"),
        )
        .withColumn("combined", F.expr("leader_stratagems + unit_stratagems - shared"))
    )

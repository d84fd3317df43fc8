"""Listings that join units to their faction, wargear, rules and source book."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import search_form
from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.operators.ranking import add_row_numbers
from musterbook.plans.catalog.access import Catalog, open_catalog
from musterbook.schema import OWNER, table_named

# Maps each array column of a datasheet card to its child table and element columns, with sort keys first.
_CARD_ARRAY_SPECS = {
    "keywords": ("Datasheets_keywords", ["keyword"]),
    "models": ("Datasheets_models", ["line", "name", "m", "t", "sv", "w", "ld", "oc"]),
    "wargear": (
        "Datasheets_wargear",
        ["line", "line_in_wargear", "name", "a", "bs_ws", "s", "ap", "d"],
    ),
    "costs": ("Datasheets_models_cost", ["line", "description", "cost"]),
}
# Maximum number of a unit's rules to look up by ID. Above this, join against the full rule table.
_MAX_LOOKUP_RULES = 200


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def _read_names(
    catalog: Catalog, table_name: str, id_alias: str, name_alias: str
) -> DataFrame:
    return catalog.read(table_name, "id", "name").toDF(id_alias, name_alias)


def _read_unit_rows(
    catalog: Catalog, table_name: str, datasheet_id: str | None, *columns: str
) -> DataFrame:
    """Read columns from the datasheets table or a child table, optionally filtered by `datasheet_id`."""
    if datasheet_id is None:
        return catalog.read(table_name, *columns)
    return catalog.lookup(
        table_name, table_named(table_name).key[0], [datasheet_id], *columns
    )


def read_linked_rules(
    catalog: Catalog, link_table: str, *columns: str, datasheet_id: str | None = None
) -> DataFrame:
    """Join a link table to `columns` of the rules it references, optionally filtered by `datasheet_id`."""
    table = table_named(link_table)
    target = table.target
    links_df = _read_unit_rows(catalog, table.name, datasheet_id, *table.key)
    if (
        datasheet_id is not None
        and len(link_rows := links_df.take(_MAX_LOOKUP_RULES + 1)) <= _MAX_LOOKUP_RULES
    ):
        rules_df = catalog.lookup(
            target.parent,
            "id",
            [link[target.name] for link in link_rows],
            "id",
            *columns,
        )
    else:
        rules_df = catalog.read(target.parent, "id", *columns)
    return skew_join(
        links_df, rules_df.withColumnRenamed("id", target.name), target.name
    ).select(*table.key, *columns)


def datasheets_by_faction(
    spark: SparkSession, path: str, faction: str | None = None
) -> DataFrame:
    """List units per faction, optionally filtered by faction name. `sort_no` orders each faction's units by name."""
    catalog = open_catalog(spark, path)
    units_df = catalog.read(
        "Datasheets", "id", "faction_id", "name", "role"
    ).withColumnRenamed("id", OWNER)
    factions_df = _apply_optional_filter(
        _read_names(catalog, "Factions", "faction_id", "faction"), "faction", faction
    )
    joined_df = skew_join(units_df, factions_df, "faction_id").select(
        OWNER, "faction_id", "faction", "name", "role"
    )
    return add_row_numbers(
        joined_df, "faction_id", [F.asc_nulls_last("name"), OWNER], "sort_no"
    )


def wargear_profiles(
    spark: SparkSession, path: str, datasheet_id: str | None = None
) -> DataFrame:
    """List weapon profiles per unit, optionally filtered by `datasheet_id`. `sort_no` gives their printed order."""
    catalog = open_catalog(spark, path)
    order_cols = ["line", "line_in_wargear"]
    profile_cols = ["name", "range", "type", "a", "bs_ws", "s", "ap", "d"]
    wargear_df = _read_unit_rows(
        catalog, "Datasheets_wargear", datasheet_id, OWNER, *order_cols, *profile_cols
    )
    units_df = _read_unit_rows(catalog, "Datasheets", datasheet_id, "id", "name").toDF(
        OWNER, "unit"
    )
    numbered_df = add_row_numbers(wargear_df, OWNER, order_cols, "sort_no")
    return skew_join(numbered_df, units_df, OWNER).select(
        OWNER, "sort_no", "unit", *profile_cols
    )


def stratagems_by_datasheet(
    spark: SparkSession, path: str, datasheet_id: str | None = None
) -> DataFrame:
    """List each unit's stratagems with their cost and phase, optionally filtered by `datasheet_id`."""
    rule_cols = ["name", "type", "cp_cost", "phase"]
    return read_linked_rules(
        open_catalog(spark, path),
        "Datasheets_stratagems",
        *rule_cols,
        datasheet_id=datasheet_id,
    )


def detachment_rules_by_datasheet(spark: SparkSession, path: str) -> DataFrame:
    """Union each unit's enhancements and detachment abilities. Only enhancements have a cost."""
    catalog = open_catalog(spark, path)
    enhancements_df = read_linked_rules(
        catalog, "Datasheets_enhancements", "name", "detachment", "cost"
    ).selectExpr(
        OWNER,
        "'enhancement' AS kind",
        "enhancement_id AS rule_id",
        "name",
        "detachment",
        "cost",
    )
    abilities_df = read_linked_rules(
        catalog, "Datasheets_detachment_abilities", "name", "detachment"
    ).selectExpr(
        OWNER,
        "'detachment_ability' AS kind",
        "detachment_ability_id AS rule_id",
        "name",
        "detachment",
    )
    return union_all([enhancements_df, abilities_df])


def leader_attachments(
    spark: SparkSession, path: str, leader: str | None = None
) -> DataFrame:
    """List the units that each leader can attach to, optionally filtered by leader name."""
    catalog = open_catalog(spark, path)
    links_df = catalog.read("Datasheets_leader", OWNER, "attached_datasheet_id").toDF(
        "leader_id", "attached_id"
    )
    leaders_df = _apply_optional_filter(
        _read_names(catalog, "Datasheets", "leader_id", "leader"), "leader", leader
    )
    units_df = _read_names(catalog, "Datasheets", "attached_id", "can_attach_to")
    return skew_join(
        skew_join(links_df, leaders_df, "leader_id"), units_df, "attached_id"
    )


def resolved_abilities(spark: SparkSession, path: str) -> DataFrame:
    """List all ability lines, filling missing names and descriptions from the referenced shared ability."""
    catalog = open_catalog(spark, path)
    columns = [OWNER, "line", "ability_id", "name", "description", "type", "parameter"]
    shared_df = catalog.read("Abilities", "id", "name", "description")
    shared_df = shared_df.toDF("ability_id", "shared_name", "shared_description")
    fill_exprs = {
        column: F.expr(
            f"IF({column} <> '' OR ability_id IS NULL, {column}, shared_{column})"
        )
        for column in ("name", "description")
    }
    lines_df = catalog.read("Datasheets_abilities", *columns)
    return (
        skew_join(lines_df, shared_df, "ability_id", "left")
        .withColumns(fill_exprs)
        .select(*columns)
    )


def datasheet_cards(spark: SparkSession, path: str) -> DataFrame:
    """Build one nested document per unit with its faction, source, keywords, models, wargear and costs.

    All four arrays are collected in one shuffle. A card holds all of a unit's child rows in a single row;
    for units too large for that, use `wargear_profiles` and the other flat listings.
    """
    catalog = open_catalog(spark, path)

    def read_array_elements(array_col: str) -> DataFrame:
        table_name, columns = _CARD_ARRAY_SPECS[array_col]
        element = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
        return catalog.read(table_name, OWNER, *columns).select(
            OWNER, element.alias(array_col)
        )

    units_df = catalog.read(
        "Datasheets", "id", "name", "faction_id", "source_id"
    ).withColumnRenamed("id", OWNER)
    units_df = skew_join(
        units_df,
        _read_names(catalog, "Factions", "faction_id", "faction"),
        "faction_id",
        "left",
    )
    units_df = skew_join(
        units_df,
        _read_names(catalog, "Source", "source_id", "source_name"),
        "source_id",
        "left",
    )
    headers_df = units_df.select(
        OWNER, F.struct("name", "faction", "source_name").alias("head")
    )
    return (
        union_all([headers_df, *map(read_array_elements, _CARD_ARRAY_SPECS)])
        .groupBy(OWNER)
        .agg(
            F.first("head", ignorenulls=True).alias("head"),
            *[
                F.sort_array(F.collect_list(array_col)).alias(array_col)
                for array_col in _CARD_ARRAY_SPECS
            ],
        )
        .filter("head IS NOT NULL")
        .select(OWNER, "head.*", *_CARD_ARRAY_SPECS)
    )


def keyword_search(
    spark: SparkSession,
    path: str,
    required: Collection[str] = ("Footborne", "Officer"),
    excluded: Collection[str] = ("Veteran",),
) -> DataFrame:
    """Find units with all `required` keywords and no `excluded` ones, ignoring case and surrounding spaces."""
    catalog = open_catalog(spark, path)
    criteria = [(word, True) for word in required] + [
        (word, False) for word in excluded
    ]
    conditions = [
        F.bool_or(F.col("keyword") == search_form(F.lit(word))) == expected
        for word, expected in criteria
    ]
    match_flags_df = (
        catalog.read("Datasheets_keywords", OWNER, "keyword")
        .withColumn("keyword", search_form(F.col("keyword")))
        .groupBy(OWNER)
        .agg(
            F.count("*").alias("keyword_count"),
            F.array_min(F.array(F.lit(True), *conditions)).alias("suits"),
        )
    )
    return (
        catalog.read("Datasheets", "id", "name", "faction_id")
        .withColumnRenamed("id", OWNER)
        .join(match_flags_df, OWNER, "inner" if required else "left")
        .filter("suits IS NOT FALSE")
        .selectExpr(
            OWNER, "name", "faction_id", "zeroifnull(keyword_count) AS keyword_count"
        )
    )


def recent_errata(spark: SparkSession, path: str, days: int = 90) -> DataFrame:
    """List units whose source has an errata date within `days` of the latest errata date across all sources."""
    catalog = open_catalog(spark, path)
    sources_df = catalog.read("Source", "id", "name", "version", "errata_date")
    latest_errata_date = sources_df.agg(F.max("errata_date")).scalar()
    recent_sources_df = (
        sources_df.withColumnsRenamed({"id": "source_id", "name": "source_name"})
        .withColumn("age_days", F.date_diff(latest_errata_date, "errata_date"))
        .filter(F.col("age_days") <= days)
    )
    units_df = catalog.read("Datasheets", "id", "name", "source_id").withColumnRenamed(
        "id", OWNER
    )
    return skew_join(units_df, recent_sources_df, "source_id")

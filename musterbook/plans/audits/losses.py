"""Reports on data that is skipped, overwritten or coerced on load, to prevent silent data loss."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.convert import CONVERTERS
from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.operators.partitions import repartition_by_row_count
from musterbook.plans.audits.cells import cells
from musterbook.plans.loading.parents import get_parent_tables, get_known_ids
from musterbook.plans.loading.screening import (
    FILE_NAME_EXPR,
    extract_key_entries,
    validate_entry_batch,
)
from musterbook.schema import CHILD_TABLES, DATA_TABLES, OWNER, Field, table_named
from musterbook.sources.feed import Scan
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize


def rejected_rows(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine the landed rows that are rejected when their snapshot is loaded, and return them with the reason.

    The reason is 'unknown_datasheet', 'unknown_target', 'null_key' or 'duplicate'. The rows are written with
    their `raw_values` to the new directory `quarantine_path`, which defaults to scratch storage. Validation
    reads only the key columns; raw values are fetched afterwards.
    """
    feed = LandedFeed(spark, path)
    known_ids_df = get_known_ids(feed, get_parent_tables(DATA_TABLES))
    entries = extract_key_entries(feed.scans(DATA_TABLES))
    row_count = entries.total()
    # Salt already rejected rows with their row_id, so null keys and orphans skip deduplication and cause no skew.
    validated_df = validate_entry_batch(entries, known_ids_df, row_count).withColumn(
        "apart", F.expr("IF(reason IS NULL, NULL, row_id)")
    )
    key_cols = ["owner", "key_rest", "file_no", "snapshot_id", "apart"]
    rejected_df = (
        repartition_by_row_count(validated_df, row_count, *key_cols)
        .withColumn("kept_row_id", F.max("row_id").over(Window.partitionBy(*key_cols)))
        .filter("reason IS NOT NULL OR row_id < kept_row_id")
        .selectExpr(
            f"{FILE_NAME_EXPR} AS file_name",
            "row_id",
            "snapshot_id",
            "coalesce(reason, 'duplicate') AS reason",
        )
    )
    quarantined_df = feed.with_raw_values(materialize(rejected_df, "rejected"))
    return materialize(quarantined_df, "quarantine", quarantine_path).select(
        *rejected_df.columns
    )


def _find_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return each duplicate key with its highest `row_id` as `kept_row_id`."""
    counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"), F.max("row_id").alias("kept_row_id")
    )
    return counts_df.filter("copies > 1").drop("copies")


def conflicting_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """List the values lost in deduplication when a snapshot has conflicting rows for the same rule ID."""
    rules_df = LandedFeed(spark, path).landed("raw_rules")
    key_cols = ["id", "file_name", "snapshot_id"]
    value_cols = [
        column for column in rules_df.columns if column not in (*key_cols, "row_id")
    ]
    duplicates_df = materialize(
        skew_join(rules_df, _find_duplicate_keys(rules_df, key_cols), key_cols),
        "repeats",
    )
    latest_df = duplicates_df.filter("row_id = kept_row_id").select(
        "kept_row_id", F.struct(*value_cols).alias("kept")
    )
    stack_args = ", ".join(
        f"'{column}', `{column}`, kept.`{column}`" for column in value_cols
    )
    return (
        skew_join(
            duplicates_df.filter("row_id < kept_row_id"), latest_df, "kept_row_id"
        )
        .selectExpr(
            "*",
            f"stack({len(value_cols)}, {stack_args}) AS (column_name, lost_value, kept_value)",
        )
        .filter("NOT lost_value <=> kept_value")
        .select(
            "row_id",
            "column_name",
            "snapshot_id",
            "file_name",
            "id",
            "kept_row_id",
            "lost_value",
            "kept_value",
        )
    )


def value_fix_report(spark: SparkSession, path: str) -> DataFrame:
    """Count values changed by type conversion or defaults, per snapshot, column and fix type, with an example.

    Blanks are reported as 'defaulted' or 'blank_to_null'. Unparseable values are reported as 'unreadable',
    or as 'forced_false' in boolean columns.
    """

    def flag_fixes(scan: Scan) -> Scan:
        fix_cols = {
            f"{field.name}_fix": _fix(field)
            for field in scan.fields
            if field.is_converted
        }
        return Scan(
            scan.rows.withColumns(fix_cols).dropna("all", subset=list(fix_cols)),
            scan.tables,
        )

    def build_cell_expr(field: Field) -> str | None:
        return (
            f"`{field.name}` AS text, {field.name}_fix AS fix"
            if field.is_converted
            else None
        )

    tables = [
        table
        for table in DATA_TABLES
        if any(field.is_converted for field in table.fields)
    ]
    return (
        cells(
            map(flag_fixes, LandedFeed(spark, path).text_scans(tables)),
            build_cell_expr,
            "snapshot_id",
        )
        .filter("fix IS NOT NULL")
        .groupBy("snapshot_id", "file_name", "column_name", "fix")
        .agg(F.count("*").alias("row_count"), F.min("text").alias("example"))
    )


def _fix(field: Field) -> Column:
    raw_value = F.col(field.name)
    fix_type = F.when(
        raw_value == "", "defaulted" if field.if_blank else "blank_to_null"
    )
    if field.type == "boolean":
        return fix_type.when(~raw_value.rlike(r"(?i)\A(true|false)\z"), "forced_false")
    if field.type in CONVERTERS:
        return fix_type.when(
            raw_value.isNotNull() & CONVERTERS[field.type](raw_value).isNull(),
            "unreadable",
        )
    return fix_type


def late_parents(spark: SparkSession, path: str) -> DataFrame:
    """List datasheets that arrived after their child rows, or never arrived, with the arrival snapshot.

    Late-arriving parents resolve with the next export. A null `parent_arrived_in` requires manual investigation.
    """
    feed = LandedFeed(spark, path)
    children_df = union_all(
        scan.rows.select(OWNER, "file_name", "snapshot_id")
        for scan in feed.text_scans(CHILD_TABLES)
    )
    child_counts_df = (
        children_df.dropna(subset=[OWNER])
        .groupBy(OWNER, "file_name", "snapshot_id")
        .count()
    )
    known_ids_df = get_known_ids(feed, [table_named("Datasheets")]).withColumnRenamed(
        "id", OWNER
    )
    return (
        skew_join(child_counts_df, known_ids_df, OWNER, "left")
        .filter("known_since IS NULL OR known_since > snapshot_id")
        .groupBy(OWNER)
        .agg(
            F.sum("count").alias("rows_skipped"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("snapshot_id").alias("first_skipped_in"),
            F.min("known_since").alias("parent_arrived_in"),
        )
    )

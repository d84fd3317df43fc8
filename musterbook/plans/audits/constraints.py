"""Checks for primary key, not-null, foreign key and length constraints.

The checks cover all landed rows, including duplicates and orphans, and validate each snapshot as delivered.
Each check scans a landed table once, regardless of how many files the table contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.plans.audits.cells import cells
from musterbook.plans.loading.parents import get_known_ids, flag_known_parents
from musterbook.plans.loading.screening import FILE_NAME_EXPR, key_parts
from musterbook.schema import DATA_TABLES, PARENT_TABLES, Field
from musterbook.sources.feed import Scan, union_scans
from musterbook.sources.landed import LandedFeed


def primary_key_report(spark: SparkSession, path: str) -> DataFrame:
    """List duplicate primary keys within each snapshot. Line numbers are compared numerically."""
    has_single_column_key = F.col("file_name").isin(
        [table.file_name for table in PARENT_TABLES]
    )
    row_key = F.when(has_single_column_key, F.col("owner")).otherwise(
        F.concat_ws("|", "owner", "key_rest")
    )
    return (
        union_scans(
            LandedFeed(spark, path).scans(DATA_TABLES),
            key_parts,
            "snapshot_id",
            "row_id",
        )
        .groupBy("snapshot_id", "file_no", "owner", "key_rest")
        .agg(
            F.expr("count(owner, key_rest) AS copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
        .filter("copies > 1")
        .withColumn("file_name", F.expr(FILE_NAME_EXPR))
        .select(
            "snapshot_id",
            "file_name",
            row_key.alias("row_key"),
            "copies",
            "first_row_id",
            "last_row_id",
        )
    )


def not_null_report(spark: SparkSession, path: str) -> DataFrame:
    """Count nulls and blanks per snapshot and required column, after type conversion and defaults."""

    def count_missing(scan: Scan) -> Scan:
        agg_exprs = ["count(*) AS rows_checked"]
        for field in (field for field in scan.fields if field.required):
            is_blank = f"`{field.name}` = ''" if field.type == "string" else "false"
            agg_exprs.append(f"count_if(`{field.name}` IS NULL) AS {field.name}_nulls")
            agg_exprs.append(f"count_if({is_blank}) AS {field.name}_blanks")
        return Scan(
            scan.rows.groupBy("file_name", "snapshot_id").agg(*map(F.expr, agg_exprs)),
            scan.tables,
        )

    def build_cell_expr(field: Field) -> str | None:
        return (
            f"{field.name}_nulls AS null_values, {field.name}_blanks AS blank_values"
            if field.required
            else None
        )

    report_df = cells(
        map(count_missing, LandedFeed(spark, path).scans(DATA_TABLES)),
        build_cell_expr,
        "snapshot_id",
        "rows_checked",
    )
    return report_df.select(
        "snapshot_id",
        "file_name",
        "column_name",
        "rows_checked",
        "null_values",
        "blank_values",
    )


def length_report(spark: SparkSession, path: str) -> DataFrame:
    """List values that exceed their column's maximum length in code points. Requires no shuffle."""

    def prefilter(scan: Scan) -> Scan:
        # Byte length is an upper bound on the code point count and is available without scanning the string.
        is_oversized = " OR ".join(
            f"octet_length(`{f.name}`) > {f.limit}" for f in scan.fields if f.limit
        )
        return Scan(scan.rows.filter(is_oversized), scan.tables)

    def build_cell_expr(field: Field) -> str | None:
        return (
            f"length(`{field.name}`) AS actual_length, {field.limit} AS max_length"
            if field.limit
            else None
        )

    return (
        cells(
            map(prefilter, LandedFeed(spark, path).text_scans(DATA_TABLES)),
            build_cell_expr,
            "snapshot_id",
            "row_id",
        )
        .filter("actual_length > max_length")
        .select(
            "file_name",
            "row_id",
            "column_name",
            "snapshot_id",
            "actual_length",
            "max_length",
        )
    )


def foreign_key_report(spark: SparkSession, path: str) -> DataFrame:
    """Count, per snapshot and foreign key, the rows and distinct values whose parent had not yet been delivered.

    Rows are pre-aggregated by value before the parent join, so a hot key is looked up once per snapshot.
    """

    def build_cell_expr(field: Field) -> str | None:
        return (
            f"'{field.parent_file}' AS points_to, `{field.name}` AS id"
            if field.parent
            else None
        )

    feed = LandedFeed(spark, path)
    group_cols = ["snapshot_id", "file_name", "column_name", "points_to"]
    scans = feed.scans(table for table in DATA_TABLES if table.foreign_keys)
    counts_df = (
        cells(scans, build_cell_expr, "snapshot_id")
        .groupBy(*group_cols, "id")
        .agg(F.count("id").alias("uses"))
    )
    return (
        flag_known_parents(
            counts_df, get_known_ids(feed, PARENT_TABLES), "id", "points_to", "is_known"
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(uses) AS rows_checked"),
            F.expr("sum(IF(is_known, 0, uses)) AS orphan_rows"),
            F.expr("count_if(NOT is_known AND uses > 0) AS orphan_values"),
        )
        .withColumnRenamed("points_to", "parent_file")
    )

"""Validate that downloaded files are readable, have the expected columns and are not empty.

Findings are returned as data rather than raised, so one bad file does not block validation of the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.delimited import clean_name, split_records
from musterbook.schema import FILE_NAMES
from musterbook.sources.exports import extract_export_versions
from musterbook.sources.pieces import (
    get_declared_fields,
    failure,
    is_readable,
    get_split_field,
    read_pieces,
    with_header,
)

# SQL expression for the detail of each finding type, ordered from most to least severe.
_FINDING_EXPRS = {
    "failed": "error",
    "missing_columns": "IF(size(missing) > 0, to_json(missing), NULL)",
    "no_rows": "IF(success AND row_count = 0, 'the file holds only a header', NULL)",
    "extra_columns": "IF(size(extra) > 0, to_json(extra), NULL)",
}
_READABLE_FINDING_EXPRS = {
    "readable": "IF(success, row_count || ' rows, ' || file_size || ' bytes', NULL)"
}


def inspect_pieces(pieces: DataFrame) -> DataFrame:
    """Validate each piece of a batch or streaming DataFrame independently, without a shuffle.

    Adds `success`, `error`, `file_size`, `column_count`, `row_count`, `has_issues`, and the `missing` and
    `extra` header names. Raw names are compared, so a stray byte-order mark or a trailing delimiter is
    reported even though the importer tolerates it.
    """
    pieces_with_status = pieces.filter(
        get_split_field(pieces, "is_first", F.lit(True))
    ).withColumns(
        {
            "success": is_readable(),
            "error": failure(),
            "content": F.when(is_readable(), F.col("content")),
        }
    )
    file_size = get_split_field(pieces, "file_size", F.octet_length("content"))
    row_count = get_split_field(
        pieces, "file_rows", F.array_size(split_records(F.col("content"))) - 1
    )
    return (
        with_header(pieces_with_status)
        .withColumn("expected", get_declared_fields()["header"])
        .withColumns(
            {
                "file_size": F.when(F.col("success"), file_size)
                .otherwise(0)
                .cast("bigint"),
                "column_count": F.expr("zeroifnull(array_size(header))"),
                "row_count": F.zeroifnull(row_count).cast("bigint"),
                "missing": F.expr("coalesce(array_except(expected, header), array())"),
                "extra": F.expr("coalesce(array_except(header, expected), array())"),
            }
        )
        .withColumn(
            "has_issues",
            F.expr("success AND (size(missing) + size(extra) > 0 OR row_count = 0)"),
        )
        .drop("content", "header", "expected")
    )


def expected_files(pieces: DataFrame) -> DataFrame:
    """Return the 19 expected `file_name` values for each `export_id`."""
    return (
        pieces.select("export_id")
        .distinct()
        .withColumn("file_name", F.explode(F.lit(FILE_NAMES)))
    )


def inspect_exports(pieces: DataFrame) -> DataFrame:
    """Run `inspect_pieces` and add a failed row for each expected file that is missing from an export."""
    missing_files = (
        expected_files(pieces)
        .join(
            pieces.select("export_id", "file_name").distinct(),
            ["export_id", "file_name"],
            "anti",
        )
        .selectExpr(
            "*", "false AS success", "'the export does not have this file' AS error"
        )
    )
    return inspect_pieces(pieces).unionByName(missing_files, allowMissingColumns=True)


def summarize(pieces: DataFrame) -> DataFrame:
    """Return one row per export with its validation totals, declared version and verdict."""
    totals = (
        inspect_exports(pieces)
        .groupBy("export_id")
        .agg(
            F.expr("count(*) AS files_tested"),
            F.expr("count_if(success) AS successful"),
            F.expr("count_if(NOT success) AS failed"),
            F.expr("count_if(has_issues) AS with_issues"),
            F.expr("sum(row_count) AS total_rows"),
            F.expr("sum(file_size) AS total_bytes"),
        )
    )
    versions = extract_export_versions(pieces).selectExpr(
        "export_id", "nullif(last_update, '') AS last_update"
    )
    verdict_expr = "CASE WHEN failed > 0 THEN 'fail' WHEN with_issues > 0 THEN 'warn' ELSE 'pass' END"
    return totals.join(versions, "export_id").withColumn(
        "verdict", F.expr(verdict_expr)
    )


def list_findings(pieces: DataFrame) -> DataFrame:
    """Return one row per problem found in a piece or an export, with a human-readable `detail`."""
    return _explode_findings(pieces, _FINDING_EXPRS)


def account_for_files(pieces: DataFrame) -> DataFrame:
    """Return each export's `list_findings` rows by severity, then its 'readable' files with row and byte counts."""
    finding_exprs = _FINDING_EXPRS | _READABLE_FINDING_EXPRS
    severity_rank = F.array_position(F.lit(list(finding_exprs)), F.col("finding"))
    return _explode_findings(pieces, finding_exprs).orderBy(
        "export_id", severity_rank, "file_name", "file_id"
    )


def _explode_findings(pieces: DataFrame, finding_exprs: dict[str, str]) -> DataFrame:
    map_args = ", ".join(
        f"'{finding}', {detail_expr}" for finding, detail_expr in finding_exprs.items()
    )
    return (
        inspect_exports(pieces)
        .selectExpr(
            "export_id",
            "file_name",
            "file_id",
            f"explode(map({map_args})) AS (finding, detail)",
        )
        .filter("detail IS NOT NULL")
    )


def validate_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Validate each downloaded piece and report its readability, size, row count and column counts."""
    return inspect_pieces(read_pieces(spark, path)).selectExpr(
        "file_id",
        "export_id",
        "file_name",
        "success",
        "error",
        "file_size",
        "column_count",
        "row_count",
        "size(missing) AS missing_columns",
        "size(extra) AS extra_columns",
        "has_issues",
    )


def validation_summary(spark: SparkSession, path: str) -> DataFrame:
    """Report whether each export can be imported: 'fail' if a file failed or is missing, else 'warn' or 'pass'."""
    return summarize(read_pieces(spark, path))


def validation_findings(spark: SparkSession, path: str) -> DataFrame:
    """List the findings behind each verdict: errors for failed or missing files, and issues in the other files."""
    return list_findings(read_pieces(spark, path))


def missing_and_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Report the status of all 19 files in each export, to show which tables an import would leave unchanged."""
    pieces = read_pieces(spark, path)
    status_expr = """
        CASE WHEN pieces = 0 THEN 'missing'
             WHEN readable_pieces = 0 THEN 'failed'
             WHEN row_count = 0 THEN 'empty'
             WHEN readable_pieces < pieces THEN 'partial'
             ELSE 'complete'
        END
    """
    return (
        inspect_pieces(pieces.filter(F.col("file_name").isin(FILE_NAMES)))
        .unionByName(expected_files(pieces), allowMissingColumns=True)
        .groupBy("export_id", "file_name")
        .agg(
            F.expr("count(file_id) AS pieces"),
            F.expr("count_if(success) AS readable_pieces"),
            F.expr("zeroifnull(sum(row_count)) AS row_count"),
            F.expr("zeroifnull(sum(file_size)) AS file_size"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def column_differences(spark: SparkSession, path: str) -> DataFrame:
    """List each piece's missing columns (errors) and extra columns (warnings).

    `after_cleaning` is false if stripping byte-order marks and padding resolves the finding.
    """
    missing_findings_expr = """
        transform(missing, name -> struct(
            name AS column_name, 'missing' AS finding, 'error' AS severity,
            NOT array_contains(names, name) AS after_cleaning))
    """
    allowed_names = F.array_append(get_declared_fields()["header"], "")
    extra_findings = F.transform(
        "extra",
        lambda name: F.struct(
            name.alias("column_name"),
            F.lit("extra").alias("finding"),
            F.lit("warning").alias("severity"),
            (~F.array_contains(allowed_names, clean_name(name))).alias(
                "after_cleaning"
            ),
        ),
    )
    return (
        inspect_pieces(read_pieces(spark, path))
        .select(
            "file_id",
            "file_name",
            F.inline(F.concat(F.expr(missing_findings_expr), extra_findings)),
        )
        .select(
            "file_id",
            "column_name",
            "file_name",
            "finding",
            "severity",
            "after_cleaning",
        )
    )

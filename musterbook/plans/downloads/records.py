"""Inspect the headers, records and fields of downloaded files, exactly as the importer parses them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import shorten
from musterbook.operators.frames import with_column_evaluated_once
from musterbook.schema import table_named
from musterbook.sources.pieces import (
    explode_data_records,
    prepare_readable_pieces,
    read_pieces,
    cast_to_table_schema,
    with_cells,
)
from musterbook.storage.scratch import materialize


def clean_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each header field's raw name, cleaned name and target table column, if any."""
    target_column_expr = (
        "get(declared.name, int(array_position(positions, position)) - 1)"
    )
    return (
        prepare_readable_pieces(read_pieces(spark, path))
        .select("*", F.posexplode("header").alias("position", "raw_name"))
        .selectExpr(
            "file_id",
            "position + 1 AS field_no",
            "raw_name",
            "nullif(names[position], '') AS clean_name",
            f"{target_column_expr} AS target_column",
        )
    )


def scan_export_fields(spark: SparkSession, path: str) -> DataFrame:
    """Explode all readable pieces into one row per record and named column, with the raw field value.

    Blank fields are '' and fields missing from a short record are null. For duplicate column names, the last is used.
    """
    sorted_columns_expr = "sort_array(transform(names, (name, place) -> struct(name AS column_name, place AS position)))"
    deduplicated_columns_expr = """
        filter(by_name, (field, place) ->
            field.column_name <> '' AND field.column_name IS DISTINCT FROM get(by_name, place + 1).column_name)
    """
    readable_pieces = with_column_evaluated_once(
        prepare_readable_pieces(read_pieces(spark, path)),
        "by_name",
        F.expr(sorted_columns_expr),
    )
    readable_pieces = with_column_evaluated_once(
        readable_pieces, "columns", F.expr(deduplicated_columns_expr)
    )
    return (
        explode_data_records(readable_pieces)
        .select("file_id", "row_no", "fields", F.inline("columns"))
        .selectExpr(
            "file_id", "row_no", "column_name", "get(fields, position) AS field_value"
        )
    )


def sample_preview(spark: SparkSession, path: str) -> DataFrame:
    """Preview the first records of each downloaded piece to help spot misaligned or corrupt columns."""
    return preview(read_pieces(spark, path))


def preview(pieces: DataFrame, records: int = 3, width: int = 50) -> DataFrame:
    """Return the first `records` of each readable piece, with raw column names and values truncated to `width`."""
    return (
        explode_data_records(prepare_readable_pieces(pieces), first=records)
        .select("*", F.posexplode("header").alias("position", "column_name"))
        .select(
            "file_id",
            "file_name",
            F.expr("int(row_no) AS row_no"),
            F.expr("position + 1 AS field_no"),
            "column_name",
            shorten(F.get("fields", "position"), width).alias("preview"),
        )
    )


def ragged_records(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Quarantine and return the records whose field count does not match their header.

    Records are written with their header and all fields to the new directory `quarantine_path` (scratch space
    by default). Partition `kind=long` holds records that an import drops, and `kind=short` those that it pads.
    """
    malformed_records = (
        explode_data_records(prepare_readable_pieces(read_pieces(spark, path)))
        .filter("size(fields) <> size(header)")
        .selectExpr(
            "file_id",
            "row_no",
            "file_name",
            "header",
            "fields",
            "IF(too_long, 'long', 'short') AS kind",
        )
    )
    return materialize(
        malformed_records, "ragged", quarantine_path, partition_by="kind"
    ).selectExpr(
        "file_id",
        "row_no",
        "file_name",
        "kind",
        "size(header) AS header_fields",
        "size(fields) AS record_fields",
        "fields[0] AS first_field",
    )


def read_files(pieces: DataFrame, table_name: str) -> DataFrame:
    """Read one table's records and cast them to its declared schema, without validating or merging them."""
    table = table_named(table_name)
    records = explode_data_records(
        prepare_readable_pieces(pieces.filter(F.col("file_name") == table.file_name))
    )
    return cast_to_table_schema(
        with_cells(records.filter("NOT too_long")),
        table,
        "file_id",
        "row_no",
        "export_id",
    )


def read_wargear_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the wargear files of all exports into a common schema, even if their headers differ."""
    return read_files(read_pieces(spark, path), "Datasheets_wargear")

"""Parsing of downloaded files, stored as one row per *piece* (file part), each with its own header.

A large file arrives as several pieces. A piece is the unit of parallelism: all transformations here are
row-wise and need no shuffle.

A piece too large for one row is divided into *splits*, which share its `file_id` and repeat its header. Each split
has a `cut` struct with `is_first`, `rows_before` (the number of data records in earlier splits), and the whole
piece's `file_rows` and `file_size`. For unsplit pieces, `cut` is null or absent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.convert import convert_fields
from musterbook.functions.delimited import (
    clean_name,
    first_record,
    first_records,
    has_records,
    last_index_of,
    split_fields,
    split_records,
)
from musterbook.functions.text import nested_literal
from musterbook.operators.frames import with_column_evaluated_once
from musterbook.schema import TABLES, Table

PIECES_TABLE = "export_files"
PIECE_SCHEMA = (
    "file_id bigint, export_id bigint, file_name string, fetched_at timestamp_ntz, "
    "http_status int, content string"
)
MIN_HTTP_ERROR_STATUS = 400


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read all downloaded pieces from the landing folder at `path`."""
    return spark.read.schema(PIECE_SCHEMA).parquet(f"{path}/{PIECES_TABLE}.parquet")


def is_readable() -> Column:
    """Return whether the download succeeded and its body contains at least a header. Never null."""
    return F.coalesce(
        (F.col("http_status") < MIN_HTTP_ERROR_STATUS) & has_records(F.col("content")),
        F.lit(False),
    )


def failure() -> Column:
    """Return the error message for an unreadable piece, or null if the piece is readable."""
    status = F.col("http_status")
    return (
        F.when(status.isNull(), "the server did not answer")
        .when(status >= MIN_HTTP_ERROR_STATUS, F.concat(F.lit("HTTP status "), status))
        .when(~is_readable(), "the body holds no header")
    )


def get_split_field(pieces: DataFrame, field: str, default: Column) -> Column:
    """Return a field of the `cut` struct, or `default` for an unsplit piece."""
    return F.coalesce(f"cut.{field}", default) if "cut" in pieces.columns else default


def get_declared_fields() -> Column:
    """Return the declared fields for the row's `file_name` in order, or null if it is not one of the 19 files."""
    fields_by_file = {
        table.file_name: [
            {"name": f.name, "header": f.header, "renamed": f.renamed, "type": f.type}
            for f in table.fields
        ]
        for table in TABLES
    }
    field_type = "struct<name: string, header: string, renamed: string, type: string>"
    return F.try_element_at(
        nested_literal(fields_by_file, f"map<string, array<{field_type}>>"),
        F.col("file_name"),
    )


def with_header(pieces: DataFrame) -> DataFrame:
    """Add `header`, the raw fields of the first record, and `names`, the normalized column names."""
    pieces = pieces.withColumn("header", first_record(F.col("content")))
    pieces = with_column_evaluated_once(pieces, "header", split_fields(F.col("header")))
    return with_column_evaluated_once(
        pieces, "names", F.transform("header", clean_name)
    )


def prepare_readable_pieces(pieces: DataFrame) -> DataFrame:
    """Filter to readable pieces and resolve each declared column's header position, once per piece.

    Adds the `with_header` columns, `declared`, and a parallel `positions` array holding each column's header
    index, or null if the column is missing. Columns are matched by name to tolerate schema drift.
    """
    names = F.col("names")

    def find_position(field: Column) -> Column:
        return F.coalesce(
            last_index_of(names, field["renamed"]),
            last_index_of(names, field["header"]),
        )

    return (
        with_header(pieces.filter(is_readable()))
        .withColumn("declared", get_declared_fields())
        .withColumn("positions", F.transform("declared", find_position))
    )


def explode_data_records(pieces: DataFrame, first: int | None = None) -> DataFrame:
    """Explode prepared pieces into one row per data record, optionally limited to `first` records per piece.

    Adds `row_no` (1-based within the piece), `fields`, and `too_long`, which is true when the
    record has more fields than the header.
    """
    content = F.col("content")
    rows_before = get_split_field(pieces, "rows_before", F.lit(0).cast("bigint"))
    row_no = F.col("place") + rows_before
    row_filter = F.col("place") > 0
    if first is not None:
        pieces = pieces.filter(rows_before < first)
        content = first_records(content, first + 1)
        row_filter &= row_no <= first
    records = pieces.select(
        "*", F.posexplode(split_records(content)).alias("place", "record")
    ).filter(row_filter)
    return (
        with_column_evaluated_once(records, "fields", split_fields(F.col("record")))
        .withColumn("row_no", row_no)
        .selectExpr(
            "* EXCEPT (content, record, place)",
            "size(fields) > size(header) AS too_long",
        )
    )


def with_cells(records: DataFrame) -> DataFrame:
    """Add `cell_0`, `cell_1`, etc.: raw values in declared order, null if missing from the header or record."""
    max_fields = max(len(table.fields) for table in TABLES)
    return records.selectExpr(
        "*",
        *[f"get(fields, get(positions, {n})) AS cell_{n}" for n in range(max_fields)],
    )


def cast_to_table_schema(
    records: DataFrame, table: Table, *passthrough_exprs: str
) -> DataFrame:
    """Select `passthrough_exprs`, followed by one file's cells renamed and cast to the table's declared columns."""
    cell_exprs = [f"cell_{n} AS `{column}`" for n, column in enumerate(table.columns)]
    return convert_fields(
        records.selectExpr(*passthrough_exprs, *cell_exprs), table.fields
    )

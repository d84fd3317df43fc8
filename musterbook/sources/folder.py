"""Reader for a single export stored as plain files in a folder."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions.delimited import (
    BYTE_ORDER_MARK,
    ends_inside_quotes,
    first_record,
    split_records,
)
from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.schema import FILE_NAMES
from musterbook.storage.scratch import materialize

MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
LINES_PER_CHUNK = 1_000

# Spark decodes up to 4,096 rows of a row group per batch, which uses too much memory when rows hold large strings.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "64"}


def read_export_folder(
    spark: SparkSession,
    folder: str,
    export_id: int,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a folder's files on the executors and return them as pieces.

    A file is either `<folder>/Factions.csv` or a folder of that name containing part files, each with its own
    header. A piece's `file_id` is its path, so part files are ordered by name.
    Files larger than `max_whole_file_bytes` are returned as multiple splits, which does not affect results.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    is_large = F.col("length") > max_whole_file_bytes
    contents = files.filter(~is_large).selectExpr(
        "path", "make_valid_utf8(string(content)) AS content"
    )
    if large_paths := [
        file.path for file in files.filter(is_large).select("path").collect()
    ]:
        contents = union_all([contents, split_files(spark, large_paths)])
    parent_dir = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    return contents.select(
        F.col("path").alias("file_id"),
        F.lit(export_id).cast("bigint").alias("export_id"),
        F.when(parent_dir.isin(FILE_NAMES), parent_dir)
        .otherwise(F.substring_index("path", "/", -1))
        .alias("file_name"),
        F.localtimestamp().alias("fetched_at"),
        F.lit(200).alias("http_status"),
        *contents.columns[1:],
    )


def split_files(
    spark: SparkSession, paths: list[str], lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Split files of any size on record boundaries, in parallel, repeating the file's header in each split.

    Spark can split a file at any line break, but a quoted field may span lines. Lines are therefore grouped
    into chunks first. If a chunk starts inside a quoted field, the remainder of that record is moved to the
    preceding split.

    Returns:
        A DataFrame with `path`, `content` and the `cut` struct described in `musterbook.sources.pieces`.
    """
    chunks = _read_line_chunks(spark, paths, lines_per_chunk)
    parts = chunks.join(_compute_chunk_carryover(chunks), ["path", "chunk"]).selectExpr(
        "path",
        "chunk AS place",
        "stack(2, open_cut, left(text, handed_back), chunk, substr(text, handed_back + 1)) AS (cut, part)",
    )
    splits = (
        parts.filter("part <> ''")
        .groupBy("path", F.col("cut").alias("chunk"))
        .agg(_concat_in_order("place", "part"))
    )
    text = F.col("text")
    stats = {
        "records": F.array_size(split_records(text)),
        "size": F.octet_length(text),
        "opening": first_record(text),
    }
    splits = materialize(splits.withColumns(stats), "cuts", **_SMALL_ROW_GROUP_OPTIONS)
    # `head` is the split containing the header, or the first split if the file has only empty lines.
    file_stats = splits.groupBy("path").agg(
        F.expr("min(struct(records = 0, chunk, opening)) AS head"),
        F.expr("greatest(sum(records) - 1, 0) AS file_rows"),
        F.expr("sum(size) AS file_size"),
    )
    offsets = _add_prefix_aggregate(
        splits.select("path", "chunk", "records"), F.sum, "records", "records_before"
    )
    return (
        skew_join(
            splits.join(offsets.drop("records"), ["path", "chunk"]), file_stats, "path"
        )
        .withColumn("is_first", F.expr("chunk = head.chunk"))
        .filter("is_first OR records > 0")
        .selectExpr(
            "path",
            r"IF(is_first, text, head.opening || '\r\n' || text) AS content",
            "struct(is_first, greatest(records_before - 1, 0) AS rows_before, file_rows, file_size) AS cut",
        )
    )


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    ).alias("text")


def _read_line_chunks(
    spark: SparkSession, paths: list[str], lines_per_chunk: int
) -> DataFrame:
    """Read files as chunks of lines. Concatenating `text` in `chunk` order reproduces the file at `path` exactly."""
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        r"make_valid_utf8(value) || '\n' AS line",
        "octet_length(value) + 1 AS size",
    )
    grouped = lines.groupBy(
        "path",
        "file_size",
        F.expr(f"struct(block, line_no DIV {lines_per_chunk} AS run) AS chunk"),
    )
    chunks = grouped.agg(
        _concat_in_order("line_no", "line"), F.sum("size").alias("size")
    )
    chunks = materialize(chunks, "chunks", **_SMALL_ROW_GROUP_OPTIONS)
    # The line reader strips the 3-byte BOM, and the last line gets a line feed even if it had none. File size minus
    # total chunk size detects both cases: 3 or 2 means a stripped BOM, and 2 or -1 means an added line feed.
    corrections = chunks.groupBy("path").agg(
        F.expr(
            "IF(max(file_size) - sum(size) IN (3, 2), min(chunk), NULL) AS lost_mark"
        ),
        F.expr(
            "IF(max(file_size) - sum(size) IN (2, -1), max(chunk), NULL) AS gained_line_feed"
        ),
    )
    bom_expr = f"IF(chunk = lost_mark, '{BYTE_ORDER_MARK}', '')"
    text_expr = f"{bom_expr} || IF(chunk = gained_line_feed, left(text, length(text) - 1), text) AS text"
    return skew_join(chunks, materialize(corrections, "ends"), "path").selectExpr(
        "path", "chunk", text_expr
    )


def _compute_chunk_carryover(chunks: DataFrame) -> DataFrame:
    """Compute how much of each chunk belongs to the preceding split.

    `handed_back` is the number of leading characters to move, and `open_cut` is the first chunk of that split.

    Each chunk either resets the quote state to a fixed value, preserves it, or toggles it. The state at the start of
    a chunk is therefore the state after the last resetting chunk, inverted once for each toggling chunk since.
    """
    text_in_quotes = F.concat(F.lit('"'), "text")
    states = chunks.select(
        "path",
        "chunk",
        ends_inside_quotes(F.col("text")).alias("from_outside"),
        ends_inside_quotes(text_in_quotes).alias("from_inside"),
        (F.length(first_record(text_in_quotes)) - 1).alias("overhang"),
        F.length("text").alias("length"),
    )
    states = _add_prefix_aggregate(
        states, F.sum, "int(from_outside AND NOT from_inside)", "flips"
    ).fillna({"flips": 0})
    reset_state_expr = "IF(from_outside = from_inside, struct(chunk, int(from_inside) - flips AS state), NULL)"
    states = _add_prefix_aggregate(states, F.max, reset_state_expr, "settled")
    states = states.withColumn(
        "handed_back",
        F.expr("IF((zeroifnull(settled.state) + flips) % 2 <> 0, overhang, 0)"),
    )
    states = _add_prefix_aggregate(
        states, F.max, "IF(handed_back < length, chunk, NULL)", "open_cut"
    )
    return states.select("path", "chunk", "handed_back", "open_cut")


def _add_prefix_aggregate(
    chunks: DataFrame, agg_fn: Callable[[str], Column], expr: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the running sum or maximum of the SQL `expr` over the file's preceding chunks.

    A window partitioned by file would sort all of its chunks in one task. Instead, the window is partitioned by
    input block, and each block gets an extra leading row holding the aggregate of all preceding blocks.
    """
    chunks = materialize(
        chunks.selectExpr("*", "chunk.block", f"{expr} AS own"), output_col
    )

    def aggregate_preceding(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return agg_fn("own").over(window)

    block_totals = chunks.groupBy("path", "block").agg(agg_fn("own").alias("own"))
    return (
        union_all(
            [
                chunks,
                block_totals.withColumn("own", aggregate_preceding("block", "path")),
            ]
        )
        .withColumn(output_col, aggregate_preceding("chunk", "path", "block"))
        .filter("chunk IS NOT NULL")
        .drop("block", "own")
    )

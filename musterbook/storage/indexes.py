"""Indexes that let a lookup skip files that cannot contain the requested value.

A table's data files are range-partitioned by its key. Whenever new ones are published, an *index segment* is written too:

    <root>/indexes/<unique id>/copies/    a copy of the new rows per secondary index column, range-partitioned by its value
    <root>/indexes/<unique id>/bounds/    the min and max value of each new data file and each file in copies/

A copied row records its source data file and is valid only while that file is part of the table. Segments are
therefore never rewritten, and the cost of index maintenance is proportional to the rows that a commit writes.
"""

from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.storage.scratch import materialize, write_parquet

# Depth of a file below the store root. Commits record relative paths, so a store can be moved.
_FILE_DEPTH = 4
_BOUNDS_SCHEMA = "index_name string, source_file string, low string, high string"
# Metadata columns that a secondary index adds to the table's own columns.
COPY_COLUMNS = ("index_name", "index_value", "copied_from")


def source_file() -> Column:
    """Return the source file of each row read from a store, relative to the store root."""
    return F.substring_index("_metadata.file_path", "/", -_FILE_DEPTH).alias(
        "source_file"
    )


def extract_table_name(data_file: Column | str) -> Column:
    """Extract the table name from a data file path relative to the store root."""
    return F.substring_index(F.substring_index(data_file, "/", 2), "/", -1)


def relative_path(uri: str) -> str:
    """Return a file's path relative to the store root."""
    return "/".join(uri.split("/")[-_FILE_DEPTH:])


def folder_of(path: str) -> str:
    """Return the output folder of a write, given that folder or one of its files."""
    return "/".join(path.split("/")[: _FILE_DEPTH - 1])


def is_under_paths(file: Column, paths: Collection[str]) -> Column:
    """Check whether a file or its parent folder is in `paths`."""
    return file.isin(paths) | F.substring_index(file, "/", _FILE_DEPTH - 1).isin(paths)


def range_partition_and_sort(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Range-partition and sort rows so they are written as sorted, non-overlapping files."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def write_index_segment(
    root: str, df: DataFrame, leading_key: str, indexes: Mapping[str, Collection[str]]
) -> str:
    """Write an index segment for new data files and return its path relative to `root`.

    Args:
        root: The store root.
        df: A scan of the new data files, from tables whose key starts with `leading_key`.
        leading_key: The first key column. Lookups on it read the data files directly.
        indexes: The indexed columns of each table.
    """
    segment = f"indexes/{uuid4().hex}"
    min_max_aggs = [
        F.min("index_value").alias("low"),
        F.max("index_value").alias("high"),
    ]
    bounds_df = (
        df.select(source_file(), F.col(leading_key).cast("string").alias("index_value"))
        .groupBy("source_file")
        .agg(*min_max_aggs)
        .withColumn(
            "index_name",
            F.concat(extract_table_name("source_file"), F.lit(f".{leading_key}")),
        )
    )
    if secondary_indexes := [
        (table, column)
        for table, columns in indexes.items()
        for column in columns
        if column != leading_key
    ]:
        stack_args = [
            f"'{column}', string(`{column}`)"
            for column in sorted({column for _, column in secondary_indexes})
        ]
        index_entries = F.expr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (index_name, index_value)"
        )
        copies_df = (
            df.filter(
                extract_table_name(source_file()).isin(
                    {table for table, _ in secondary_indexes}
                )
            )
            .select("*", source_file().alias("copied_from"), index_entries)
            .filter("index_value IS NOT NULL")
            .withColumn(
                "index_name",
                F.concat_ws(".", extract_table_name("copied_from"), "index_name"),
            )
            .filter(F.col("index_name").isin(list(map(".".join, secondary_indexes))))
        )
        # Use the leading key as a tie-breaker to spread skewed values across many files and tasks.
        copies_df = range_partition_and_sort(
            copies_df, ["index_name", "index_value", leading_key]
        )
        materialized_df = materialize(copies_df, "copies", f"{root}/{segment}/copies")
        bounds_df = bounds_df.unionByName(
            materialized_df.groupBy(source_file(), "index_name").agg(*min_max_aggs)
        )
    write_parquet(bounds_df, f"{root}/{segment}/bounds")
    return segment


def find_candidate_files(
    spark: SparkSession,
    segments: Collection[str],
    index_name: str,
    string_values: list[Column],
) -> list[str]:
    """Return the files whose min/max range, as recorded in `segments`, contains any of `string_values`."""
    if not segments or not string_values:
        return []
    bounds_df = spark.read.schema(_BOUNDS_SCHEMA).parquet(
        *[f"{segment}/bounds" for segment in segments]
    )
    is_in_range = F.exists(
        F.array(*string_values),
        lambda value: value.between(F.col("low"), F.col("high")),
    )
    return [
        row.source_file
        for row in bounds_df.filter(
            (F.col("index_name") == index_name) & is_in_range
        ).collect()
    ]

"""Approximate statistics with documented error bounds, for quickly profiling large snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators.bloom import filter_definitely_absent
from musterbook.operators.frames import union_all
from musterbook.schema import OWNER
from musterbook.sources.landed import LANDED_TABLES, LandedFeed

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / 2,000.
_PERCENTILE_ACCURACY = 2_000
# With this many counters, the error in a frequent item's count is below 0.04% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 256


def approx_distinct_link_keys(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct datasheets and targets per link file and snapshot. A drop indicates a truncated export.

    `pairs_so_far` is the cumulative distinct link count, estimated by merging the per-snapshot sketches.
    """

    def build_sketch_expr(*columns: str) -> str:
        # Hash the values because the sketch ignores empty strings.
        not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"hll_sketch_agg(IF({not_null_condition}, xxhash64({', '.join(columns)}), NULL), {_HLL_LOG_BUCKETS})"

    cumulative_window = Window.partitionBy("file_name").orderBy("snapshot_id")
    return (
        LandedFeed(spark, path)
        .landed("raw_links")
        .groupBy("snapshot_id", "file_name")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"hll_sketch_estimate({build_sketch_expr(OWNER)}) AS datasheets"),
            F.expr(f"hll_sketch_estimate({build_sketch_expr('target_id')}) AS targets"),
            F.expr(f"{build_sketch_expr(OWNER, 'target_id')} AS pairs"),
        )
        .withColumn(
            "pairs_so_far",
            F.hll_sketch_estimate(F.hll_union_agg("pairs").over(cumulative_window)),
        )
        .drop("pairs")
    )


def approx_text_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile length of rule texts; count and maximum are exact."""
    text_columns = ["name", "legend", "description"]
    return (
        LandedFeed(spark, path)
        .landed("raw_rules")
        .select(
            "file_name", *[F.length(column).alias(column) for column in text_columns]
        )
        .unpivot("file_name", text_columns, "column_name", "length")
        .groupBy("file_name", "column_name")
        .agg(
            F.count("length").alias("value_count"),
            F.percentile_approx("length", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "at"
            ),
            F.max("length").alias("max_length"),
        )
        .filter("value_count > 0")
        .selectExpr(
            "file_name",
            "column_name",
            "value_count",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
            "max_length",
        )
    )


def approx_hot_link_targets(
    spark: SparkSession, path: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the link targets that account for roughly `min_share` or more of all link rows, in a single pass.

    Uses a frequent-items sketch instead of an exact count per target. With the default threshold, every target
    with at least 0.2% of the rows is reported, and none with less than 0.1%.
    """
    if min_share < 10 / _MAX_TRACKED_ITEMS:
        raise ValueError(
            f"the sketch cannot tell shares below {10 / _MAX_TRACKED_ITEMS}"
        )
    # At most 1 / min_share targets can qualify, so the top-k result includes all of them.
    top_k = int(2 / min_share)
    return (
        LandedFeed(spark, path)
        .landed("raw_links")
        .filter("target_id IS NOT NULL")
        .selectExpr(
            "to_json(array(file_name, target_id)) AS item",
            f"spark_partition_id() % {_MERGE_GROUPS} AS part",
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.expr("count(*) AS row_count"),
        )
        # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
            F.sum("row_count").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total AS total_rows"
        )
        .filter(F.col("count") >= F.col("total_rows") * min_share)
        .withColumn("item", F.from_json("item", "array<string>"))
        .selectExpr(
            "item[0] AS file_name",
            "item[1] AS target_id",
            "count AS estimated_rows",
            "total_rows",
        )
    )


def approx_orphan_screen(spark: SparkSession, path: str) -> DataFrame:
    """Flag datasheet ids that child rows reference but no snapshot contains, with exact orphan row counts.

    Child rows are checked against a Bloom filter of the datasheet ids, and only flagged rows are
    shuffled. A valid id is never flagged; about one orphan in 3,000 goes undetected.
    """
    feed = LandedFeed(spark, path)
    child_keys = union_all(
        feed.landed(name).select(OWNER)
        for name, tables in LANDED_TABLES.items()
        if tables[0].is_child
    )
    datasheet_ids = feed.landed("raw_datasheets").select(F.col("id").alias(OWNER))
    return (
        filter_definitely_absent(child_keys, datasheet_ids, OWNER)
        .groupBy(OWNER)
        .agg(F.count("*").alias("child_rows"))
    )

"""Skew-safe joins of rows to their group aggregates, where one group may hold a large part of the corpus."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.sizing import fits_broadcast
from musterbook.storage.scratch import materialize

# Target rows per salt bucket. Larger groups are split across several buckets.
SLICE_ROWS = 200_000
# Target rows per salt bucket when each row is joined to a full text.
TEXT_SLICE_ROWS = 2_000
# Salt buckets grow with the input as needed to keep the number of salted groups below this limit.
_MAX_HOT_GROUPS = 100_000


def join_groups(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Materialize `groups` and join it to the documents in `rows`, by broadcast if small, else by `salted_join`."""
    groups = materialize(groups, f"groups-by-{key}")
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), key, how)
    return salted_join(rows, groups, [key], "doc_id", how)


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups`, salting hot keys so that each large group is spread across many tasks.

    The result matches a plain join, and skew is handled with or without adaptive query execution. Only the hot keys
    are broadcast. Each covers more than 1 / `_MAX_HOT_GROUPS` of all rows, which bounds their number.

    Args:
        rows: The members of the groups.
        groups: A materialized table with one row per key and a positive member count in `size`.
        keys: The join keys. Null keys never match.
        spread_by: A column of `rows` that varies within a group. Its hash is the salt, so retries are deterministic.
        how: 'inner' or 'left'.
    """
    num_buckets = _salt_bucket_count(groups, SLICE_ROWS)
    hot_keys = F.broadcast(
        groups.filter(num_buckets > 1).select(*keys, num_buckets.alias("slices"))
    )
    replicated = groups.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        _add_salt(rows, hot_keys, keys, spread_by)
        .join(replicated, [*keys, "slice"], how)
        .drop("slice")
    )


def join_texts(rows: DataFrame, texts: DataFrame, spread_by: str) -> DataFrame:
    """Materialize the narrow table `rows` and join `texts` to it on `doc_id`, which may be heavily skewed.

    If `rows` is small, it is broadcast. Otherwise the texts are shuffled once, and frequently referenced documents
    are spread across many tasks by salting on the `spread_by` column, as in `salted_join`.
    """
    rows = materialize(rows, "requests")
    keys = ["doc_id"]
    if fits_broadcast(rows):
        return texts.join(F.broadcast(rows), keys)
    key_counts = materialize(
        rows.groupBy(keys).agg(F.count("*").alias("size")), "demand"
    )
    num_buckets = _salt_bucket_count(key_counts, TEXT_SLICE_ROWS)
    hot_keys = F.broadcast(
        key_counts.filter(num_buckets > 1).select(*keys, num_buckets.alias("slices"))
    )
    replicated = texts.join(hot_keys, keys, "left").withColumn(
        "slice", F.expr("explode(sequence(0L, coalesce(slices, 1) - 1))")
    )
    return (
        replicated.drop("slices")
        .join(_add_salt(rows, hot_keys, keys, spread_by), [*keys, "slice"])
        .drop("slice")
    )


def _salt_bucket_count(groups: DataFrame, rows_per_bucket: int) -> Column:
    total_rows = groups.agg(F.zeroifnull(F.sum("size"))).first()[0]
    return F.ceil(
        F.col("size") / max(rows_per_bucket, ceil(total_rows / _MAX_HOT_GROUPS))
    )


def _add_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    salt = F.pmod(F.xxhash64(spread_by), F.coalesce("slices", F.lit(1)))
    return rows.join(hot_keys, keys, "left").withColumn("slice", salt).drop("slices")

"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from math import ceil
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_PER_TASK = 1_000_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Join on columns with the same name, using a plan that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
    shuffle and no downstream operator relies on the join's partitioning. Joining to a freshly aggregated table,
    or grouping by the join key afterwards, silently breaks these conditions. To prevent this, both sides append
    a suffix to the first join key. The suffix is a hash of the join's parameters, so the partitioning differs
    from that of adjacent operators, while identical joins in one plan can still reuse the shuffle of `right`.

    No broadcast hint is applied: Spark broadcasts `right` if it is small enough and shuffles it otherwise.

    Args:
        left: The side that may contain hot keys. The output keeps this side's key columns.
        right: The side to match against.
        on: Join key columns. Null keys never match.
        how: 'inner', 'left', 'semi' or 'anti'.
        where: Additional SQL join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"other_{key}" for key in keys}
    suffix = crc32(repr((keys, how, where, right.columns)).encode()) % 10_000
    conditions = [
        f"concat(`{keys[0]}`, '{suffix}') = concat(`{key_aliases[keys[0]]}`, '{suffix}')"
    ]
    conditions += [f"`{key}` = `{key_aliases[key]}`" for key in keys[1:]]
    if where:
        conditions.append(f"({where})")
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*key_aliases.values())


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    pairs: int,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Run a many-to-many inner join with about `pairs` output rows, balancing the output across tasks.

    Spark sizes tasks by their input, so it does not detect a key with few input rows but a large fan-out.
    The left rows of such a key are salted into buckets of about `pairs_per_task` output rows, and its right
    rows are replicated to every bucket.
    """
    n_tasks = ceil(pairs / pairs_per_task)
    if n_tasks <= 1:
        return skew_join(left, right, key)
    # Safe to broadcast: each hot key yields over `pairs_per_task` rows, so there are fewer hot keys than tasks.
    hot_keys = F.broadcast(
        left.groupBy(key)
        .agg(F.expr("count(*) AS left_rows"))
        .join(right.groupBy(key).agg(F.expr("count(*) AS right_rows")), key)
        .selectExpr(
            key,
            f"least(left_rows, ceil(left_rows * right_rows / {pairs_per_task})) AS slices",
        )
        .filter("slices > 1")
    )

    def salt_and_repartition(df: DataFrame, salt_sql: str) -> DataFrame:
        salted_df = df.join(hot_keys, key, "left").selectExpr(
            *df.columns, f"{salt_sql} AS slice_no"
        )
        return salted_df.repartition(2 * n_tasks, key, "slice_no")

    left_salt_sql = f"pmod(xxhash64({', '.join(left.columns)}), coalesce(slices, 1))"
    right_salt_sql = "explode(sequence(0L, coalesce(slices, 1) - 1))"
    return (
        salt_and_repartition(left, left_salt_sql)
        .join(salt_and_repartition(right, right_salt_sql), [key, "slice_no"])
        .drop("slice_no")
    )

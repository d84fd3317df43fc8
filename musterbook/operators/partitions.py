"""Size partitions by row count.

Spark sizes tasks by compressed bytes. Keys compress to a few bytes per row, so a single file split or shuffle
partition can hold many millions of them, which take gigabytes of memory in a hash table or a sort.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 400_000
# Minimum task size when adding partitions only to increase parallelism.
_MIN_ROWS_PER_TASK = 20_000


def is_large(row_count: int) -> bool:
    """Check whether there are enough rows to justify an extra pass that avoids shuffling them."""
    return row_count > ROWS_PER_TASK


def repartition_by_row_count(rows: DataFrame, row_count: int, *key: str) -> DataFrame:
    """Repartition about `row_count` rows by `key`, targeting at most `ROWS_PER_TASK` rows per partition.

    Downstream aggregations and windows on `key`, or a superset of it, reuse this partitioning. All rows with
    the same key land in one partition, so use a high-cardinality key without skew, such as a primary key.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _MIN_ROWS_PER_TASK,
    )
    return rows.repartition(max(ceil(row_count / ROWS_PER_TASK), parallelism, 2), *key)

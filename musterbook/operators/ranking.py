"""Row numbering and ranking for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must not produce ties.

    A window partitioned by group would sort the whole group in one task. Instead, rows are range-partitioned
    into similar sizes, numbered within each partition, and offset by the group's row count in earlier partitions.
    """
    # Range boundaries are sampled, so materialize to give both downstream passes the same partitioning.
    ranged_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        ),
        output_col,
    )
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    offsets_df = (
        ranged_df.groupBy(group_col, "range_no")
        .count()
        .select(
            F.struct(group_col, "range_no").alias("part"),
            F.sum("count").over(offset_window).alias("rows_before"),
        )
        .filter("rows_before > 0")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "range_no").orderBy(*order_by)
    )
    return (
        ranged_df.withColumns(
            {output_col: row_number, "part": F.struct(group_col, "range_no")}
        )
        .join(F.broadcast(offsets_df), "part", "left")
        .withColumn(
            output_col, (F.col(output_col) + F.zeroifnull("rows_before")).cast("int")
        )
        .select(*df.columns, output_col)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, with a 1-based row number.

    Spark applies the window group limit in each task before the shuffle, so even a skewed group shuffles
    only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)

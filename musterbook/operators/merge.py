"""Keep-last deduplication, upsert and group replacement.

Deduplication and upsert are aggregations, so Spark combines duplicate keys map-side before the shuffle.
Even a hot key that makes up a third of the input shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join

# Optional batch column that lists the columns missing from the row's source file.
UNSENT = "unsent"


def _struct_sql(columns: Sequence[str]) -> str:
    return "struct({})".format(", ".join(f"`{column}`" for column in columns))


def deduplicate_keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Keep the last row per key, sorted by `order_by` with nulls first.

    Columns in `lowest` take their minimum across all rows of the key instead of the last row's value.
    """
    value_cols = [column for column in df.columns if column not in (*key, *lowest)]
    last_row = F.expr(
        f"max_by({_struct_sql(value_cols)}, {_struct_sql(order_by)}) AS last_row"
    )
    min_aggs = [F.min(column).alias(column) for column in lowest]
    return df.groupBy(*key).agg(last_row, *min_aggs).select(*key, "last_row.*", *lowest)


def upsert(
    existing_df: DataFrame | None,
    batch_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lowest: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update existing ones, including with null values. Rows are never deleted.

    Batch rows with a null key are dropped, and duplicates resolve to the last row by `order_by`. If `existing_df`
    lacks the `order_by` columns, the batch takes precedence; otherwise an older row never overwrites a newer one.
    If the batch has an `unsent` column, each row leaves the columns listed there unchanged.

    Args:
        existing_df: The current table, or None if it is empty.
        batch_df: The incoming rows.
        key: Columns that uniquely identify a row.
        order_by: Columns that order the versions of a key.
        lowest: Columns that keep their minimum value, such as the first insert timestamp.
    """
    combined_df = union_all([existing_df, batch_df.dropna(subset=list(key))])
    if UNSENT not in combined_df.columns:
        return deduplicate_keep_last(combined_df, key, order_by, lowest)
    latest_value_aggs = [
        F.expr(
            f"max_by(`{column}`, IF(array_contains({UNSENT}, '{column}'), NULL, {_struct_sql(order_by)})) `{column}`"
        )
        for column in combined_df.columns
        if column not in (*key, *lowest, UNSENT)
    ]
    return combined_df.groupBy(*key).agg(
        *latest_value_aggs, *[F.min(column).alias(column) for column in lowest]
    )


def replace_groups(
    existing_df: DataFrame | None, group_keys_df: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    """Delete the existing rows of every group in `group_keys_df`, then append `replacement_df`.

    The group keys are passed separately because a group may have no replacement rows.
    """
    if existing_df is None:
        return replacement_df
    return union_all(
        [
            skew_join(existing_df, group_keys_df, group_keys_df.columns, "anti"),
            replacement_df,
        ]
    )

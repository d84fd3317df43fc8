"""Detect changes between consecutive versions of a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_unchanged_versions(
    versions: DataFrame, key: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first version and every version that differs from the previous one (null-safe).

    `versions` must be unique on `key` and `time_col`, so a window partition has at most one row per timestamp.
    Adds a `previous` struct with the prior version's `tracked_cols`, which is null for the first version.
    """
    current = F.struct(*tracked_cols)
    previous = F.lag(current).over(Window.partitionBy(*key).orderBy(time_col))
    return versions.withColumn("previous", previous).filter(
        ~current.eqNullSafe(F.col("previous"))
    )


def changed_columns(tracked_cols: Sequence[str]) -> Column:
    """Return the comma-separated names of the changed columns for a row from `drop_unchanged_versions`."""
    changed_names_sql = ", ".join(
        f"IF(`{column}` <=> previous.`{column}`, NULL, '{column}')"
        for column in tracked_cols
    )
    return F.expr(f"IF(previous IS NULL, NULL, concat_ws(',', {changed_names_sql}))")

"""Build and combine DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import nested_literal


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping None entries."""
    dfs = [df for df in dfs if df is not None]
    if len(dfs) < 2:
        return dfs[0]
    # Spark analyses every intermediate union, so a balanced tree is much cheaper than a long chain.
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(
        union_all(dfs[middle:]), allowMissingColumns=True
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter and lambda that references it, where it is
    re-evaluated for each array element. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as file names, that can be read without a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )

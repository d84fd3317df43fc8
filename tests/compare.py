"""Helpers for comparing results as multisets of plain Python values, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def run_sql(sql: str, landing_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a landing folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(landing_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, landing_dir: Path | str) -> None:
    expected_columns, expected_rows = run_sql(sql, landing_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)

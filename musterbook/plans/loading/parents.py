"""Foreign key validation of child rows against their parent tables.

All foreign key checks use a DataFrame of *known ids*: one row per `id` and `parent_file`, with `known_since`, the
first snapshot containing the id. A reference is valid only if the parent arrived in the row's snapshot or earlier.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.schema import PARENT_TABLES, Field, Table
from musterbook.sources.feed import Feed
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Commit

_ALWAYS_KNOWN_EXPR = f"{-(1 << 63)}L AS known_since"


def get_parent_tables(tables: Iterable[Table]) -> list[Table]:
    """Return the parent tables referenced by the child tables in `tables`."""
    parent_names = {
        field.parent
        for table in tables
        if table.is_child
        for field in table.foreign_keys
    }
    return [table for table in PARENT_TABLES if table.name in parent_names]


def read_stored_ids(
    commit: Commit | None, parent_tables: Iterable[Table]
) -> DataFrame | None:
    """Read a commit's parent ids, marked as valid for every snapshot. Return None if there are none."""
    id_dfs = [
        commit.read(table.name).selectExpr(
            "id", f"'{table.file_name}' AS parent_file", _ALWAYS_KNOWN_EXPR
        )
        for table in parent_tables
        if commit and commit.holds(table.name)
    ]
    return union_all(id_dfs) if id_dfs else None


def get_first_seen_ids(
    incoming_df: DataFrame, stored_df: DataFrame | None = None
) -> DataFrame:
    """Build the known ids from `incoming_df` (`id`, `file_name`, `snapshot_id`) and the ids in `stored_df`."""
    incoming_ids_df = incoming_df.selectExpr(
        "id", "file_name AS parent_file", "snapshot_id AS known_since"
    )
    return (
        union_all([incoming_ids_df, stored_df])
        .groupBy("id", "parent_file")
        .agg(F.expr("min(known_since) AS known_since"))
    )


def get_known_ids(
    feed: Feed, parent_tables: Sequence[Table], base_commit: Commit | None = None
) -> DataFrame:
    """Return the known ids of `parent_tables` from the feed and, if given, from `base_commit`."""
    incoming_df = union_all(
        scan.rows.select("id", "file_name", "snapshot_id")
        for scan in feed.scans(parent_tables)
    )
    return get_first_seen_ids(incoming_df, read_stored_ids(base_commit, parent_tables))


def materialize_known_ids(
    feed: Feed, tables: Iterable[Table], base_commit: Commit | None = None
) -> DataFrame | None:
    """Materialize the known ids needed to load `tables` for reuse. Return None if no parent tables are needed."""
    parent_tables = get_parent_tables(tables)
    return (
        materialize(
            get_known_ids(feed, parent_tables, base_commit),
            "known",
            partition_by="parent_file",
        )
        if parent_tables
        else None
    )


def flag_known_parents(
    df: DataFrame,
    known_ids_df: DataFrame,
    column: str,
    parent_file_expr: str,
    flag_column: str,
) -> DataFrame:
    """Add `flag_column`, which is true if the id in `column` existed in its parent file as of the row's snapshot.

    `parent_file_expr` is a SQL expression for the parent file name. Rows where it is null pass without a check.
    """
    ids_df = known_ids_df.withColumnRenamed("id", column)
    joined_df = skew_join(
        df.selectExpr("*", f"{parent_file_expr} AS parent_file"),
        ids_df,
        [column, "parent_file"],
        "left",
    )
    is_known = "coalesce(known_since <= snapshot_id, parent_file IS NULL)"
    return joined_df.selectExpr(
        "* EXCEPT (parent_file, known_since)", f"{is_known} AS {flag_column}"
    )


def late_ids(
    df: DataFrame, known_ids_df: DataFrame, column: str, parent_file_expr: str
) -> DataFrame:
    """Return the ids that `column` references before the parent arrives. `known_since` is null if it never does.

    The result is materialized so that Spark knows its size and can broadcast it even when the known ids are too large.
    """
    references_df = df.selectExpr(
        f"{column} AS id", f"{parent_file_expr} AS parent_file", "snapshot_id"
    )
    first_use_df = references_df.groupBy("id", "parent_file").agg(
        F.expr("min(snapshot_id) AS first_use")
    )
    late_ids_df = first_use_df.join(known_ids_df, ["id", "parent_file"], "left").filter(
        "known_since IS NULL OR known_since > first_use"
    )
    return materialize(late_ids_df, "late-ids")


def flag_known_from_late_ids(
    df: DataFrame,
    late_ids_df: DataFrame,
    column: str,
    parent_file_expr: str,
    flag_column: str,
) -> DataFrame:
    """Compute the same flag as `flag_known_parents`, using only the result of `late_ids` for these rows."""
    ids_df = late_ids_df.withColumnRenamed("id", column)
    joined_df = skew_join(
        df.selectExpr("*", f"{parent_file_expr} AS parent_file"),
        ids_df,
        [column, "parent_file"],
        "left",
    )
    is_complete = f"{column} IS NOT NULL AND snapshot_id IS NOT NULL"
    is_known = (
        f"{is_complete} AND coalesce(known_since <= snapshot_id, first_use IS NULL)"
    )
    flag_expr = f"parent_file IS NULL OR ({is_known}) AS {flag_column}"
    return joined_df.selectExpr(
        "* EXCEPT (parent_file, known_since, first_use)", flag_expr
    )


def get_foreign_key_ids(known_ids_df: DataFrame, foreign_key: Field) -> DataFrame:
    """Return the valid ids for a foreign key, aliased to its column name, with `known_since`."""
    ids_df = known_ids_df.filter(f"parent_file = '{foreign_key.parent_file}'")
    return ids_df.selectExpr(f"id AS {foreign_key.name}", "known_since")


def filter_known_parents(
    df: DataFrame, known_ids_df: DataFrame, foreign_key: Field
) -> DataFrame:
    """Keep the rows whose parent existed as of their snapshot. An optional foreign key may also be null."""
    column = foreign_key.name
    ids_df = get_foreign_key_ids(known_ids_df, foreign_key)
    is_known = "known_since <= snapshot_id"
    if foreign_key.required:
        return skew_join(df, ids_df, column, "semi", is_known)
    return (
        skew_join(df, ids_df, column, "left")
        .filter(f"{column} IS NULL OR {is_known}")
        .drop("known_since")
    )

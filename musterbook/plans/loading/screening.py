"""Assign rejection reasons to incoming rows. All files are validated together, using two joins in total."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from musterbook.operators.frames import union_all
from musterbook.operators.partitions import is_large
from musterbook.plans.loading.parents import (
    flag_known_parents,
    flag_known_from_late_ids,
    late_ids,
)
from musterbook.schema import FILE_NAMES, Table
from musterbook.sources.feed import Scan, union_scans

# Maps `file_no` back to the file name. Shuffles use the number because a name is longer than most keys.
FILE_NAME_EXPR = f"array({', '.join(map(repr, FILE_NAMES))})[file_no]"

_REJECTION_REASON_EXPR = """
    CASE WHEN NOT owner_known THEN 'unknown_datasheet'
         WHEN NOT target_known THEN 'unknown_target'
         WHEN owner IS NULL OR key_rest IS NULL THEN 'null_key'
    END
"""


class KeyEntries(NamedTuple):
    """Key columns of incoming rows, grouped by the checks they need. A group with no files is None."""

    parents: DataFrame | None
    plain_children: DataFrame | None
    linking_children: DataFrame | None

    def total(self) -> int:
        """Count the rows across all groups."""
        return union_all(df.select("file_no") for df in self if df is not None).count()


def key_parts(table: Table) -> dict[str, str]:
    """Return SQL expressions that normalize a key to `file_no`, `owner` (first column) and `key_rest` (the others).

    Only the last key column can be free text, so concatenating with '|' cannot cause key collisions.
    """
    owner, *remaining_parts = [f"string({column})" for column in table.key]
    key_rest = " || '|' || ".join(remaining_parts) or "''"
    return {
        "file_no": str(FILE_NAMES.index(table.file_name)),
        "owner": owner,
        "key_rest": key_rest,
    }


def extract_key_entries(
    scans: Sequence[Scan], extra: Callable[[Table], dict[str, str]] | None = None
) -> KeyEntries:
    """Project each row to its `file_name`, `snapshot_id`, `row_id`, `key_parts`, target and `extra` columns."""

    def get_column_exprs(table: Table) -> dict[str, str]:
        exprs = key_parts(table) | (extra(table) if extra else {})
        if target := table.target:
            needs_check = "true" if target.required else f"{target.name} IS NOT NULL"
            exprs |= {
                "target": target.name,
                "target_file": f"IF({needs_check}, '{target.parent_file}', NULL)",
            }
        return exprs

    def union_matching_scans(predicate: Callable[[Table], bool]) -> DataFrame | None:
        matching_scans = [scan for scan in scans if predicate(scan.tables[0])]
        return (
            union_scans(matching_scans, get_column_exprs, "snapshot_id", "row_id")
            if matching_scans
            else None
        )

    return KeyEntries(
        parents=union_matching_scans(lambda table: not table.is_child),
        plain_children=union_matching_scans(
            lambda table: table.is_child and table.target is None
        ),
        linking_children=union_matching_scans(lambda table: table.target is not None),
    )


def validate_entries(
    entries: KeyEntries, known_ids_df: DataFrame | None, check_owners: bool = True
) -> DataFrame:
    """Add a `reason` column with each entry's first rejection reason, or null if the entry is valid.

    The reasons are 'unknown_datasheet', 'unknown_target' and 'null_key'. Deduplication needs an aggregation
    and is left to the caller, so this also works on streams. A caller that aggregates to one row per datasheet
    can disable `check_owners` and defer that join until after the aggregation.
    """
    return _with_rejection_reason(
        entries,
        lambda df, *args: flag_known_parents(df, known_ids_df, *args),
        check_owners,
    )


def validate_entry_batch(
    entries: KeyEntries, known_ids_df: DataFrame | None, row_count: int
) -> DataFrame:
    """Validate a batch like `validate_entries`, joining a large batch only with its late or missing parent ids.

    Finding those ids takes a pass over the id columns. If they can be broadcast, no rows are shuffled or sorted.
    """
    if known_ids_df is None or not is_large(row_count):
        return validate_entries(entries, known_ids_df)
    referencing_dfs = {
        "target": [entries.linking_children],
        "owner": [entries.linking_children, entries.plain_children],
    }

    def check_foreign_key(
        df: DataFrame, column: str, parent_file_expr: str, flag_column: str
    ) -> DataFrame:
        late_ids_df = late_ids(
            union_all(referencing_dfs[column]), known_ids_df, column, parent_file_expr
        )
        return flag_known_from_late_ids(
            df, late_ids_df, column, parent_file_expr, flag_column
        )

    return _with_rejection_reason(entries, check_foreign_key, check_owners=True)


def _with_rejection_reason(
    entries: KeyEntries,
    check_foreign_key: Callable[[DataFrame, str, str, str], DataFrame],
    check_owners: bool,
) -> DataFrame:
    child_dfs, flagged_dfs = [], []
    if entries.linking_children is not None:
        links_df = check_foreign_key(
            entries.linking_children, "target", "target_file", "target_known"
        )
        child_dfs.append(links_df.drop("target", "target_file"))
    if entries.plain_children is not None:
        child_dfs.append(entries.plain_children.selectExpr("*", "true AS target_known"))
    if child_dfs and check_owners:
        flagged_dfs.append(
            check_foreign_key(
                union_all(child_dfs), "owner", "'Datasheets.csv'", "owner_known"
            )
        )
    elif child_dfs:
        flagged_dfs.append(union_all(child_dfs).selectExpr("*", "true AS owner_known"))
    if entries.parents is not None:
        flagged_dfs.append(
            entries.parents.selectExpr(
                "*", "true AS target_known", "true AS owner_known"
            )
        )
    return union_all(flagged_dfs).selectExpr(
        "* EXCEPT (owner_known, target_known)", f"{_REJECTION_REASON_EXPR} AS reason"
    )

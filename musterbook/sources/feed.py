"""Format-independent interface through which the importer reads snapshots."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.frames import union_all
from musterbook.schema import Field, Table


class Scan(NamedTuple):
    """Rows from one or more files read in a single scan, distinguished by the `file_name` column."""

    rows: DataFrame
    tables: Sequence[Table]

    @property
    def fields(self) -> list[Field]:
        """The union of the files' declared fields. Files in one scan define shared fields consistently."""
        return list(
            {
                field.name: field for table in self.tables for field in table.fields
            }.values()
        )


class ParseLoss(NamedTuple):
    """Counts of malformed records and unreadable pieces for one file in a snapshot, with failure reasons."""

    over_long: int = 0
    failed_pieces: int = 0
    failures: Sequence[str] = ()


class Feed(ABC):
    """A series of full snapshots of the catalog, ordered by `snapshot_id`."""

    spark: SparkSession

    @abstractmethod
    def only(self, snapshot_ids: Collection[int]) -> "Feed":
        """Return a copy of the feed filtered to the given snapshots."""

    @abstractmethod
    def versions(self) -> DataFrame:
        """Return one row of version information per snapshot.

        Columns: `snapshot_id`; `last_update`, the snapshot's raw version string or null; and
        `highest_version`, the maximum timestamp that loading it would add to the version history.
        """

    @abstractmethod
    def rows(self, table: Table) -> DataFrame:
        """Return the typed rows of one file, with `snapshot_id` and a `row_id` that sorts in file order."""

    def scans(self, tables: Iterable[Table]) -> list[Scan]:
        """Return the typed rows of several files, grouped into scans so that no data is read twice."""
        return [make_single_file_scan(self.rows(table), table) for table in tables]

    def malformed(self) -> DataFrame | None:
        """Return the records that could not be parsed, or None if this feed type cannot have any."""
        return None

    def losses(self) -> dict[tuple[str, int], ParseLoss]:
        """Return parse error statistics for each (file name, snapshot ID) pair that has errors."""
        return {}

    def deliveries(self, tables: Iterable[Table]) -> dict[tuple[str, int], int]:
        """Return the row count of each non-empty (file name, snapshot ID) pair: at most 19 entries per snapshot."""
        pairs = union_all(
            scan.rows.select("file_name", "snapshot_id") for scan in self.scans(tables)
        )
        return {
            (file_name, id_): count
            for file_name, id_, count in pairs.groupBy(pairs.columns).count().collect()
        }

    def snapshots_with(self, table: Table) -> list[int]:
        """Return the IDs of the snapshots that contain rows for the table, oldest first."""
        return sorted(snapshot_id for _, snapshot_id in self.deliveries([table]))


def make_single_file_scan(rows: DataFrame, table: Table) -> Scan:
    """Wrap one file's rows in a `Scan`, adding the `file_name` column."""
    return Scan(rows.selectExpr(f"'{table.file_name}' AS file_name", "*"), [table])


def union_scans(
    scans: Iterable[Scan],
    get_exprs: Callable[[Table], dict[str, str]],
    *shared_cols: str,
) -> DataFrame:
    """Project scans to a common schema and union them, so that one join or aggregation covers all files.

    Args:
        scans: The scans to union.
        get_exprs: Returns a mapping of output column name to SQL expression for a table.
        shared_cols: Columns present in every scan to pass through. `file_name` is always included.
    """

    def project(scan: Scan) -> DataFrame:
        by_file = {table.file_name: get_exprs(table) for table in scan.tables}
        names = next(iter(by_file.values()))
        exprs = [
            f"{_case_by_file_name({file: sql[name] for file, sql in by_file.items()})} AS {name}"
            for name in names
        ]
        return scan.rows.selectExpr("file_name", *shared_cols, *exprs)

    return union_all(map(project, scans))


def _case_by_file_name(expressions: dict[str, str]) -> str:
    if len(set(expressions.values())) == 1:
        return next(iter(expressions.values()))
    branches = " ".join(
        f"WHEN '{file_name}' THEN {sql}" for file_name, sql in expressions.items()
    )
    return f"CASE file_name {branches} END"

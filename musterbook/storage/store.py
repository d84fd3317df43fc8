"""A set of Parquet tables with atomic multi-table commits.

    <root>/tables/<name>/<unique id>/part-*.parquet    immutable data files, never deleted
    <root>/indexes/<unique id>/                        see `musterbook.storage.indexes`
    <root>/commits/<number>.json                       manifest with the schema and paths of every table

A writer adds new data files alongside the existing ones and then creates the next commit file. Readers use the
latest commit, so they never see files from an interrupted run, and a rerun needs no cleanup.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from copy import deepcopy
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterbook.operators.frames import union_all
from musterbook.operators.joins import skew_join
from musterbook.schema import Table, UnknownTableError
from musterbook.session import run_concurrently
from musterbook.storage import indexes
from musterbook.storage.files import Folder
from musterbook.storage.indexes import (
    folder_of,
    range_partition_and_sort,
    relative_path,
    source_file,
    extract_table_name,
)
from musterbook.storage.scratch import new_scratch_path, write_parquet


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. None of this run's changes are visible; retry the run."""


class Store:
    """A table store at `root`, or a new one in scratch space. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/commits")

    def history(self) -> list[int]:
        """Return all commit numbers, oldest first."""
        stems = (name.removesuffix(".json") for name in self._commits.names())
        return sorted(int(stem) for stem in stems if stem.isdigit())

    def at(self, commit_number: int) -> "Commit":
        """Return the store's state as of a commit. Commit 0 is the initial empty state."""
        if commit_number == 0:
            return Commit(self, 0, started_at=None, tables={}, properties={}, report=[])
        return Commit(
            self,
            commit_number,
            **json.loads(self._commits.read_text(f"{commit_number:010}.json")),
        )

    def current(self) -> "Commit":
        """Return the latest commit. DataFrames read from it are unaffected by later commits."""
        return self.at(max(self.history(), default=0))

    def begin(self) -> "Draft":
        """Begin a transaction on top of the latest commit."""
        return Draft(self.current())

    def declare(self, name: str, schema: StructType) -> "Commit":
        """Publish an empty table if it does not exist, so it can be read before any rows arrive."""
        draft = self.begin()
        if name in draft.tables:
            return draft.base
        draft.create(name, schema)
        return self.publish(draft)

    def publish(self, draft: "Draft") -> "Commit":
        """Index a draft's new files and commit all its changes atomically."""
        draft.index_new_files()
        manifest = {
            attr: getattr(draft, attr)
            for attr in ("started_at", "tables", "properties", "report")
        }
        try:
            self._commits.create_text(f"{draft.number:010}.json", json.dumps(manifest))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"commit {draft.number} of {self.root} already exists"
            ) from exc
        return self.at(draft.number)


@dataclass
class Commit:
    """A consistent point-in-time view of all tables.

    Attributes:
        started_at: Start time of the run that created the commit, as an ISO 8601 string in UTC.
        tables: The schema, key, indexed columns and paths of each table, and the index segment of each folder.
        properties: Small metadata values inherited by later commits, such as load progress.
        report: Metrics for the run that created this commit only.
    """

    store: Store
    number: int
    started_at: str | None
    tables: dict[str, dict]
    properties: dict
    report: list[dict]

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def stamp(self) -> Column:
        """The `date_imported` timestamp of rows inserted by this commit."""
        return F.lit(self.started_at).cast("timestamp_ntz")

    def holds(self, name: str) -> bool:
        """Check whether the table exists and has been written to since it was last truncated."""
        return name in self.tables and bool(self.paths(name))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def paths(self, name: str) -> list[str]:
        """Return a table's folders and files, relative to the store root."""
        return list(self._entry(name)["paths"])

    def key(self, name: str) -> list[str]:
        """Return the key columns by which a table is range-partitioned, if any."""
        return self._entry(name).get("key", [])

    def indexes(self, name: str) -> list[str]:
        """Return a table's indexed columns."""
        return self._entry(name).get("indexes", [])

    def unindexed_paths(self, name: str) -> list[str]:
        """Return the paths of a table that are not covered by an index segment."""
        segments = self._entry(name).get("segments", {})
        return [path for path in self.paths(name) if folder_of(path) not in segments]

    def lookup(
        self, name: str, column: str, values: Collection, *columns: str
    ) -> DataFrame:
        """Return the rows whose `column` is in a small set of `values`, optionally selecting only `columns`.

        Lookups on an indexed column, or on the first key column of an indexed table, skip files whose range contains
        none of the values. Other lookups scan the full table. The result is the same, and nothing is written.
        """
        literals = [
            F.lit(value).try_cast(self.schema(name)[column].dataType)
            for value in values
        ]
        can_use_index = column in self.indexes(name) + self.key(name)[:1]
        df = (
            self._candidates(name, column, literals)
            if can_use_index
            else self.read(name)
        )
        return df.filter(F.col(column).isin(literals)).select(*columns or "*")

    def _candidates(self, name: str, column: str, literals: list[Column]) -> DataFrame:
        segments = {
            f"{self.store.root}/{segment}"
            for segment in self._entry(name).get("segments", {}).values()
        }
        index_name = f"{name}.{column}"
        string_values = [literal.cast("string") for literal in literals]
        files, active_paths = indexes.find_candidate_files(
            self.spark, segments, index_name, string_values
        ), set(self.paths(name))
        if column == self.key(name)[0]:
            files = [file for file in files if active_paths & {file, folder_of(file)}]
            return self.read_paths(name, files + self.unindexed_paths(name))
        schema = self.schema(name)
        for metadata_column in indexes.COPY_COLUMNS:
            schema.add(metadata_column, "string")
        is_match = (F.col("index_name") == index_name) & F.col("index_value").isin(
            string_values
        )
        copies_df = self._scan(schema, files).filter(
            is_match & indexes.is_under_paths(F.col("copied_from"), active_paths)
        )
        return union_all(
            [
                copies_df.drop(*indexes.COPY_COLUMNS),
                self.read_paths(name, self.unindexed_paths(name)),
            ]
        )

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting only `columns`."""
        df = self.read_paths(name, self.paths(name))
        return df.select(*columns) if columns else df

    def read_paths(self, name: str, paths: Collection[str]) -> DataFrame:
        """Read a table's rows from the given folders or files."""
        return self._scan(self.schema(name), paths)

    def read_across(self, names: Collection[str], schema: str) -> DataFrame:
        """Read columns shared by several tables in a single scan, adding a `table_name` column."""
        paths = [
            path for name in names if self.holds(name) for path in self.paths(name)
        ]
        return self._scan(schema, paths).withColumn(
            "table_name", extract_table_name(source_file()) if paths else F.lit("")
        )

    def _scan(self, schema: StructType | str, paths: Collection[str]) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins and unions with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.store.root}/{path}" for path in paths]
        )

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise UnknownTableError(name)
        return self.tables[name]


class Draft(Commit):
    """An open transaction on top of `base`. It reads its own writes; other readers see them once it is published."""

    def __init__(self, base: Commit):
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        super().__init__(
            base.store,
            base.number + 1,
            now,
            deepcopy(base.tables),
            deepcopy(base.properties),
            [],
        )
        self.base = base

    def create(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        indexes: Collection[str] = (),
    ) -> None:
        """Create an empty table if it does not exist. Only a table with a `key` can have `indexes`."""
        entry = self.tables.setdefault(
            name, {"schema": schema.toNullable().jsonValue(), "paths": []}
        )
        if key:
            entry["key"] = list(key)
        if set(indexes) - set(self.indexes(name)):
            entry.update(indexes=sorted({*indexes, *self.indexes(name)}), segments={})

    def create_declared(self, table: Table) -> None:
        """Create a catalog table with its key and indexes if it does not exist."""
        if table.name not in self.tables:
            self.create(table.name, table.schema, table.key, table.indexes)

    def drop_all(self) -> None:
        """Drop all tables and properties. Earlier commits remain readable."""
        self.tables.clear()
        self.properties.clear()

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        self._set_paths(name, [])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self._write(name, df, kept=[])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows without rewriting existing files. A missing table is created with the schema of `df`."""
        self.create(name, df.schema)
        self._write(name, df, kept=self.paths(name))

    def count_matches(self, name: str, keys_df: DataFrame) -> dict[str, int]:
        """Count the rows per data file that match `keys_df` on all its columns, omitting files with no matches."""
        if not self.holds(name):
            return {}
        file_keys_df = self.read(name).select(*keys_df.columns, source_file())
        return dict(
            skew_join(file_keys_df, keys_df, keys_df.columns, "semi")
            .groupBy("source_file")
            .count()
            .collect()
        )

    def rewrite(
        self,
        name: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given data files by applying `transform` to their rows. Other files are unchanged."""
        # Only folders that contain a rewritten file need to be expanded into individual file paths.
        affected_folders = set(self.paths(name)) & set(map(folder_of, files))
        expanded_paths = {
            *self.paths(name),
            *map(relative_path, self.read_paths(name, affected_folders).inputFiles()),
        }
        self._write(
            name,
            transform(self.read_paths(name, files)),
            kept=sorted(expanded_paths - affected_folders - set(files)),
        )

    def index_new_files(self) -> None:
        """Write index segments for all unindexed files. Tables with the same leading key column share a segment."""
        tables_by_leading_key = defaultdict(list)
        for name in self.tables:
            if self.indexes(name) and self.unindexed_paths(name):
                tables_by_leading_key[self.key(name)[0]].append(name)
        run_concurrently(
            self.spark,
            [
                partial(self._index, leading_key, names)
                for leading_key, names in tables_by_leading_key.items()
            ],
        )

    def _index(self, leading_key: str, names: list[str]) -> None:
        copied_fields = [
            field
            for name in names
            if self.indexes(name) != [leading_key]
            for field in self.schema(name)
        ]
        fields = {
            field.name: field
            for field in [self.schema(names[0])[leading_key], *copied_fields]
        }
        paths = [path for name in names for path in self.unindexed_paths(name)]
        df = self._scan(StructType(list(fields.values())), paths)
        segment = indexes.write_index_segment(
            self.store.root,
            df,
            leading_key,
            {name: self.indexes(name) for name in names},
        )
        for name in names:
            self._entry(name)["segments"] |= {
                folder_of(path): segment for path in self.unindexed_paths(name)
            }

    def _write(self, name: str, df: DataFrame, kept: list[str]) -> None:
        folder = f"tables/{name}/{uuid4().hex}"
        df = df.to(self.schema(name))
        write_parquet(
            range_partition_and_sort(df, self.key(name)) if self.key(name) else df,
            f"{self.store.root}/{folder}",
        )
        self._set_paths(name, [*kept, folder])

    def _set_paths(self, name: str, paths: list[str]) -> None:
        entry = self._entry(name)
        folders = set(map(folder_of, paths))
        segments = {
            folder: segment
            for folder, segment in entry.get("segments", {}).items()
            if folder in folders
        }
        entry.update(paths=paths, segments=segments)

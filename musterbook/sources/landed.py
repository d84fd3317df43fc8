"""Readers for the landing folder: Parquet tables of export data parsed into fields but not yet cleaned."""

from collections.abc import Collection, Iterable, Sequence
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.convert import convert_fields, to_timestamp
from musterbook.operators.bloom import build_bloom_prefilter
from musterbook.operators.frames import union_all
from musterbook.schema import (
    LINK_TABLES,
    RULE_TABLES,
    VERSION_HISTORY,
    Table,
    table_named,
)
from musterbook.sources.feed import Feed, Scan


def _get_tables(*names: str) -> tuple[Table, ...]:
    return tuple(map(table_named, names))


# Maps each landed table to the export files it contains. Multi-file tables have a `file_name` column.
LANDED_TABLES = {
    "raw_snapshots": (VERSION_HISTORY,),
    "raw_factions": _get_tables("Factions"),
    "raw_sources": _get_tables("Source"),
    "raw_rules": RULE_TABLES,
    "raw_datasheets": _get_tables("Datasheets"),
    "raw_unit_abilities": _get_tables("Datasheets_abilities"),
    "raw_keywords": _get_tables("Datasheets_keywords"),
    "raw_models": _get_tables("Datasheets_models"),
    "raw_wargear": _get_tables("Datasheets_wargear"),
    "raw_unit_lines": _get_tables(
        "Datasheets_options", "Datasheets_unit_composition", "Datasheets_models_cost"
    ),
    "raw_links": LINK_TABLES,
}


def get_landed_schema(name: str) -> str:
    """Return a landed table's DDL schema. An explicit schema avoids inference from file footers on every read."""
    if name == "raw_snapshots":
        return "snapshot_id bigint, fetched_at timestamp_ntz, last_update string"
    string_cols = (
        ["file_name", *_get_source_columns(name)]
        if len(LANDED_TABLES[name]) > 1
        else _get_source_columns(name)
    )
    return ", ".join(
        [
            "row_id bigint",
            "snapshot_id bigint",
            *(f"{column} string" for column in string_cols),
        ]
    )


def _get_source_columns(name: str) -> list[str]:
    if name == "raw_links":
        return ["datasheet_id", "target_id"]
    fields = [field for table in LANDED_TABLES[name] for field in table.fields]
    return list(
        dict.fromkeys(
            column
            for field in fields
            for column in (field.name, field.renamed)
            if column
        )
    )


def select_declared_columns(
    landed_df: DataFrame, name: str, tables: Sequence[Table]
) -> Scan:
    """Filter a landed table (batch or streaming) to the given tables and map its columns to the declared names."""
    if len(LANDED_TABLES[name]) > 1:
        rows = landed_df.filter(
            F.col("file_name").isin([table.file_name for table in tables])
        )
    else:
        rows = landed_df.withColumn("file_name", F.lit(tables[0].file_name))
    if name == "raw_links":
        rows = rows.selectExpr(
            "*", *[f"target_id AS {table.target.name}" for table in tables]
        )
    elif name == "raw_rules":
        rows = rows.withColumn("detachment", F.coalesce("detachment_id", "detachment"))
    elif name == "raw_snapshots":
        rows = rows.withColumn("row_id", F.col("snapshot_id"))
    return Scan(rows, tables)


def read_table_stream(
    spark: SparkSession, path: str, name: str, schema: str, **options: str
) -> DataFrame:
    """Read a table in the landing folder as a file stream. `options` are passed to the file source."""
    # File streams accept only folders and globs; this glob matches the table as either a folder or a single file.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{path}/{{{name}.parquet}}")
    )


class LandedFeed(Feed):
    """A feed over the snapshots in the landing folder at `path`.

    Each table's files are listed once, so all steps of a run see the same rows even as new files arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path
        self._snapshot_ids: set[int] | None = None
        self._opened: dict[str, DataFrame] = {}

    def only(self, snapshot_ids: Collection[int]) -> "LandedFeed":
        filtered_feed = copy(self)
        selected_ids = set(snapshot_ids)
        filtered_feed._snapshot_ids = (
            selected_ids
            if self._snapshot_ids is None
            else selected_ids & self._snapshot_ids
        )
        return filtered_feed

    def landed(self, name: str) -> DataFrame:
        """Return the raw rows of a landed table for this feed's snapshots."""
        if name not in self._opened:
            reader = self.spark.read.schema(get_landed_schema(name))
            self._opened.setdefault(
                name, reader.parquet(f"{self._path}/{name}.parquet")
            )
        rows = self._opened[name]
        return (
            rows
            if self._snapshot_ids is None
            else rows.filter(F.col("snapshot_id").isin(self._snapshot_ids))
        )

    def with_raw_values(self, df: DataFrame) -> DataFrame:
        """Add `raw_values`, a map of all raw source fields, to rows identified by `file_name` and `row_id`.

        Landed rows are prefiltered with a Bloom filter before the join to avoid shuffling unneeded strings.
        """
        prefilter = build_bloom_prefilter(
            df.selectExpr("file_name", "bigint(row_id) AS row_id")
        )

        def join_raw_values(name: str, tables: Sequence[Table]) -> DataFrame:
            requested_df = df.filter(
                F.col("file_name").isin([table.file_name for table in tables])
            )
            columns = _get_source_columns(name)
            map_entries = ", ".join(f"'{column}', `{column}`" for column in columns)
            file_name = (
                F.col("file_name") if len(tables) > 1 else F.lit(tables[0].file_name)
            )
            candidates = prefilter(
                self.landed(name).select(
                    file_name.alias("file_name"), "row_id", *columns
                )
            )
            joined_df = candidates.drop("file_name").join(requested_df, "row_id")
            return joined_df.selectExpr(
                *df.columns, f"map({map_entries}) AS raw_values"
            )

        return union_all(
            join_raw_values(name, tables)
            for name, tables in LANDED_TABLES.items()
            if VERSION_HISTORY not in tables
        )

    def versions(self) -> DataFrame:
        highest_version = to_timestamp(F.col("last_update")).alias("highest_version")
        return self.landed("raw_snapshots").select(
            "snapshot_id", "last_update", highest_version
        )

    def text_scans(self, tables: Iterable[Table]) -> list[Scan]:
        """Like `scans`, but leave every field as a raw string."""
        tables_by_name = {table.name: table for table in tables}
        scans = []
        for name, source_tables in LANDED_TABLES.items():
            if scan_tables := [
                tables_by_name[table.name]
                for table in source_tables
                if table.name in tables_by_name
            ]:
                scans.append(
                    select_declared_columns(self.landed(name), name, scan_tables)
                )
        return scans

    def scans(self, tables: Iterable[Table]) -> list[Scan]:
        return [
            Scan(convert_fields(scan.rows, scan.fields), scan.tables)
            for scan in self.text_scans(tables)
        ]

    def rows(self, table: Table) -> DataFrame:
        (scan,) = self.scans([table])
        return scan.rows.select("snapshot_id", "row_id", *table.columns)

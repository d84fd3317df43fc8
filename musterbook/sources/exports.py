"""Feed implementation that parses downloaded export files for the importer."""

from collections.abc import Collection
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.convert import to_timestamp
from musterbook.operators.frames import union_all
from musterbook.operators.merge import UNSENT
from musterbook.schema import FILE_NAMES, VERSION_HISTORY, Table, table_named
from musterbook.sources.feed import Feed, ParseLoss
from musterbook.sources.pieces import (
    explode_data_records,
    failure,
    is_readable,
    prepare_readable_pieces,
    cast_to_table_schema,
    with_cells,
)
from musterbook.storage.scratch import materialize


def extract_export_versions(pieces: DataFrame) -> DataFrame:
    """Return one row per `export_id`, parsing only the export's version file.

    `last_update` is the raw value in the file's first data record, and `highest_version` is the maximum timestamp
    among the records an import would store. Both are null if the export has no such record.
    """
    version_pieces = prepare_readable_pieces(
        pieces.filter(F.col("file_name") == VERSION_HISTORY.file_name)
    )
    records = with_cells(explode_data_records(version_pieces)).selectExpr(
        "export_id", "struct(file_id, row_no) AS place", "cell_0 AS text", "too_long"
    )
    return (
        union_all([records, pieces.select("export_id")])
        .groupBy("export_id")
        .agg(
            F.min_by("text", "place").alias("last_update"),
            F.max(F.when(~F.col("too_long"), to_timestamp(F.col("text")))).alias(
                "highest_version"
            ),
        )
    )


class ExportFeed(Feed):
    """A feed over downloaded file pieces. Each export is a snapshot identified by its `export_id`.

    Parsing is lazy: only the version file is parsed until rows are requested. All pieces are then parsed once
    and materialized as a table partitioned by file name, which all 19 table loads share. It is written under
    `work_folder`, or to scratch space by default.
    """

    def __init__(self, pieces: DataFrame, work_folder: str | None = None):
        self.spark = pieces.sparkSession
        self._pieces = pieces
        self._work_folder = work_folder
        self._parsed: DataFrame | None = None
        self._parsing = Lock()

    def only(self, snapshot_ids: Collection[int]) -> "ExportFeed":
        snapshot_filter = F.col("export_id").isin(sorted(snapshot_ids))
        filtered_feed = ExportFeed(
            self._pieces.filter(snapshot_filter), self._work_folder
        )
        if self._parsed is not None:
            filtered_feed._parsed = self._parsed.filter(snapshot_filter)
        return filtered_feed

    def versions(self) -> DataFrame:
        return extract_export_versions(self._pieces).withColumnRenamed(
            "export_id", "snapshot_id"
        )

    def rows(self, table: Table) -> DataFrame:
        records = self._records().filter(
            f"file_name = '{table.file_name}' AND NOT too_long"
        )
        passthrough_exprs = [
            "export_id AS snapshot_id",
            "struct(file_id, row_no) AS row_id",
            UNSENT,
        ]
        rows = cast_to_table_schema(
            records, table_named(table.name), *passthrough_exprs
        )
        allows_partial_updates = not table.is_child and table.values
        return rows.select(
            "snapshot_id",
            "row_id",
            *table.columns,
            *([UNSENT] if allows_partial_updates else []),
        )

    def malformed(self) -> DataFrame:
        """Return the records that have more fields than their header, including all raw fields."""
        records = self._records().filter("too_long")
        return records.selectExpr(
            "export_id",
            "string(file_id) AS file_id",
            "row_no",
            "file_name",
            "as_delivered.*",
        )

    def losses(self) -> dict[tuple[str, int], ParseLoss]:
        keys = ["file_name", "export_id"]
        failed_pieces = self._pieces.filter(
            F.col("file_name").isin(FILE_NAMES) & ~is_readable()
        )
        errors = union_all(
            [
                failed_pieces.select(*keys, failure().alias("failure")),
                self.malformed().select(*keys),
            ]
        )
        error_stats = errors.groupBy(*keys).agg(
            F.count_if(F.isnull("failure")),
            F.count("failure"),
            F.sort_array(F.collect_set("failure")),
        )
        return {
            (file_name, export_id): ParseLoss(*stats)
            for file_name, export_id, *stats in error_stats.collect()
        }

    def _records(self) -> DataFrame:
        with self._parsing:
            if self._parsed is None:
                path = self._work_folder and f"{self._work_folder}/{uuid4().hex}"
                self._parsed = materialize(
                    _parse_pieces(self._pieces),
                    "records",
                    path,
                    partition_by="file_name",
                )
        return self._parsed


def _parse_pieces(pieces: DataFrame) -> DataFrame:
    # Non-string columns are cast even when absent from the file, so only string columns are flagged as missing.
    missing_cols_expr = "filter(declared, (field, index) -> field.type = 'string' AND positions[index] IS NULL).name"
    readable_pieces = prepare_readable_pieces(
        pieces.filter(F.col("file_name").isin(FILE_NAMES))
    )
    records = with_cells(
        explode_data_records(
            readable_pieces.withColumn(UNSENT, F.expr(missing_cols_expr))
        )
    )
    cell_cols = [column for column in records.columns if column.startswith("cell_")]
    raw_expr = "IF(too_long, struct(header, fields), NULL) AS as_delivered"
    return records.selectExpr(
        "export_id",
        "file_id",
        "row_no",
        *cell_cols,
        UNSENT,
        "too_long",
        raw_expr,
        "file_name",
    )

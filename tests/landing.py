"""Helpers for writing and reading small landing folders without Spark."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.schema import table_named
from musterbook.sources.landed import LANDED_TABLES, get_landed_schema
from musterbook.sources.pieces import PIECES_TABLE, PIECE_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {name: get_landed_schema(name) for name in LANDED_TABLES} | {
    PIECES_TABLE: PIECE_SCHEMA
}
LANDED_TABLE_BY_NAME = {
    table.name: name for name, tables in LANDED_TABLES.items() for table in tables
}


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def add_file(folder: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a landed table."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


class Landing:
    """Builder for a test landing folder. Row and file ids auto-increment in call order."""

    def __init__(self):
        self.rows = defaultdict(list)
        self._ids = count(1)

    def snapshot(self, snapshot_id: int, last_update: str | None) -> "Landing":
        fetched_at = datetime(2025, 1, 1) + timedelta(milliseconds=snapshot_id)
        row = {
            "snapshot_id": snapshot_id,
            "fetched_at": fetched_at,
            "last_update": last_update,
        }
        self.rows["raw_snapshots"].append(row)
        return self

    def add(
        self, table_name: str, snapshot_id: int, /, **fields: str | None
    ) -> "Landing":
        row = {
            "row_id": next(self._ids),
            "snapshot_id": snapshot_id,
            "file_name": table_named(table_name).file_name,
        }
        self.rows[LANDED_TABLE_BY_NAME[table_name]].append(row | fields)
        return self

    def piece(
        self,
        export_id: int,
        file_name: str,
        content: str | None,
        http_status: int | None = 200,
    ) -> "Landing":
        file_id = next(self._ids)
        # These timestamps span the daylight saving time gap in the test session's time zone.
        fetched_at = datetime(2025, 3, 9, 1, 30) + timedelta(
            seconds=file_id * 150 % 7200
        )
        row = {
            "file_id": file_id,
            "export_id": export_id,
            "file_name": file_name,
            "fetched_at": fetched_at,
        }
        self.rows[PIECES_TABLE].append(
            row | {"http_status": http_status, "content": content}
        )
        return self

    def write(self, folder: Path) -> str:
        """Flush the rows buffered since the last write to the folder and return its path."""
        for table_name in SCHEMAS:
            add_file(folder, table_name, self.rows.pop(table_name, []))
        return str(folder)

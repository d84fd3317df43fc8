"""Pure-Python reference importer. Applies snapshots sequentially, row by row, favoring clarity over speed."""

import re
from collections import Counter, defaultdict
from copy import deepcopy
from datetime import date, datetime
from pathlib import Path

from musterbook.schema import (
    DATA_TABLES,
    LINK_TABLES,
    RULE_TABLES,
    TABLES,
    Field,
    Table,
)
from tests.landing import LANDED_TABLE_BY_NAME, read_rows

# Maps each table name to its rows in file order. Rows omit columns that were missing from the source file.
Snapshot = dict[str, list[dict]]


def parse_pipe_delimited(text: str) -> list[list[str]]:
    """Parse pipe-delimited text into records, one character at a time."""
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        start, field = pos, ""
        if text.startswith('"', pos):
            pos += 1
            while pos < len(text) and (text[pos] != '"' or text.startswith('""', pos)):
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
        while pos < len(text) and not text.startswith(("|", "\n", "\r\n"), pos):
            field += text[pos]
            pos += 1
        fields.append(field)
        if not text.startswith("|", pos):
            if len(fields) > 1 or pos > start:
                records.append(fields)
            fields = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def parse_value(data_type: str, text: str | None):
    if data_type == "string" or text is None:
        return text
    try:
        if data_type == "boolean" and text:
            return text.lower() == "true"
        if data_type == "int" and re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        if data_type == "date" and (
            match := re.fullmatch(
                r"(\d\d?)\.(\d\d?)\.(\d{4})", text.partition(" ")[0], re.ASCII
            )
        ):
            return date(*map(int, reversed(match.groups())))
        if data_type == "timestamp_ntz" and re.fullmatch(
            r"\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}", text, re.ASCII
        ):
            return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        pass
    return None


def _cast_row(table: Table, row: dict) -> dict:
    def cast_field(field: Field):
        text = row.get(field.name)
        if text == "":
            text = {
                "faction_id": "UN",
                "source_id": "000000012",
                "ability_id": None,
            }.get(field.name, text)
        return parse_value(field.type, text)

    return {
        field.name: cast_field(field)
        for field in table.fields
        if field.name in row or field.type != "string"
    }


def read_landed_snapshots(
    folder: Path | str, unlogged: bool = False
) -> dict[int, Snapshot]:
    """Read snapshots from a landing folder, oldest first. Set `unlogged` to include those not in the snapshot log."""
    snapshot_log = sorted(
        read_rows(folder, "raw_snapshots"), key=lambda row: row["snapshot_id"]
    )
    snapshots = {
        row["snapshot_id"]: defaultdict(list, Last_update=[row]) for row in snapshot_log
    }
    for table in DATA_TABLES:
        for row in sorted(
            read_rows(folder, LANDED_TABLE_BY_NAME[table.name]),
            key=lambda row: row["row_id"],
        ):
            if table in LINK_TABLES:
                row[table.key[1]] = row["target_id"]
            if row.get("detachment_id") is not None:
                row["detachment"] = row["detachment_id"]
            if unlogged:
                snapshots.setdefault(row["snapshot_id"], defaultdict(list))
            if (
                row["snapshot_id"] in snapshots
                and row.get("file_name", table.file_name) == table.file_name
            ):
                snapshots[row["snapshot_id"]][table.name].append(row)
    return dict(sorted(snapshots.items()))


def read_downloaded_snapshots(folder: Path | str) -> dict[int, Snapshot]:
    """Parse the downloaded exports in a landing folder into snapshots, oldest first."""
    file_parts = sorted(
        read_rows(folder, "export_files"),
        key=lambda part: (part["export_id"], part["file_id"]),
    )
    snapshots = {part["export_id"]: defaultdict(list) for part in file_parts}
    tables_by_file = {table.file_name: table for table in TABLES}
    for part in file_parts:
        records, table = parse_pipe_delimited(
            part["content"] or ""
        ), tables_by_file.get(part["file_name"])
        if (
            table
            and records
            and part["http_status"] is not None
            and part["http_status"] < 400
        ):
            header = [name.replace("\ufeff", "").strip() for name in records[0]]
            for record in (
                record for record in records[1:] if len(record) <= len(header)
            ):
                raw_row = dict(zip(header, record + [None] * len(header)))
                row = {
                    f.name: raw_row[name]
                    for f in table.fields
                    for name in (f.header, f.renamed)
                    if name in raw_row
                }
                snapshots[part["export_id"]][table.name].append(row)
    return snapshots


class RowByRowStore:
    """In-memory store. `tables` maps table names to rows by key; rows record `inserted_in` and the inserting `run`."""

    def __init__(self):
        self.tables = {table.name: {} for table in TABLES}
        self.runs = 0

    def decide(self, snapshot: Snapshot) -> str:
        text = (
            snapshot["Last_update"][0].get("last_update")
            if snapshot["Last_update"]
            else None
        )
        version = parse_value("timestamp_ntz", text)
        if text is None:
            return "fail"
        return (
            "skip"
            if version
            and any(version <= stored for (stored,) in self.tables["Last_update"])
            else "load"
        )

    def import_all(self, snapshots: dict[int, Snapshot]) -> list[int]:
        loaded_ids = []
        for snapshot_id, snapshot in snapshots.items():
            if self.decide(snapshot) == "load":
                self.apply(snapshot_id, snapshot)
                loaded_ids.append(snapshot_id)
        return loaded_ids

    def apply(self, snapshot_id: int, snapshot: Snapshot) -> Counter:
        """Merge a snapshot into the store and return skipped row counts by table name and reason."""
        self.runs += 1
        skipped = Counter()
        for table in TABLES:
            stored, batch = self.tables[table.name], {}
            rows = [_cast_row(table, row) for row in snapshot[table.name]]
            if table.is_child:
                datasheet_ids = {row.get("datasheet_id") for row in rows}
                for key in [key for key in stored if key[0] in datasheet_ids]:
                    del stored[key]
            for row in rows:
                key = tuple(row.get(column) for column in table.key)
                if reason := self._fault(table, row):
                    skipped[table.name, reason] += 1
                    continue
                skipped[table.name, "duplicate"] += key in batch
                batch[key] = row
            defaults = dict.fromkeys(table.columns) | {
                "inserted_in": snapshot_id,
                "run": self.runs,
            }
            for key, row in batch.items():
                stored[key] = stored.get(key, defaults) | row
        return +skipped

    def _fault(self, table: Table, row: dict) -> str | None:
        for field in table.foreign_keys if table.is_child else []:
            value = row.get(field.name)
            if (field.required or value is not None) and (value,) not in self.tables[
                field.parent
            ]:
                return field.name
        return (
            "null_key" if any(row.get(column) is None for column in table.key) else None
        )

    def import_strictly(self, snapshot_id: int, snapshot: Snapshot) -> str:
        """Stage the snapshot on a copy; commit only if constraints hold and every skipped row has an allowed reason."""
        if (decision := self.decide(snapshot)) != "load":
            return decision
        dedup_tables = [
            *(t.name for t in RULE_TABLES),
            "Datasheets",
            "Datasheets_keywords",
            "Datasheets_leader",
        ]
        allowed_skips = {(name, "duplicate") for name in dedup_tables}
        allowed_skips |= {
            ("Datasheets_wargear", "null_key"),
            ("Last_update", "null_key"),
        }
        allowed_skips |= {
            (t.name, key)
            for t in TABLES
            for key in ("datasheet_id", "attached_datasheet_id", "ability_id")
        }
        staged = deepcopy(self)
        if (
            set(staged.apply(snapshot_id, snapshot)) - allowed_skips
            or staged.violations()
        ):
            return "refuse"
        self.tables = staged.tables
        return "load"

    def insert(self, table: Table, rows: list[dict]) -> list[tuple]:
        """Insert rows with all constraints enforced, atomically per value of the first key column.

        Return (first key, outcome, input row count, stored row count) for each group.
        """
        stored = self.tables[table.name]
        groups = defaultdict(list)
        outcomes = {}
        for row in (
            dict.fromkeys(table.columns) | _cast_row(table, row) for row in rows
        ):
            groups[row[table.key[0]]].append(row)
        for first_key, group_rows in groups.items():
            keys = [tuple(row[column] for column in table.key) for row in group_rows]
            cells = [
                (field, row[field.name]) for row in group_rows for field in table.fields
            ]
            violated = {
                "length": any(
                    f.limit and len(value or "") > f.limit for f, value in cells
                ),
                "required": any(f.required and value is None for f, value in cells),
                "key": len(set(keys)) < len(keys) or any(key in stored for key in keys),
                "reference": any(
                    f.parent and v is not None and (v,) not in self.tables[f.parent]
                    for f, v in cells
                ),
            }
            outcomes[first_key] = next(filter(violated.get, violated), "inserted")
            if outcomes[first_key] == "inserted":
                stored.update(zip(keys, group_rows))
        stored_counts = Counter(key[0] for key in stored)
        return [
            (key, outcome, len(groups[key]), stored_counts[key])
            for key, outcome in outcomes.items()
        ]

    def violations(self) -> Counter:
        """Count constraint violations in the stored rows by file name, column and constraint type."""
        counts = Counter()
        for table in TABLES:
            for row in self.tables[table.name].values():
                for field in table.fields:
                    value = row[field.name]
                    location = (table.file_name, field.name)
                    if value is None:
                        counts[*location, "not_null"] += field.required
                    else:
                        counts[*location, "length"] += (
                            bool(field.limit) and len(value) > field.limit
                        )
                        counts[*location, "foreign_key"] += (
                            bool(field.parent)
                            and (value,) not in self.tables[field.parent]
                        )
        return +counts

    def rows(self, table: Table) -> list[dict]:
        return list(self.tables[table.name].values())

"""Test imports, inserts, indexes and backups on small datasets with hand-computed expected results."""

from tests.landing import Landing
from tests.worked import ExpectedRows, make_example_tests

OPTIONS = "Datasheets_options"
LEADERS = "Datasheets_leader"


def build_snapshot_landing() -> Landing:
    """Build five snapshots, of which 1, 4 and 5 load: 2 is stale, 3 has no version, and 5 has an unparseable one."""
    landing = Landing()
    for snapshot_id, version in enumerate(
        ["2025-2-1 0:0:0", "2025-01-31 23:59:59", None, "2025-10-1 0:0:0", "?"], 1
    ):
        landing.snapshot(snapshot_id, version)
    for snapshot_id, id_ in [
        (1, "a"),
        (1, "a"),
        (1, ""),
        (1, None),
        (2, "skipped"),
        (4, "a"),
        (4, "late"),
        (9, "x"),
    ]:
        landing.add("Datasheets", snapshot_id, id=id_)
    option_rows = [
        (1, "a", "1"),
        (1, "a", " +1 "),
        (1, "a", "2"),
        (1, "", "1"),
        (1, "late", "x"),
        (1, None, "1"),
    ]
    option_rows += [
        (4, "a", "2.0"),
        (4, "late", "1"),
        (4, "skipped", "1"),
        (5, "", "7"),
    ]
    for snapshot_id, datasheet_id, line in option_rows:
        landing.add(
            OPTIONS, snapshot_id, datasheet_id=datasheet_id, line=line, button=""
        )
    return landing


def inserts() -> Landing:
    landing = Landing().snapshot(2, None)
    landing.add("Factions", 1, id="old").add("Source", 1, id="000000012").add(
        "Datasheets", 1, id="stored"
    )
    landing.add(OPTIONS, 1, datasheet_id="stored", line="1").add(
        "Factions", 3, id="unlisted", name="n"
    )
    for id_, name in [
        ("UN", ""),
        ("old", "n"),
        ("twice", "n"),
        ("twice", "n"),
        ("nameless", None),
        (None, "n" * 256),
    ]:
        landing.add("Factions", 2, id=id_, name=name)
    for id_, faction_id in [("new", ""), ("stray", "twice")]:
        landing.add(
            "Datasheets", 2, id=id_, name="n" * 255, faction_id=faction_id, source_id=""
        )
    for datasheet_id, line in [
        ("stored", "2"),
        ("stored", "+1"),
        ("new", "1"),
        ("new", "2"),
        ("stray", "1"),
        ("stray", "x"),
    ]:
        landing.add(OPTIONS, 2, datasheet_id=datasheet_id, line=line)
    for datasheet_id, target_id in [
        ("stored", "new"),
        ("new", "stored"),
        ("new", "stray"),
    ]:
        landing.add(LEADERS, 2, datasheet_id=datasheet_id, target_id=target_id)
    return landing


test_inserts = make_example_tests(
    inserts,
    {
        "insert_under_constraints": ExpectedRows(
            [
                ("Factions.csv", "UN", "inserted", 1, 1),
                ("Factions.csv", "old", "key", 1, 1),
                ("Factions.csv", "twice", "key", 2, 0),
                ("Factions.csv", "nameless", "required", 1, 0),
                ("Factions.csv", None, "length", 1, 0),
                ("Datasheets.csv", "new", "inserted", 1, 1),
                ("Datasheets.csv", "stray", "reference", 1, 0),
                (f"{OPTIONS}.csv", "stored", "key", 2, 1),
                (f"{OPTIONS}.csv", "new", "inserted", 2, 2),
                (f"{OPTIONS}.csv", "stray", "required", 2, 0),
                (f"{LEADERS}.csv", "stored", "inserted", 1, 1),
                (f"{LEADERS}.csv", "new", "reference", 2, 0),
            ]
        )
    },
)


def downloads() -> Landing:
    """Build landing data from downloaded export pieces. Pieces are assigned file IDs 1 to 8."""
    return (
        Landing()
        .piece(1, "Last_update.csv", "﻿last_update|\r\n2025-7-9 1:2:3|\r\n")
        .piece(
            1,
            "Factions.csv",
            f'id|name|link\nA|{"é" * 50}|\n\nB|"{"é" * 51}"\nC|c|c|surplus\nD|d|d',
        )
        .piece(1, "Factions.csv", "id|name|link\nE|e|e", http_status=400)
        .piece(1, "Source.csv", "\r\n")
        .piece(1, f"{LEADERS}.csv", "leader_id|datasheet_id| attached_datasheet_id")
        .piece(
            1,
            "Datasheets.csv",
            "id|name|role|virtual|faction_id\nu|Unit|Scout|TRUE|\nv|Other|Guard|yes|A",
        )
        .piece(
            2, "Datasheets.csv", "id|role|link\nu|Lost|lost\nu\nv|too|many|fields\nw||l"
        )
        .piece(2, "Notes.txt", None, http_status=None)
    )


test_downloads = make_example_tests(
    downloads,
    {
        "upsert_sent_columns": ExpectedRows(
            [
                ("u", "Unit", "UN", None, None, None, None, 1, 2),
                ("v", "Other", "A", None, "Guard", False, None, 1, 1),
                ("w", None, None, None, "", None, "l", 2, 2),
            ]
        ),
        "validate_export_files": ExpectedRows(
            [
                (1, 1, "Last_update.csv", True, None, 34, 2, 1, 1, 2, True),
                (2, 1, "Factions.csv", True, None, 244, 3, 4, 0, 0, False),
                (3, 1, "Factions.csv", False, "HTTP status 400", 0, 0, 0, 0, 0, False),
                (
                    4,
                    1,
                    "Source.csv",
                    False,
                    "the body holds no header",
                    0,
                    0,
                    0,
                    0,
                    0,
                    False,
                ),
                (5, 1, f"{LEADERS}.csv", True, None, 45, 3, 0, 1, 2, True),
                (
                    8,
                    2,
                    "Notes.txt",
                    False,
                    "the server did not answer",
                    0,
                    0,
                    0,
                    0,
                    0,
                    False,
                ),
            ],
            "file_name <> 'Datasheets.csv'",
        ),
        "validation_findings": ExpectedRows(
            [
                (1, "Factions.csv", 3, "failed", "HTTP status 400"),
                (
                    1,
                    f"{LEADERS}.csv",
                    5,
                    "missing_columns",
                    '["attached_datasheet_id"]',
                ),
                (
                    1,
                    f"{LEADERS}.csv",
                    5,
                    "extra_columns",
                    '["leader_id"," attached_datasheet_id"]',
                ),
                (1, f"{LEADERS}.csv", 5, "no_rows", "the file holds only a header"),
                (
                    2,
                    "Factions.csv",
                    None,
                    "failed",
                    "the export does not have this file",
                ),
            ],
            "file_name = 'Factions.csv' OR file_id = 5",
        ),
        "sample_preview": ExpectedRows(
            [
                (
                    2,
                    "Factions.csv",
                    row_no,
                    field_no,
                    ("id", "name", "link")[field_no - 1],
                    text,
                )
                for row_no, record in enumerate(
                    [("A", "é" * 50, ""), ("B", "é" * 47 + "...", None), "Ccc"], 1
                )
                for field_no, text in enumerate(record, 1)
            ],
            "file_id BETWEEN 2 AND 5",
        ),
        "clean_headers": ExpectedRows(
            [
                (1, 1, "﻿last_update", "last_update", "last_update"),
                (1, 2, "", None, None),
                (5, 1, "leader_id", "leader_id", "datasheet_id"),
                (5, 2, "datasheet_id", "datasheet_id", None),
                (
                    5,
                    3,
                    " attached_datasheet_id",
                    "attached_datasheet_id",
                    "attached_datasheet_id",
                ),
            ],
            "file_id IN (1, 3, 4, 5)",
        ),
        "column_differences": ExpectedRows(
            [
                (1, "last_update", "Last_update.csv", "missing", "error", False),
                (1, "﻿last_update", "Last_update.csv", "extra", "warning", False),
                (1, "", "Last_update.csv", "extra", "warning", False),
                (
                    5,
                    "attached_datasheet_id",
                    f"{LEADERS}.csv",
                    "missing",
                    "error",
                    False,
                ),
                (
                    5,
                    " attached_datasheet_id",
                    f"{LEADERS}.csv",
                    "extra",
                    "warning",
                    False,
                ),
                (5, "leader_id", f"{LEADERS}.csv", "extra", "warning", True),
            ],
            "file_id <= 5",
        ),
        "missing_and_empty_files": ExpectedRows(
            [
                (1, "Last_update.csv", 1, 1, 1, 34, "complete"),
                (1, "Factions.csv", 2, 1, 4, 244, "partial"),
                (1, "Source.csv", 1, 0, 0, 0, "failed"),
                (1, f"{LEADERS}.csv", 1, 1, 0, 45, "empty"),
                (2, "Source.csv", 0, 0, 0, 0, "missing"),
            ],
            "pieces > 0 AND file_name <> 'Datasheets.csv' OR file_name = 'Source.csv'",
        ),
        "export_load_report": ExpectedRows(
            [
                (1, "Factions.csv", 4, 0, 0, 0, 0, 3, 0, 3, 1, 1),
                (1, "Source.csv", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
            ],
            "over_long + failed_pieces > 0",
        ),
    },
)

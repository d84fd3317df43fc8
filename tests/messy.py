"""Generate a random landing directory in which almost every row is an edge case. All data is synthetic."""

import random
from pathlib import Path

from musterbook.schema import DATA_TABLES, LINK_TABLES, Field, Table
from tests.landing import Landing

_IDS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "10",
    "000000012",
    "UN",
    "un",
    "1 ",
    "",
    "é",
    "\N{GRINNING FACE}",
    "\uffee",
    None,
]
_INVALID_INTEGERS = ["2147483648", "2.0", "٢", "1_0", "", None]
_VALUES_BY_TYPE = {
    "int": [
        "1",
        "2",
        "3",
        "10",
        " 2 ",
        "+2",
        "02",
        "-1",
        "\t3\n",
        "2147483647",
        *_INVALID_INTEGERS,
    ],
    "boolean": [
        "true",
        "TRUE",
        "false",
        "False",
        " true",
        "true\n",
        "yes",
        "1",
        "",
        None,
    ],
    "date": [
        "9.7.2025",
        "09.07.2025 0:00:00",
        "10.4.2025",
        "9.4.2025",
        "29.2.2023",
        "1.1.1500",
        " 1.2.2025",
        "",
        None,
    ],
}
_VALUES_BY_FIELD_NAME = {
    "keyword": [
        "Footborne",
        " FOOTBORNE ",
        "officer",
        "Officer",
        "Veteran",
        "a|b",
        "",
        "k" * 101,
        None,
    ],
    "cost": ["5", " 5", "40", "100", "-2147483648", "2147483647", "free", "", None],
}
_TEXTS = [
    "a",
    "B",
    "3",
    "7",
    " ",
    "",
    'say "hi"',
    '"',
    "a|b",
    "two\r\nlines",
    "cr\rx",
    "back\\",
    "ü" * 256,
    None,
]

# Covers duplicate, out-of-order, unparseable and missing versions. Snapshot 9 has rows but no log entry.
_VERSIONS = {
    1: "2025-1-5 1:2:3",
    2: "2025-01-05 01:02:03",
    4: "2025-03-09 02:30:00",
    5: "2025-02-01 00:00:00",
    6: None,
    7: "2025-10-01 00:00:00",
    12: "2025-11-01",
}
_VERSION_FILES = {
    1: "last_update\nsoon\n",
    2: "\ufefflast_update|\r\n2025-1-5 1:2:3|\r\n2025-06-01 00:00:00|\r\n2030-01-01 00:00:00||\r\n",
    3: "last_update\n2025-03-01 00:00:00",
    4: "last_update\n",
    6: " last_update \n\n2025-07-01 00:00:00\n",
    7: "version\n2026-01-01 00:00:00\n",
    8: 'last_update\n""\n',
}


def write_messy_landing(
    directory: Path, seed: int, missing_file_rate: float = 0.25
) -> str:
    rng, landing = random.Random(seed), Landing()
    for snapshot_id, version in _VERSIONS.items():
        landing.snapshot(snapshot_id, version)
    for snapshot_id in rng.sample([*_VERSIONS, 9], len(_VERSIONS) + 1):
        for table in DATA_TABLES:
            for _ in range(
                0 if rng.random() < missing_file_rate else _random_row_count(rng, table)
            ):
                landing.add(
                    table.name, snapshot_id, **_random_landed_fields(rng, table)
                )
    for export_id, version_file in _VERSION_FILES.items():
        landing.piece(export_id, "Last_update.csv", "busy", 503).piece(
            export_id, "Last_update.csv", version_file
        )
        landing.piece(
            export_id,
            "Notes.csv",
            rng.choice(["a|a|\n1|2|3|4", "\n\r\n", "\ufeff", "", None]),
        )
        for table in DATA_TABLES:
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                status = rng.choice([200] * 8 + [304, 429, None])
                landing.piece(
                    export_id, table.file_name, _random_piece_text(rng, table), status
                )
    for rows in landing.rows.values():
        rng.shuffle(rows)
    return landing.write(directory)


def _random_row_count(rng: random.Random, table: Table) -> int:
    return rng.randint(1, 45 if table.is_child else 9)


def _random_value(rng: random.Random, field: Field) -> str | None:
    if field.name == "id" or field.parent:
        return rng.choice(_IDS)
    return rng.choice(
        _VALUES_BY_TYPE.get(field.type) or _VALUES_BY_FIELD_NAME.get(field.name, _TEXTS)
    )


def _random_landed_fields(rng: random.Random, table: Table) -> dict[str, str | None]:
    extra_fields = {
        column: rng.choice(_TEXTS)
        for column in ("cost", "cp_cost", "button", "detachment_id")
    }
    fields = (extra_fields if rng.random() < 0.3 else {}) | {
        f.name: _random_value(rng, f) for f in table.fields
    }
    if table in LINK_TABLES:
        fields["target_id"] = fields[table.target.name]
    if rng.random() < 0.05:
        fields["file_name"] = "Other.csv"
    return fields


def _random_piece_text(rng: random.Random, table: Table) -> str:
    columns = [(field.header, field) for field in table.fields if rng.random() < 0.85]
    columns += [
        (field.renamed, field)
        for field in table.fields
        if field.renamed and rng.random() < 0.4
    ]
    extra_field = rng.choice(table.fields)
    columns += [
        (name, extra_field)
        for name in ("", "note", extra_field.header, extra_field.header.swapcase())
        if rng.random() < 0.2
    ]
    rng.shuffle(columns)
    header_formats = ["{}"] * 6 + [
        " {} ",
        "\ufeff{}",
        "\ufeff {}\ufeff\t",
        "\xa0{}",
        '"{}"',
    ]
    lines = ["|".join(rng.choice(header_formats).format(name) for name, _ in columns)]
    for _ in range(_random_row_count(rng, table) // 2):
        fields = [
            _maybe_quote(rng, _random_value(rng, field) or "") for _, field in columns
        ] + ["", "x"]
        lines.append(
            "|".join(fields[: len(columns) + rng.choice([0] * 10 + [-2, -1, 1, 2])])
        )
    text = "".join(line + rng.choice(["\n", "\n", "\r\n", "\n\r\n"]) for line in lines)
    return rng.choice(
        [text, text, text.rstrip("\r\n"), "\n" + text, text + '1|"never closed\n']
    )


def _maybe_quote(rng: random.Random, text: str) -> str:
    needs_quoting = text.startswith('"') or "|" in text or "\n" in text
    return (
        '"{}"'.format(text.replace('"', '""'))
        if needs_quoting or rng.random() < 0.1
        else text
    )

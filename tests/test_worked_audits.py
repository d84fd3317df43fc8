"""Test audits and change reports on small datasets with hand-computed expected results."""

from tests.landing import Landing
from tests.worked import ExpectedRows, make_example_tests

ABILITIES = "Datasheets_abilities"
COSTS = "Datasheets_models_cost"


def dirt() -> Landing:
    """Build landing data with data quality issues. Rows are assigned row IDs 1 to 12."""
    return (
        Landing()
        .add(
            "Datasheets",
            1,
            id="u",
            name="",
            faction_id="",
            source_id="s",
            virtual=" true",
        )
        .add("Datasheets", 2, id="late", name=" ", faction_id="UN", virtual="")
        .add("Factions", 2, id="UN", name="é" * 255, link="é" * 501)
        .add(ABILITIES, 1, datasheet_id="u", line="2", ability_id="")
        .add(ABILITIES, 1, datasheet_id="u", line=" 02 ", ability_id="r")
        .add(ABILITIES, 1, datasheet_id="late", line="n/a", ability_id="r")
        .add(ABILITIES, 1, datasheet_id="late", line="2.0")
        .add(ABILITIES, 1, datasheet_id="", line="")
        .add(ABILITIES, 1, line="1")
        .add(
            "Stratagems",
            1,
            id="r",
            name="first",
            detachment="d" * 256,
            detachment_id="d",
            cost="c" * 51,
        )
        .add(
            "Stratagems",
            1,
            id="r",
            name="last",
            legend="",
            detachment="d" * 256,
            detachment_id="d",
            cost="c" * 51,
        )
        .add("Stratagems", 2, id="r", name="later", detachment_id="d" * 256)
    )


test_dirt = make_example_tests(
    dirt,
    {
        "primary_key_report": ExpectedRows(
            [
                (1, f"{ABILITIES}.csv", "u|2", 2, 4, 5),
                (1, "Stratagems.csv", "r", 2, 10, 11),
            ]
        ),
        "not_null_report": ExpectedRows(
            [
                (1, "Datasheets.csv", "id", 1, 0, 0),
                (1, "Datasheets.csv", "name", 1, 0, 1),
                (1, "Datasheets.csv", "faction_id", 1, 0, 0),
                (1, "Datasheets.csv", "source_id", 1, 0, 0),
                (2, "Datasheets.csv", "id", 1, 0, 0),
                (2, "Datasheets.csv", "name", 1, 0, 0),
                (2, "Datasheets.csv", "faction_id", 1, 0, 0),
                (2, "Datasheets.csv", "source_id", 1, 1, 0),
                (1, f"{ABILITIES}.csv", "datasheet_id", 6, 1, 1),
                (1, f"{ABILITIES}.csv", "line", 6, 3, 0),
            ],
            "file_name LIKE 'Datasheets%'",
        ),
        "foreign_key_report": ExpectedRows(
            [
                (1, "Datasheets.csv", "faction_id", "Factions.csv", 1, 1, 1),
                (1, "Datasheets.csv", "source_id", "Source.csv", 1, 1, 1),
                (2, "Datasheets.csv", "faction_id", "Factions.csv", 1, 0, 0),
                (2, "Datasheets.csv", "source_id", "Source.csv", 0, 0, 0),
                (1, f"{ABILITIES}.csv", "datasheet_id", "Datasheets.csv", 5, 3, 2),
                (1, f"{ABILITIES}.csv", "ability_id", "Abilities.csv", 2, 2, 1),
                (1, "Stratagems.csv", "faction_id", "Factions.csv", 0, 0, 0),
                (2, "Stratagems.csv", "faction_id", "Factions.csv", 0, 0, 0),
            ]
        ),
        "length_report": ExpectedRows(
            [
                ("Factions.csv", 3, "link", 2, 501, 500),
                ("Stratagems.csv", 12, "detachment", 2, 256, 255),
            ]
        ),
        "value_fix_report": ExpectedRows(
            [
                (1, "Datasheets.csv", "faction_id", "defaulted", 1, ""),
                (1, "Datasheets.csv", "virtual", "forced_false", 1, " true"),
                (2, "Datasheets.csv", "virtual", "blank_to_null", 1, ""),
                (1, f"{ABILITIES}.csv", "ability_id", "blank_to_null", 1, ""),
                (1, f"{ABILITIES}.csv", "line", "blank_to_null", 1, ""),
                (1, f"{ABILITIES}.csv", "line", "unreadable", 2, "2.0"),
            ]
        ),
        "conflicting_duplicates": ExpectedRows(
            [
                (10, "name", 1, "Stratagems.csv", "r", 11, "first", "last"),
                (10, "legend", 1, "Stratagems.csv", "r", 11, None, ""),
            ]
        ),
        "late_parents": ExpectedRows([("late", 2, 1, 1, 2), ("", 1, 1, 1, None)]),
        "stored_violations": ExpectedRows(
            [
                ("Factions.csv", "link", "length", 1),
                ("Datasheets.csv", "source_id", "foreign_key", 1),
                ("Datasheets.csv", "source_id", "not_null", 1),
                ("Stratagems.csv", "faction_id", "not_null", 1),
                ("Stratagems.csv", "detachment", "length", 1),
            ]
        ),
    },
)


def changes() -> Landing:
    landing = (
        Landing()
        .add("Factions", 1, id="only delivered once")
        .add("Abilities", 1, id="r")
    )
    landing.add("Datasheets", 1, id="u", faction_id="", virtual="TRUE").add(
        "Datasheets", 1, id="gone"
    )
    landing.add("Datasheets", 2, id="u", name="overruled").add(
        "Datasheets", 2, id="u", faction_id="UN", virtual="true"
    )
    landing.add("Datasheets", 4, id="u", name="", faction_id="UN", virtual="yes")
    ability_rows = [
        (1, "u", "1", None, "same"),
        (1, "u", "2", None, None),
        (1, "u", "3", "r", "x"),
    ]
    ability_rows += [
        (4, "u", "1", "", "same"),
        (4, "u", "2", None, ""),
        (4, "u", "3", "unknown", "x"),
    ]
    ability_rows += [(1, "gone", "1", None, ""), (4, "u", "4", "r", None)]
    for snapshot_id, datasheet_id, line, ability_id, name in ability_rows:
        landing.add(
            ABILITIES,
            snapshot_id,
            datasheet_id=datasheet_id,
            line=line,
            ability_id=ability_id,
            name=name,
        )
    for snapshot_id, cost in enumerate(["100", " +100", "free", "90", "95"], 1):
        landing.add(COSTS, snapshot_id, datasheet_id="u", line="1", cost=cost)
    return landing


test_changes = make_example_tests(
    changes,
    {
        "datasheet_changes": ExpectedRows(
            [
                (1, "u", "insert", None),
                (1, "gone", "insert", None),
                (4, "u", "update", "name,virtual"),
            ]
        ),
        "ability_changes": ExpectedRows(
            [
                ("u", 2, "modified", None, None, None, ""),
                ("u", 3, "removed", "r", None, "x", None),
                ("u", 4, "added", None, "r", None, None),
            ]
        ),
        "points_cost_changes": ExpectedRows(
            [("u", 1, 4, 2, 100, 90, -10), ("u", 1, 5, 4, 90, 95, 5)]
        ),
        "retired_rows": ExpectedRows([("Datasheets.csv", "gone", 1, 1, 2)]),
    },
)

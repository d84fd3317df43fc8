"""Test each strict import rule in isolation, using snapshots with a single data quality issue each."""

import pytest

from musterbook.plans.catalog.integrity import stored_violations
from musterbook.plans.importing.strict import import_strict, strict_violations
from musterbook.storage.store import Store
from tests.compare import assert_same_rows
from tests.landing import Landing
from tests.row_by_row import RowByRowStore, read_landed_snapshots

VALID_UNIT = {"id": "u", "name": "Unit", "faction_id": "", "source_id": ""}


def line(
    table_suffix: str, line_number: str = "1", unit: str | None = "u", **fields
) -> tuple[str, dict]:
    return f"Datasheets_{table_suffix}", {
        "datasheet_id": unit,
        "line": line_number,
        **fields,
    }


# Each entry is (snapshot rows, violated constraint). The constraint is None if the snapshot is accepted.
SNAPSHOTS = [
    (
        [
            ("Factions", {"id": "UN", "name": "All"}),
            ("Source", {"id": "000000012", "name": "Core"}),
        ],
        None,
    ),
    ([("Datasheets", VALID_UNIT | {"name": None}), ("Datasheets", VALID_UNIT)], None),
    (
        [line("options", unit="stranger", button="x" * 11), line("options", unit=None)],
        None,
    ),
    (
        [
            line("wargear", line_in_wargear="", name="x" * 256),
            line("leader", target_id="stranger"),
        ],
        None,
    ),
    (
        [line("abilities", ability_id=""), line("abilities", ability_id="stranger")],
        None,
    ),
    (
        [
            line("keywords", keyword="", model="x" * 256),
            line("keywords", keyword="", model="é" * 255),
        ],
        None,
    ),
    ([line("abilities"), line("abilities", " +01")], "primary key"),
    ([("Factions", {"id": "F", "name": "Twice"})] * 2, "primary key"),
    (
        [("Datasheets", VALID_UNIT | {"id": "v", "faction_id": "F"})],
        "foreign key faction_id",
    ),
    ([("Datasheets", VALID_UNIT | {"source_id": " "})], "foreign key source_id"),
    ([("Datasheets", VALID_UNIT | {"id": None})], "not null id"),
    ([line("models", "n/a")], "not null line"),
    ([line("options", button="x" * 11)], "length button"),
    ([line("stratagems", target_id="s")], "foreign key stratagem_id"),
    (
        [
            ("Stratagems", {"id": "s", "name": "", "faction_id": "UN"}),
            line("stratagems", target_id="s"),
        ],
        None,
    ),
    ([line("models", "n/a", unit="v")], None),
]


def write_landing(landing_dir, snapshot_ids) -> str:
    landing = Landing()
    for snapshot_id in snapshot_ids:
        landing.snapshot(snapshot_id, f"2025-1-{snapshot_id + 1} 0:0:0")
        for table, fields in SNAPSHOTS[snapshot_id][0]:
            landing.add(table, snapshot_id, **fields)
    return landing.write(landing_dir)


@pytest.fixture
def flawed(tmp_path) -> str:
    return write_landing(tmp_path, range(len(SNAPSHOTS)))


def test_rejected_snapshots_report_violated_constraint(spark, flawed):
    expected = [
        (snapshot_id, f"{rows[0][0]}.csv", constraint, 1)
        for snapshot_id, (rows, constraint) in enumerate(SNAPSHOTS)
        if constraint
    ]
    assert_same_rows(strict_violations(spark, flawed), expected)


def test_accepted_snapshots_produce_store_without_violations(spark, flawed):
    store = Store(spark)
    reference_store = RowByRowStore()
    expected = [
        (snapshot_id, reference_store.import_strictly(snapshot_id, rows))
        for snapshot_id, rows in read_landed_snapshots(flawed).items()
    ]
    assert_same_rows(
        import_strict(spark, flawed, store.root).drop("datasheets"), expected
    )
    assert stored_violations(spark, store.root).isEmpty()


def test_incremental_import_uses_stored_parents_and_does_not_commit_rejected_snapshot(
    spark, tmp_path, caplog
):
    store = Store(spark)
    import_strict(spark, write_landing(tmp_path / "first", [0]), store.root)
    assert_same_rows(
        import_strict(spark, write_landing(tmp_path / "second", [1]), store.root),
        [(1, "load", 1)],
    )
    assert_same_rows(
        import_strict(spark, write_landing(tmp_path / "third", [11]), store.root),
        [(11, "refuse", 1)],
    )
    assert store.history() == [1, 2]
    assert "Datasheets_models.csv breaks 'not null line'" in caplog.text

"""Tests for load and import behavior beyond row contents: timestamps, reports, quarantine and idempotency."""

import logging

from pyspark import TaskContext

from musterbook.plans.audits.losses import rejected_rows
from musterbook.plans.downloads.records import ragged_records
from musterbook.plans.loading.table_loads import (
    load_factions,
    load_stratagem_links,
    load_table,
)
from musterbook.schema import TABLES, dependency_waves, table_named
from musterbook.sources.landed import LandedFeed
from musterbook.storage.store import Store
from tests.compare import assert_same_rows
from tests.landing import Landing


def test_parent_tables_are_ordered_before_child_tables():
    level_by_table = {
        table.name: level
        for level, tables in enumerate(dependency_waves(TABLES))
        for table in tables
    }
    foreign_keys = [
        (table.name, field.parent) for table in TABLES for field in table.foreign_keys
    ]
    assert len(level_by_table) == 19 and len(foreign_keys) == 22
    assert all(
        level_by_table[parent] < level_by_table[child] for child, parent in foreign_keys
    )


def test_upsert_preserves_import_timestamp_and_is_idempotent(spark, tmp_path):
    landing, store = Landing(), Store(spark)
    path = (
        landing.add("Factions", 1, id="A", name="old")
        .add("Factions", 1, id="B", name="stays")
        .write(tmp_path)
    )
    load_factions(spark, path, store.root)
    initial_timestamp = store.current().read("Factions").first().date_imported

    landing.add("Factions", 2, id="A", name="lost").add("Factions", 2, id="A").add(
        "Factions", 2, id="C", name="new"
    )
    landing.add("Factions", 2, name="no id").write(tmp_path)
    for _ in range(2):
        loaded_df = load_factions(spark, path, store.root)
        assert_same_rows(
            loaded_df,
            [("A", None, None, 1), ("B", "stays", None, 1), ("C", "new", None, 2)],
        )
    timestamps = dict(store.current().read("Factions", "id", "date_imported").collect())
    assert timestamps["A"] == timestamps["B"] == initial_timestamp < timestamps["C"]
    assert store.history() == [1, 2]
    (report_row,) = store.current().report
    assert [
        report_row[metric]
        for metric in ("rows_read", "rows_loaded", "duplicates", "null_keys")
    ] == [4, 2, 1, 1]


def test_replaced_rows_get_new_timestamp_and_violations_are_logged(
    spark, tmp_path, caplog
):
    landing = Landing().add("Stratagems", 1, id="s").add("Stratagems", 3, id="late")
    store = Store(spark)
    for unit_id in ("kept", "resent", "emptied"):
        landing.add("Datasheets", 1, id=unit_id).add(
            "Datasheets_stratagems", 1, datasheet_id=unit_id, target_id="s"
        )
    load_stratagem_links(spark, landing.write(tmp_path), store.root)
    for unit_id, target_id in [
        ("resent", "s"),
        ("resent", "s"),
        ("emptied", "late"),
        ("stranger", "s"),
    ]:
        landing.add(
            "Datasheets_stratagems", 2, datasheet_id=unit_id, target_id=target_id
        )
    loaded_df = load_stratagem_links(spark, landing.write(tmp_path), store.root)
    assert_same_rows(loaded_df, [("kept", "s", 1), ("resent", "s", 2)])
    timestamps = dict(
        store.current()
        .read("Datasheets_stratagems", "datasheet_id", "date_imported")
        .collect()
    )
    assert timestamps["kept"] < timestamps["resent"]
    assert (
        "{'unknown_datasheets': 1, 'unknown_targets': 1, 'duplicates': 1}"
        in caplog.text
    )


def test_late_arriving_rows_give_same_result_as_full_reload(spark, tmp_path):
    landing = Landing().add("Stratagems", 1, id="s")
    store = Store(spark)
    links = "Datasheets_stratagems"
    for unit_id in ("resent", "slow"):
        landing.add("Datasheets", 1, id=unit_id)
    landing.add(links, 1, datasheet_id="waiting", target_id="s").add(
        links, 2, datasheet_id="resent", target_id="s"
    )
    assert_same_rows(
        load_stratagem_links(spark, landing.write(tmp_path), store.root),
        [("resent", "s", 2)],
    )
    assert store.history() == [1]

    landing.add(links, 1, datasheet_id="slow", target_id="s").add(
        links, 1, datasheet_id="resent", target_id="s"
    )
    expected = [("resent", "s", 2), ("slow", "s", 1)]
    assert_same_rows(
        load_stratagem_links(spark, landing.write(tmp_path), store.root), expected
    )
    path = landing.add("Datasheets", 1, id="waiting").write(tmp_path)
    assert_same_rows(
        load_stratagem_links(spark, path, store.root), [*expected, ("waiting", "s", 1)]
    )


def test_task_retries_do_not_change_rows_or_counts(spark, messy):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    class FlakyFeed(LandedFeed):
        def landed(self, name):
            df = super().landed(name)
            return df.mapInArrow(fail_first_attempt, df.schema)

    table = table_named("Datasheets_abilities")
    baseline, retried = (
        load_table(Store(spark), feed_cls(spark, messy), table)
        for feed_cls in (LandedFeed, FlakyFeed)
    )
    assert retried.report == baseline.report
    assert_same_rows(
        retried.read(table.name, *table.columns),
        baseline.read(table.name, *table.columns),
    )


def test_rejected_rows_are_quarantined_with_raw_values(spark, tmp_path):
    landing = (
        Landing()
        .add("Datasheets", 1, id="u")
        .add("Datasheets_options", 1, datasheet_id="u", line="2.0")
    )
    rejected_rows(spark, landing.write(tmp_path), str(tmp_path / "quarantine"))
    (row,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (row.file_name, row.reason, row.raw_values["line"]) == (
        "Datasheets_options.csv",
        "null_key",
        "2.0",
    )


def test_records_with_extra_fields_are_quarantined_intact(spark, tmp_path):
    path = (
        Landing().piece(1, "Factions.csv", 'id|name\nA\nB|"x|y"||z\n').write(tmp_path)
    )
    ragged_records(spark, path, str(tmp_path / "quarantine"))
    long_records_df = spark.read.parquet(str(tmp_path / "quarantine" / "kind=long"))
    assert_same_rows(long_records_df.select("fields"), [(["B", "x|y", "", "z"],)])

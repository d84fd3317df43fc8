"""Tests comparing the set-based importer with the row-by-row reference implementation."""

from collections import Counter

from musterbook.plans.catalog.integrity import stored_violations
from musterbook.plans.importing.file_imports import (
    export_load_report,
    import_export_files,
)
from musterbook.plans.importing.strict import import_strict
from musterbook.plans.maintenance.append import insert_under_constraints
from musterbook.plans.maintenance.backup import backup_and_restore_store
from musterbook.schema import DATA_TABLES, TABLES, Table
from musterbook.storage.store import Commit
from tests.compare import assert_same_rows
from tests.landing import read_rows
from tests.row_by_row import (
    RowByRowStore,
    read_downloaded_snapshots,
    read_landed_snapshots,
    parse_pipe_delimited,
)
from tests.together import on_every_landing


def assert_same_store(commit: Commit, expected: RowByRowStore) -> None:
    for table in TABLES:
        columns = [*table.columns, "inserted_in"]
        rows = [[row[column] for column in columns] for row in expected.rows(table)]
        assert_same_rows(commit.read(table.name, *columns), rows)


def to_text_row(table: Table, row: dict) -> tuple:
    def concat_values(columns):
        values = [
            str(row[column]).lower() if isinstance(row[column], bool) else row[column]
            for column in columns
        ]
        return "|".join("<null>" if value is None else str(value) for value in values)

    return concat_values(table.key), concat_values(table.values), row["inserted_in"]


def build_expected_text_rows(snapshots: dict) -> list[tuple]:
    store = RowByRowStore()
    store.import_all(snapshots)
    return [
        (table.file_name, *to_text_row(table, row))
        for table in TABLES
        for row in store.rows(table)
    ]


@on_every_landing
def test_downloaded_exports_are_imported_as_typed_rows(spark, landing):
    assert_same_rows(
        import_export_files(spark, landing),
        build_expected_text_rows(read_downloaded_snapshots(landing)),
    )


@on_every_landing
def test_backup_and_restore_preserves_imported_rows(spark, landing):
    assert_same_rows(
        backup_and_restore_store(spark, landing),
        build_expected_text_rows(read_landed_snapshots(landing)),
    )


@on_every_landing
def test_constrained_insert_outcomes_match_sequential_inserts(spark, landing):
    store = RowByRowStore()
    snapshots = read_landed_snapshots(landing, unlogged=True)
    expected = []
    for latest_id in list(read_landed_snapshots(landing))[-1:]:
        for snapshot_id in (id_ for id_ in snapshots if id_ < latest_id):
            store.apply(snapshot_id, snapshots[snapshot_id])
        expected = [
            (t.file_name, *row)
            for t in DATA_TABLES
            for row in store.insert(t, snapshots[latest_id][t.name])
        ]
    assert_same_rows(insert_under_constraints(spark, landing), expected)


@on_every_landing
def test_dry_run_predicts_skipped_rows_and_table_sizes(spark, landing):
    store, expected = RowByRowStore(), []
    for export_id, snapshot in read_downloaded_snapshots(landing).items():
        if store.decide(snapshot) == "load":
            skipped = store.apply(export_id, snapshot)
            for table in TABLES:
                reasons = [
                    "datasheet_id",
                    table.target and table.target.name,
                    "null_key",
                    "duplicate",
                ]
                skip_counts = [skipped[table.name, reason] for reason in reasons]
                row_counts = len(snapshot[table.name]), len(store.rows(table))
                expected.append(
                    (
                        export_id,
                        table.file_name,
                        row_counts[0],
                        *skip_counts,
                        row_counts[1],
                    )
                )
    report_df = export_load_report(spark, landing)
    parsed_df = report_df.withColumn(
        "rows_read", report_df.rows_read - report_df.over_long
    )
    assert_same_rows(
        parsed_df.drop("rows_loaded", "rows_deleted", "over_long", "failed_pieces"),
        expected,
    )
    record_counts = Counter()
    for part in read_rows(landing, "export_files"):
        if (part["http_status"] or 400) < 400:
            record_counts[part["export_id"], part["file_name"]] += len(
                parse_pipe_delimited(part["content"] or "")[1:]
            )
    assert all(
        row.rows_read == record_counts[row.export_id, row.file_name]
        for row in report_df.collect()
    )


@on_every_landing
def test_strict_import(spark, landing):
    expected = RowByRowStore()
    outcomes = [
        (
            snapshot_id,
            expected.import_strictly(snapshot_id, snapshot),
            len(expected.tables["Datasheets"]),
        )
        for snapshot_id, snapshot in read_landed_snapshots(landing).items()
    ]
    assert_same_rows(import_strict(spark, landing), outcomes)

import shutil

import pytest
from pyspark.sql import DataFrame

from musterbook.plans.maintenance.append import (
    ConstraintError,
    append_rows,
    append_with_defaults,
    insert_rows,
)
from musterbook.plans.maintenance.delete import delete_by_ids, purge_datasheets
from musterbook.schema import UnknownTableError
from musterbook.storage.store import Store
from tests.compare import assert_same_rows
from tests.landing import Landing

LEADERS_TABLE = "Datasheets_leader"
LINK_COLUMNS = ["datasheet_id", "attached_datasheet_id"]


def units(spark, *ids: str | None) -> DataFrame:
    rows = [(id_, "Unit", "UN", "UN") for id_ in ids]
    return spark.createDataFrame(
        rows, "id string, name string, faction_id string, source_id string"
    )


@pytest.fixture(scope="module")
def filled_store(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    for parent_table in ("Factions", "Source"):
        append_rows(
            store,
            parent_table,
            spark.createDataFrame([("UN", "Everyone")], ["id", "name"]),
        )
    append_rows(store, "Datasheets", units(spark, "a", "b", "c"))
    append_rows(
        store,
        LEADERS_TABLE,
        spark.createDataFrame(
            [("a", "a"), ("a", "b"), ("b", "a"), ("b", "c")], LINK_COLUMNS
        ),
    )
    return store


@pytest.fixture
def store(spark, filled_store, tmp_path) -> Store:
    return Store(spark, str(shutil.copytree(filled_store.root, tmp_path / "store")))


def test_append_defaults_missing_columns_and_preserves_explicit_nulls(spark, store):
    commit = append_rows(
        store,
        "datasheets",
        units(spark, "d").selectExpr("*", "boolean(NULL) AS virtual"),
    )
    assert dict(commit.read("Datasheets", "id", "virtual").collect()) == {
        "a": False,
        "b": False,
        "c": False,
        "d": None,
    }


def test_append_with_constraint_violation_is_not_published(spark, store):
    history_before = store.history()
    valid_df = units(spark, "x")
    invalid_cases = [
        (units(spark, "a"), "'key' on id"),
        (units(spark, "x", "x"), "'key' on id"),
        (units(spark, "x", None), "'required' on id"),
        (valid_df.drop("name"), "'required' on name"),
        (valid_df.selectExpr("*", "repeat('r', 101) AS role"), "'length' on role"),
        (valid_df.replace("UN", "un"), "'reference' on faction_id"),
    ]
    for invalid_df, constraint in invalid_cases:
        with pytest.raises(ConstraintError, match=constraint):
            append_rows(store, "Datasheets", invalid_df)
    assert store.history() == history_before


def test_each_insert_is_atomic(spark, store):
    outcomes_df = insert_rows(
        store,
        LEADERS_TABLE,
        spark.createDataFrame(
            [("a", "c"), ("c", "a"), ("c", "stranger")], LINK_COLUMNS
        ),
    )
    assert_same_rows(
        outcomes_df,
        [("a", 1, "inserted", None), ("c", 2, "reference", LINK_COLUMNS[1])],
    )
    assert_same_rows(
        store.current().read(LEADERS_TABLE).groupBy(LINK_COLUMNS[0]).count(),
        [("a", 3), ("b", 2)],
    )


def test_append_with_defaults_matches_datasheet_from_snapshot_without_keywords(
    spark, tmp_path
):
    landing = Landing().add("Datasheets", 1, id="u")
    for snapshot_id, keyword in [(2, "old"), (3, "new")]:
        landing.add(
            "Datasheets_keywords",
            snapshot_id,
            datasheet_id="u",
            keyword=keyword,
            model="sent",
        )
    result_df = append_with_defaults(spark, landing.write(tmp_path))
    assert_same_rows(
        result_df, [("u", "old", "sent", None, False), ("u", "new", None, False, True)]
    )


def test_delete_ignores_null_duplicate_and_unknown_ids(store):
    ids = ["a", "a", None, "A", *map(str, range(5_000))]
    assert [
        delete_by_ids(store, LEADERS_TABLE, LINK_COLUMNS[1], id_list)
        for id_list in ([], ids, ids)
    ] == [0, 2, 0]
    assert_same_rows(
        store.current().read(LEADERS_TABLE, *LINK_COLUMNS), [("a", "b"), ("b", "c")]
    )


def test_unknown_tables_and_columns_are_rejected_before_commit(spark, store):
    history_before = store.history()
    with pytest.raises(UnknownTableError):
        delete_by_ids(store, "Datasheets; --", "id", ["a"])
    with pytest.raises(ValueError):
        delete_by_ids(store, LEADERS_TABLE, "colour", ["a"])
    with pytest.raises(ValueError):
        append_rows(
            store, "Datasheets", spark.createDataFrame([("x", "red")], ["id", "colour"])
        )
    assert store.history() == history_before


def test_delete_rejects_rows_referenced_by_foreign_key(store):
    with pytest.raises(ValueError, match="attached_datasheet_id still points"):
        delete_by_ids(store, "Datasheets", "id", ["c"])
    assert (
        delete_by_ids(store, LEADERS_TABLE, LINK_COLUMNS[1], ["c"])
        == delete_by_ids(store, "Datasheets", "id", ["c"])
        == 1
    )


def test_purge_cascades_through_both_foreign_keys_in_one_commit(store):
    initial_commit_count = len(store.history())
    deleted_counts = purge_datasheets(store, ["a"])
    assert {name: count for name, count in deleted_counts.items() if count} == {
        "Datasheets": 1,
        LEADERS_TABLE: 3,
    }
    assert_same_rows(store.current().read(LEADERS_TABLE, *LINK_COLUMNS), [("b", "c")])
    assert not any(purge_datasheets(store, ["a"]).values())
    assert len(store.history()) == initial_commit_count + 1

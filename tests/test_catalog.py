"""Tests for catalog query parameters and for running catalog queries against a published store."""

import pytest

from musterbook.jobs import discover_jobs
from musterbook.plans.catalog import listings
from musterbook.plans.changes.versions import as_of, rule_history
from musterbook.plans.maintenance.trial import open_or_build_store
from musterbook.schema import TABLES
from musterbook.sources.landed import LandedFeed
from musterbook.statements import get_job_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.landing import Landing
from tests.together import run_cases_concurrently

CATALOG_JOBS = [
    job
    for job in discover_jobs().values()
    if ".catalog." in job.__module__ and get_job_sql(job)
]


@pytest.fixture(scope="module")
def comparisons(spark, messy):
    store = open_or_build_store(None, LandedFeed(spark, messy), TABLES)
    return run_cases_concurrently(
        lambda job: assert_matches_sql(job(spark, store.root), get_job_sql(job), messy),
        CATALOG_JOBS,
    )


def test_keyword_search_applies_include_and_exclude_lists(spark, tmp_path):
    landing = Landing()
    for datasheet_id, keywords in {
        "both": [" WINGED", "Feral"],
        "twice": ["Winged", "winged"],
        "bare": [],
    }.items():
        landing.add("Datasheets", 1, id=datasheet_id)
        for keyword in keywords:
            landing.add(
                "Datasheets_keywords", 1, datasheet_id=datasheet_id, keyword=keyword
            )
    path = landing.write(tmp_path)

    def search_ids(include, exclude):
        return {
            row.datasheet_id
            for row in listings.keyword_search(spark, path, include, exclude).collect()
        }

    assert search_ids(["winged", "feral "], []) == {"both"}
    assert search_ids(["Winged"], ["FERAL"]) == {"twice"}
    assert search_ids([], ["Feral"]) == {"twice", "bare"}


def test_null_faction_id_is_orphan_only_when_factions_table_is_empty(spark, tmp_path):
    job = discover_jobs()["orphan_faction_ids"]
    landing = Landing()
    path = (
        landing.add("Datasheets", 1, id="1")
        .add("Datasheets", 1, id="2", faction_id="")
        .write(tmp_path)
    )
    assert_same_rows(job(spark, path), [(None,), ("UN",)])
    assert_same_rows(
        job(spark, landing.add("Factions", 1, id="F").write(tmp_path)), [("UN",)]
    )


def test_rules_can_be_read_as_of_any_snapshot(spark, tmp_path):
    landing = Landing()
    for snapshot_id, cost in [(2, "1"), (3, "1"), (5, "2"), (6, "1")]:
        landing.add("Stratagems", snapshot_id, id="s", cp_cost=cost)
    history_df = rule_history(spark, landing.write(tmp_path))
    costs = [
        [row.cp_cost for row in as_of(history_df, snapshot_id).collect()]
        for snapshot_id in (1, 4, 5, 9)
    ]
    assert costs == [[], ["1"], ["2"], ["1"]]

"""Tests for large-batch query plans, exercised on small inputs by lowering `ROWS_PER_TASK`."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from musterbook.operators import partitions
from musterbook.operators.bloom import build_bloom_prefilter
from musterbook.plans.audits.losses import rejected_rows
from musterbook.plans.catalog.integrity import stored_violations
from musterbook.plans.catalog.statistics import table_row_counts
from musterbook.plans.maintenance.backup import backup_and_restore_store
from musterbook.statements import get_job_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.row_by_row import RowByRowStore, read_landed_snapshots
from tests.test_imports import build_expected_text_rows
from tests.test_plans import get_query_plan


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Force the large-batch code path and capture the query plan of every Parquet write and collect."""
    captured_plans = []
    dataframe_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_class.collect

    def recording_write(writer, *args, **kwargs):
        captured_plans.append(get_query_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def recording_collect(df):
        captured_plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 15)
    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    monkeypatch.setattr(dataframe_class, "collect", recording_collect)
    return captured_plans


def max_hash_partition_count(plans: list[str]) -> int:
    """Return the largest partition count of any hash repartition on the full key in the plans."""
    counts = re.findall(
        r"hashpartitioning\(.*key_rest.*, (\d+)\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return max(map(int, counts), default=0)


def uses_bloom_filter(plans: list[str], column: str) -> bool:
    """Return whether any plan that reads `column` applies a Bloom filter."""
    return any("bit_or(mask" in plan and f"{column}#" in plan for plan in plans)


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark):
    df = spark.range(20_000).selectExpr("id", "string(id % 7) AS kind")
    members_df = df.filter("id % 20 = 0")
    default_df = build_bloom_prefilter(members_df)(df)
    undersized_df = build_bloom_prefilter(members_df, limit=512)(df)
    assert (
        members_df.exceptAll(default_df).isEmpty()
        and members_df.exceptAll(undersized_df).isEmpty()
    )
    assert default_df.count() < 1_050 < undersized_df.count()


def test_rejected_rows_repartitions_by_key_and_bloom_filters_text_columns(
    spark, messy, plans
):
    assert_matches_sql(rejected_rows(spark, messy), get_job_sql(rejected_rows), messy)
    assert max_hash_partition_count(plans) > 8 and uses_bloom_filter(
        plans, "description"
    )


def test_stored_violations_merges_with_bounded_partition_size(spark, messy, plans):
    expected = RowByRowStore()
    for snapshot_id, snapshot in read_landed_snapshots(messy, unlogged=True).items():
        expected.apply(snapshot_id, snapshot)
    violations = [(*key, count) for key, count in expected.violations().items()]
    assert_same_rows(stored_violations(spark, messy), violations)
    assert max_hash_partition_count(plans) > 8


def test_restored_store_is_complete_when_bloom_filter_drops_superseded_parent_rows(
    spark, messy, plans
):
    assert_same_rows(
        backup_and_restore_store(spark, messy),
        build_expected_text_rows(read_landed_snapshots(messy)),
    )
    assert uses_bloom_filter(plans, "loadout")

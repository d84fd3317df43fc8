"""Test physical plan properties that matter for large or skewed data but do not show up in small-data results."""

import io
import re
from contextlib import redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrame

from musterbook.jobs import discover_jobs
from musterbook.operators.joins import skew_join
from musterbook.plans.catalog.access import open_catalog

JOBS = discover_jobs()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# These jobs broadcast only bounded data: one row per partition, one row per download, or a size-checked filter.
BOUNDED_BROADCAST_JOBS = {
    *("datasheets_by_faction", "wargear_profiles"),
    *("retired_rows", "bulk_delete_by_ids", "purge_retired_datasheets"),
    "approx_orphan_screen",
}
_stdout_lock = Lock()


def get_query_plan(df: DataFrame) -> str:
    with _stdout_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_operator_inputs(plan: str, operator_pattern: str) -> list[list[str]]:
    """Return the inputs of each plan node matching `operator_pattern`, skipping a leading Sort on each input."""
    nodes = [
        (len(line) - len(node), node)
        for line in plan.splitlines()
        if (node := line.lstrip(" :+-"))
    ]
    inputs = []
    for index, (depth, node) in enumerate(nodes):
        if re.match(operator_pattern, node):
            subtree_end = next(
                (i for i in range(index + 1, len(nodes)) if nodes[i][0] <= depth),
                len(nodes),
            )
            children = [
                child
                for child in range(index + 1, subtree_end)
                if nodes[child][0] == depth + 3
            ]
            inputs.append(
                [
                    nodes[child + nodes[child][1].startswith("Sort [")][1]
                    for child in children
                ]
            )
    return inputs


def test_skew_join_splits_hot_key_unlike_plain_join(spark, settings):
    settings(
        NO_BROADCAST_CONF
        | {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    range_df = spark.range(300_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS unit", "hash(id) AS n"
    )
    counts_df = skewed_df.groupBy("unit").count()

    def has_skew_split(joined_df: DataFrame) -> bool:
        result_df = (
            joined_df.groupBy("unit", "n").max("count").filter("`max(count)` < 0")
        )
        result_df.collect()
        return "skew=true" in get_query_plan(result_df)

    assert has_skew_split(skew_join(skewed_df, counts_df, "unit"))
    assert not has_skew_split(skewed_df.join(counts_df, "unit"))


def test_cheapest_units_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(JOBS["cheapest_units"](spark, sample)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(open_catalog(spark, sample).read("Stratagems", "id", "name"))
    assert "EqualTo(file_name,Stratagems.csv)" in plan and "description" not in plan
    (datasheet_id,) = (
        open_catalog(spark, sample)
        .read("Datasheets_stratagems", "datasheet_id")
        .first()
    )
    filtered_plan = get_query_plan(
        JOBS["stratagems_by_datasheet"](spark, sample, datasheet_id=datasheet_id)
    )
    scans = re.findall("FileScan .*raw_links.*", filtered_plan)
    assert scans and all(
        f"EqualTo(datasheet_id,{datasheet_id})" in scan for scan in scans
    )


def test_table_row_counts_uses_single_shared_plan(spark, sample, settings):
    settings(NO_BROADCAST_CONF)
    plan = get_query_plan(JOBS["table_row_counts"](spark, sample))
    assert plan.count("Exchange ") <= 12 and plan.count("FileScan ") <= 15


@pytest.mark.parametrize(
    "name", ["scan_export_fields", "read_wargear_files", "validate_export_files"]
)
def test_export_pieces_are_parsed_once_without_shuffle(spark, sample, name):
    plan = get_query_plan(JOBS[name](spark, sample))
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all(") <= 3

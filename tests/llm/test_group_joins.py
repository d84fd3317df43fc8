"""Compare salted joins with standard joins on skewed data."""

import pytest
from pyspark.sql import functions as F

from musterbook.llm import group_joins, sizing
from musterbook.llm.group_joins import join_texts, salted_join
from musterbook.storage.scratch import materialize
from tests.compare import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_skewed_key_without_aqe(
    spark, settings, monkeypatch, how
):
    monkeypatch.setattr(group_joins, "SLICE_ROWS", 50)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id div 6, 7)) AS key", "id"
    )
    groups_df = materialize(
        skewed_df.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter("key % 10 <> 3"),
        "groups",
    )
    joined_df = salted_join(skewed_df, groups_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(groups_df, "key", how))
    partition_counts = (
        joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1_800
    assert salted_join(skewed_df, groups_df.limit(0), ["key"], "id", how).count() == (
        9_000 if how == "left" else 0
    )


def test_join_texts_distributes_skewed_doc_id_across_partitions(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(group_joins, "TEXT_SLICE_ROWS", 50)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", -1)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 7)) AS doc_id", "id AS cell"
    )
    texts_df = spark.range(8_000).selectExpr(
        "IF(id = 2, 1, id) AS doc_id", "string(id) AS text"
    )
    joined_df = join_texts(skewed_df, texts_df, "cell")
    assert_same_rows(joined_df, texts_df.join(skewed_df, "doc_id"))
    partition_counts = (
        joined_df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1_800

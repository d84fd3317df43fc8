import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterbook.operators.bloom import BROADCAST_LIMIT_BYTES, filter_definitely_absent
from musterbook.operators.graph import find_component_roots, shortest_paths
from musterbook.operators.joins import fan_out_join, skew_join
from musterbook.operators.merge import deduplicate_keep_last, replace_groups, upsert
from musterbook.operators.naive_bayes import predict_labels
from musterbook.operators.ranking import add_row_numbers
from musterbook.operators.regression import fit_least_squares
from tests.compare import assert_same_rows


def test_deduplicate_keeps_entire_last_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, 9, "x"), ("a", 2, 1, None), ("b", 1, 1, "y")],
        ["id", "day", "at", "text"],
    )
    assert_same_rows(
        deduplicate_keep_last(df, ["id"], ["day", "at"]),
        [("a", 2, 1, None), ("b", 1, 1, "y")],
    )


def test_upsert_updates_and_inserts_without_deleting(spark):
    target_df = spark.createDataFrame(
        [("1", "x", 1), ("2", "y", 1)], "id string, text string, since int"
    )
    batch_df = spark.createDataFrame(
        [("2", None, 5, 1), ("3", "w", 5, 2), (None, "z", 5, 3)],
        "id string, text string, since int, at int",
    )
    result_df = upsert(target_df, batch_df, ["id"], ["at"], lowest=["since"]).select(
        "id", "text", "since"
    )
    assert_same_rows(result_df, [("1", "x", 1), ("2", None, 1), ("3", "w", 5)])


def test_upsert_preserves_omitted_columns(spark):
    target_df = spark.createDataFrame(
        [("1", "old", "old")], "id string, a string, b string"
    )
    batch_df = spark.createDataFrame(
        [("1", None, None, 1, ["b"]), ("2", "new", None, 2, ["b"])],
        "id string, a string, b string, at int, unsent array<string>",
    )
    assert_same_rows(
        upsert(target_df, batch_df, ["id"], ["at"]).drop("at"),
        [("1", None, "old"), ("2", "new", None)],
    )


def test_replace_groups_deletes_groups_without_replacement_rows(spark):
    target_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 1), ("c", 1)], ["unit", "line"]
    )
    group_keys_df = spark.createDataFrame([("a",), ("b",)], ["unit"])
    replacement_df = spark.createDataFrame([("a", 7)], ["unit", "line"])
    assert_same_rows(
        replace_groups(target_df, group_keys_df, replacement_df), [("a", 7), ("c", 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("A", 3), ("a ", 4), ("", 5), (None, 6)], ["id", "n"]
    )
    right_df = spark.createDataFrame(
        [("a", "x"), ("", "y"), (None, "z")], ["id", "text"]
    )
    assert_same_rows(
        skew_join(left_df, right_df, "id", how), left_df.join(right_df, "id", how)
    )


def test_fan_out_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 'hub', string(id)) AS key", "id AS a"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = fan_out_join(
        left_df, right_df, "key", pairs=90_600, pairs_per_task=5_000
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 90_600 / 4
    )


def test_row_numbers_continue_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS unit",
        "nullif(string(hash(id) % 9), '0') AS name",
        "id",
    )
    order_by = [F.asc_nulls_last("name"), "id"]
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.partitionBy("unit").orderBy(*order_by))
    )
    assert_same_rows(add_row_numbers(df, "unit", order_by, "number"), expected_df)


@pytest.fixture
def edges() -> list[tuple[str, str]]:
    """Return a long shuffled path, a cycle, a bidirectional star, a self-loop, a duplicate edge and a random graph."""
    rng = random.Random(3)
    path_nodes = rng.sample([f"chain{n}" for n in range(40)], 40)
    return [
        *zip(path_nodes, path_nodes[1:]),
        *[(f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)],
        *[edge for n in range(25) for edge in [("hub", f"{n}"), (f"{n}", "hub")]],
        *[("loop", "loop"), ("", "é"), ("", "é")],
        *[(f"t{rng.randrange(30)}", f"t{rng.randrange(30)}") for _ in range(35)],
    ]


def compute_shortest_hops(edges) -> dict[tuple[str, str], int]:
    adjacency, distances = defaultdict(set), {}
    for source, target in edges:
        adjacency[source].add(target)
    for start in list(adjacency):
        frontier, hops = {start}, 0
        while frontier := {
            neighbor
            for current in frontier
            for neighbor in adjacency[current]
            if (start, neighbor) not in distances
        }:
            hops += 1
            distances |= {(start, node): hops for node in frontier}
    return distances


def test_shortest_paths_match_breadth_first_search(spark, edges):
    expected = [(*pair, hops) for pair, hops in compute_shortest_hops(edges).items()]
    assert_same_rows(
        shortest_paths(spark.createDataFrame(edges, ["source", "target"])), expected
    )


def test_component_root_is_smallest_node_in_connected_component(spark, edges):
    roots = {}
    for node, reachable_node in compute_shortest_hops(
        [*edges, *[edge[::-1] for edge in edges]]
    ):
        roots[node] = min(roots.get(node, node), reachable_node)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        find_component_roots(spark.createDataFrame(edges, ["source", "target"])),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [BROADCAST_LIMIT_BYTES, 0])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_limit
):
    members_df = spark.range(20_000).selectExpr("nullif(string(id), '5') AS id")
    probes_df = spark.range(6, 70_000).selectExpr("nullif(string(id), '7') AS id")
    absent_stats = (
        filter_definitely_absent(probes_df, members_df, "id", broadcast_limit)
        .selectExpr("min(int(id))", "count(*)")
        .first()
    )
    assert absent_stats[0] >= 20_000 and absent_stats[1] > 50_000 * 0.999


@pytest.mark.parametrize(
    "rows",
    [
        [
            (1, 2, 3, 10),
            (2, 1, 0, 25),
            (5, 5, 1, 7),
            (3, 9, 2, 40),
            (7, 1, 1, 3),
            (0, 0, 4, 11),
        ],
        [(1, 2, 5, 10), (2, 4, 5, 25), (3, 6, 5, 20)],
        [(4, 4, 4, 9)],
        [
            (2**31 - 1, 1, 0, 5),
            (-(2**31), 2, 1, 8),
            (1, 3, 7, 2**31 - 1),
            (2, 5, 1, 3),
            (3, 1, 1, 4),
        ],
    ],
    ids=["regular", "collinear", "one row", "extremes"],
)
def test_least_squares_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int, c int, y int")
    design_matrix = np.array([(1, *row[:3]) for row in rows], float)
    design_matrix /= np.abs(design_matrix).max(axis=0)
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, [row[3] for row in rows])[0]
    )
    fitted = [
        value
        for (value,) in df.select(fit_least_squares(df, ["a", "b", "c"], "y")).collect()
    ]
    assert fitted == pytest.approx(expected)


def test_naive_bayes_predicts_from_features_and_falls_back_to_majority_class(spark):
    labels = {"1": "foot", "2": "foot", "3": "air", "4": None, "5": None, "6": None}
    features = [
        ("1", "boots"),
        ("2", "boots"),
        ("3", "wings"),
        ("4", "wings"),
        ("4", "new"),
        ("5", "new"),
    ]
    predictions_df = predict_labels(
        spark.createDataFrame(list(labels.items()), ["id", "label"]),
        spark.createDataFrame(features, ["id", "feature"]),
    )
    assert dict(predictions_df.drop("label").collect()) == labels | {
        "4": "air",
        "5": "foot",
        "6": "foot",
    }

"""Connected components and shortest paths over an edge table with `source` and `target` columns.

Each iteration is materialized to the shared scratch folder. This truncates the lineage, so plans stay small
and losing an executor reruns one iteration's tasks instead of the whole computation.
"""

from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import fan_out_join, skew_join
from musterbook.storage.scratch import materialize, new_scratch_path, temporary_folder

# Maximum number of candidate paths per known path that a multi-hop stride may generate.
_CANDIDATES_PER_KNOWN_PATH = 4


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its connected component: the smallest node, ignoring edge direction.

    Root nodes have no row of their own. Uses the alternating algorithm from Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): edges are repeatedly rewired to smaller neighbours until every
    component is a star. The edge count never grows, and a chain of n nodes takes about log n iterations.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS root"
    )
    current_edges = oriented_edges.filter("node <> root").distinct()
    with ExitStack() as cleanup_stack:
        while True:
            # Delete the previous iteration's folder as soon as the current iteration has been written.
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(
                    temporary_folder(edges.sparkSession)
                )
                current_edges = materialize(current_edges, "stars", f"{folder}/stars")
            if _is_star_forest(current_edges):
                return materialize(current_edges, "roots")
            current_edges = _small_star(_large_star(current_edges))


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = skew_join(edges, _find_min_neighbours(edges, "root"), "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and rewire its other smaller neighbours to that minimum."""
    joined_df = skew_join(edges, _find_min_neighbours(edges, "node"), "node")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node pointing to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `source` to each reachable `target`, with no depth limit.

    A node reaches itself only through a cycle. Runs a breadth-first search from all nodes at once. Once all
    paths up to `depth` are known, the longest ones are extended by known paths of up to `stride` hops, which
    resolves every pair up to `depth + stride`. On long chains, the depth therefore doubles each iteration.
    """
    spark = edges.sparkSession
    new_paths = edges.select("source", "target").distinct().withColumn("hops", F.lit(1))
    folder, depth = new_scratch_path(spark, "paths"), 1

    def append_to_table(table: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        appended_df = materialize(df, table, f"{folder}/{table}/up_to_{depth}")
        return appended_df, spark.read.schema(df.schema).parquet(
            f"{folder}/{table}", recursiveFileLookup=True
        )

    while True:
        latest_paths, all_paths = append_to_table("paths", new_paths)
        _, outgoing_counts = append_to_table(
            "counts",
            latest_paths.groupBy("source", "hops")
            .count()
            .toDF("via", "hops", "leaving"),
        )
        frontier = latest_paths.filter(F.col("hops") == depth).selectExpr(
            "source", "target AS via"
        )
        outgoing_paths = all_paths.withColumnRenamed("source", "via")
        stride, n_candidates = _choose_stride(frontier, outgoing_counts)
        if not n_candidates:
            return all_paths
        new_paths = (
            fan_out_join(
                frontier,
                outgoing_paths.filter(F.col("hops") <= stride),
                "via",
                n_candidates,
            )
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(all_paths, ["source", "target"], "anti")
        )
        depth += stride


def _choose_stride(frontier: DataFrame, outgoing_counts: DataFrame) -> tuple[int, int]:
    """Return the longest stride whose join fits the candidate budget, and the row count of that join.

    Around high-degree nodes, a long stride would generate many duplicate pairs. The join size is computed from
    each node's outgoing path counts. If it is too large, the search falls back to single hops.
    """
    incoming_counts = frontier.groupBy("via").agg(F.count("*").alias("arriving"))
    hop_stats = sorted(
        outgoing_counts.join(incoming_counts, "via", "left")
        .groupBy("hops")
        .agg(
            F.expr("sum(leaving) AS known"),
            F.expr("sum(leaving * zeroifnull(arriving)) AS candidates"),
        )
        .collect()
    )
    if not hop_stats or not hop_stats[0].candidates:
        return 1, 0
    budget = _CANDIDATES_PER_KNOWN_PATH * sum(row.known for row in hop_stats)
    join_sizes = list(accumulate(row.candidates for row in hop_stats))
    stride = max(1, sum(size <= budget for size in join_sizes))
    return stride, join_sizes[stride - 1]

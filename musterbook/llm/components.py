"""Connected components of a graph given as an edge list of integer ids."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.graph import find_component_roots
from musterbook.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each `doc_id` in the edges (`source`, `target`) to `root`, the lowest id in its component, omitting roots.

    Edges are hash-partitioned evenly across tasks, and each task contracts its partition into star graphs. With
    more than one partition, the library's iterative algorithm then merges those stars.
    """
    links = materialize(
        links.select("source", "target").filter("source <> target").distinct(), "links"
    )
    n_tasks = max(ceil(links.count() / LINKS_PER_TASK), 1)
    edges_df = links.withColumn(
        "task", F.pmod(F.hash("source", "target"), F.lit(n_tasks))
    ).repartitionById(n_tasks, "task")
    stars_df = edges_df.groupBy("task").applyInArrow(
        _contract_edges, "source long, target long"
    )
    roots_df = (
        materialize(stars_df, "stars")
        if n_tasks == 1
        else find_component_roots(stars_df)
    )
    return roots_df.toDF("doc_id", "root")


def _contract_edges(links: pa.Table) -> pa.Table:
    ids, edges = np.unique(
        [links["source"].to_numpy(), links["target"].to_numpy()], return_inverse=True
    )
    parents = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    is_non_root = ids != ids[parents]
    return pa.table({"source": ids[is_non_root], "target": ids[parents][is_non_root]})

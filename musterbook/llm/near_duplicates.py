"""Near-duplicate detection using min-max hashing, with every match verified against the full shingle sets.

1. A single pass computes each document's shingle set fingerprint and LSH buckets. Documents with identical sets
   are linked immediately, and only the one with the lowest id moves on to the next step.
2. Documents connected through shared buckets form a *neighbourhood*. Only these candidates' texts are read again.
3. Texts are compared in *cells* of bounded size, each of which returns a spanning forest rather than all pairs.
   A small neighbourhood fits in one cell. A large one is hash-partitioned across many, with its most central
   document (the *anchor*) replicated to each, which resolves a group of close copies of any size in linear time.
4. If a large neighbourhood is still disconnected, documents outside its main component are compared with all
   others in *tiles* (pairs of blocks). No candidate is dropped, so the cost is the product of the two document
   counts, spread evenly over tasks. When that cost is high, a shingle overlap prefilter first removes texts that
   only share a template.

Texts with no words (including null) and rows with a null id never match. Rows that share an id are treated as one
document, which can match through any of its texts. Empty input produces empty output.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.components import find_connected_components
from musterbook.llm.group_joins import join_groups, join_texts
from musterbook.llm.minhash import (
    compute_lsh_buckets,
    required_band_count,
    compute_shingle_sets,
    find_spanning_edges,
)
from musterbook.llm.sizing import broadcast_if_small, materialize_lookup_table
from musterbook.llm.texts import slices, apply_text_kernel, sanitized_text
from musterbook.operators.frames import union_all
from musterbook.storage.scratch import materialize

# A document's weight is its shingle count plus this overhead, which bounds both text size and documents per cell.
_DOCUMENT_WEIGHT = 1000
CELL_WEIGHT = 64_000
# Target weight of each of the two blocks compared in a tile.
BLOCK_WEIGHT = 600_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine whether two documents are near duplicates.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
        threshold: Minimum Jaccard similarity between the two shingle sets. The comparison is exact.
        miss_probability: Maximum probability that two sets exactly at the threshold share no LSH bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word, the threshold must be in (0, 1] and the probability in (0, 1)"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of small integers."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each document is assigned one bucket per band."""
        return required_band_count(self.threshold, self.miss_probability)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the group) and `kept` for every row."""
    sketches = _compute_sketches(docs, similarity)
    with_roots = sketches.join(
        broadcast_if_small(_find_component_roots(docs, sketches, similarity)),
        "doc_id",
        "left",
    )
    return with_roots.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the unmodified rows with the lowest id in each group, deduplicated on `doc_id` and `text`."""
    sketches = _compute_sketches(docs, similarity)
    ids_to_drop = broadcast_if_small(
        _find_component_roots(docs, sketches, similarity).select("doc_id")
    )
    retained = docs.join(ids_to_drop, "doc_id", "anti")
    repeated_ids = materialize_lookup_table(
        sketches.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if not repeated_ids.isEmpty():
        deduplicated = retained.join(repeated_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id", "text"]
        )
        retained = retained.join(repeated_ids, "doc_id", "anti").unionByName(
            deduplicated
        )
    return retained.to(docs.schema)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_words = similarity.shingle_words
    bands = similarity.bands

    def kernel(texts: pa.Array) -> pa.Array:
        shingles, shingle_offsets = compute_shingle_sets(texts, shingle_words)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(shingle_offsets.tolist())
        ]
        bucket_offsets = np.arange(len(shingle_offsets), dtype=np.int32) * bands
        buckets = pa.ListArray.from_arrays(
            bucket_offsets,
            compute_lsh_buckets(shingles, shingle_offsets, bands).ravel(),
        )
        columns = [pa.array(np.diff(shingle_offsets)), pa.array(fingerprints), buckets]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    sketch = apply_text_kernel(
        lambda: kernel,
        "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>",
    )
    sketches = docs.select(F.col("doc_id").cast("long"), sketch.alias("sketch")).select(
        "doc_id", "sketch.*"
    )
    return materialize(sketches, "sketches")


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each `doc_id` to the lowest id in its group (`root`), omitting the roots themselves."""
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    with_leaders = join_groups(
        linkable, _find_shared_keys(linkable, "fingerprint"), "fingerprint", "left"
    )
    exact_match_edges = with_leaders.selectExpr("doc_id AS source", "leader AS target")
    bucket_entries = with_leaders.filter(
        "leader IS NULL OR leader = doc_id"
    ).selectExpr(
        "doc_id",
        f"n_shingles + {_DOCUMENT_WEIGHT} AS weight",
        "explode(buckets) AS bucket",
    )
    bucket_entries = materialize(
        join_groups(
            bucket_entries, _find_shared_keys(bucket_entries, "bucket"), "bucket"
        ),
        "entries",
    )
    members = _build_neighbourhoods(bucket_entries)
    candidate_ids = broadcast_if_small(members.select("doc_id"))
    texts = materialize(
        docs.select("doc_id", sanitized_text().alias("text")).join(
            candidate_ids, "doc_id", "semi"
        ),
        "texts",
    )

    edges = _confirmed_links(_assign_anchored_cells(members), texts, similarity)
    multi_cell_members = members.filter("cells > 1")
    if not multi_cell_members.isEmpty():
        with_components = multi_cell_members.join(
            broadcast_if_small(find_connected_components(edges)), "doc_id", "left"
        )
        with_components = with_components.selectExpr(
            "scope", "doc_id", "weight", "coalesce(root, doc_id) AS component"
        )
        edges = edges.union(
            _confirmed_links(
                _assign_tiled_cells(with_components, bucket_entries, texts, similarity),
                texts,
                similarity,
            )
        )
    return find_connected_components(edges.union(exact_match_edges))


def _find_shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the `key` values shared by multiple documents, with their lowest id (`leader`) and row count (`size`)."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("size"),
    )
    return groups.filter("leader < last").drop("last")


def _build_neighbourhoods(bucket_entries: DataFrame) -> DataFrame:
    """Return each candidate's `weight` and its neighbourhood's id (`scope`), number of `cells` and `anchor`."""
    roots = find_connected_components(
        bucket_entries.selectExpr("doc_id AS source", "leader AS target")
    )
    members = materialize(
        bucket_entries.groupBy("doc_id")
        .agg(F.max("weight").alias("weight"), F.sum("size").alias("company"))
        .join(broadcast_if_small(roots), "doc_id", "left")
        .selectExpr("coalesce(root, doc_id) AS scope", "doc_id", "weight", "company"),
        "members",
    )
    scope_stats = members.groupBy("scope").agg(
        F.expr(f"least(ceil(sum(weight) / {CELL_WEIGHT}), count(*) - 1) AS cells"),
        F.expr("min_by(doc_id, (-company, doc_id)) AS anchor"),
        F.count("*").alias("size"),
    )
    return materialize(
        join_groups(members, scope_stats, "scope").drop("size"), "neighbourhoods"
    )


def _assign_anchored_cells(members: DataFrame) -> DataFrame:
    """Assign each member to one cell of its neighbourhood and replicate the anchor to all of those cells."""
    non_anchors = members.filter("doc_id <> anchor").withColumn(
        "cell", F.expr("pmod(xxhash64(doc_id), cells)")
    )
    anchors = non_anchors.selectExpr("anchor AS doc_id", "scope", "cell").distinct()
    return (
        non_anchors.select(anchors.columns)
        .union(anchors)
        .selectExpr("*", "doc_id AS component", "true AS probes")
    )


def _assign_tiled_cells(
    members: DataFrame,
    bucket_entries: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Assign cells so that any two members of different components are compared if they share a bucket.

    Tiling a neighbourhood replicates its texts once per block outside the main component. If there are more such
    blocks than bands, as in a long chain of loosely related texts, the neighbourhood is prefiltered and each of its
    buckets is tiled instead.
    """
    with_blocks = _with_block_counts(members)
    has_too_many_blocks = F.col("outer_blocks") > similarity.bands
    by_bucket = None
    if not with_blocks.filter(has_too_many_blocks).isEmpty():
        linkable = _filter_linkable_members(
            with_blocks.filter(has_too_many_blocks), texts, similarity
        )
        bucket_members = bucket_entries.join(linkable, "doc_id").selectExpr(
            "bucket AS scope", "doc_id", "weight", "component"
        )
        by_bucket = _with_block_counts(materialize(bucket_members, "bucket-members"))
    block_expr = "IF(probes, pmod(xxhash64(doc_id), outer_blocks), outer_blocks + pmod(xxhash64(doc_id), main_blocks))"
    partners_expr = "array_remove(sequence(0L, outer_blocks + IF(probes, main_blocks, 0) - 1), block)"
    return (
        union_all([with_blocks.filter(~has_too_many_blocks), by_bucket])
        .withColumn("probes", F.expr("component <> main"))
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(partners_expr)))
        .withColumn(
            "cell",
            F.expr("greatest(block, partner) * outer_blocks + least(block, partner)"),
        )
        .select("doc_id", "scope", "cell", "component", "probes")
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `doc_id` and `component` of members that could match a document in another component.

    A member can only match if the fraction of its shingles found in other components reaches the threshold.
    This check runs in linear time.
    """

    def kernel(text_batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(text_batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), shingles.view(np.int64)
        )

    shingles = apply_text_kernel(lambda: kernel, "array<long>").alias("shingles")
    shingle_sets = materialize(
        texts.join(members, "doc_id").select("doc_id", "component", shingles), "sets"
    )
    exploded = shingle_sets.selectExpr(
        "doc_id",
        "component",
        "bigint(size(shingles)) AS total",
        "explode(shingles) AS shingle",
    )
    is_shared = F.expr("min(component) < max(component) AS shared")
    shingle_stats = exploded.groupBy("shingle").agg(
        is_shared, F.count("*").alias("size")
    )
    return (
        join_groups(exploded, shingle_stats.filter("shared").drop("shared"), "shingle")
        .groupBy("doc_id", "component", "total")
        .count()
        .filter(
            f"count * {similarity.fraction.denominator} >= total * {similarity.fraction.numerator}"
        )
        .select("doc_id", "component")
    )


def _with_block_counts(members: DataFrame) -> DataFrame:
    """Keep members of multi-component scopes, adding the `main` component and block counts inside and outside it."""
    scope_stats = (
        members.groupBy("scope", "component")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("size"))
        .groupBy("scope")
        .agg(
            F.expr("max_by(component, (weight, component)) AS main"),
            F.expr(f"ceil(max(weight) / {BLOCK_WEIGHT}) AS main_blocks"),
            F.expr(
                f"ceil((sum(weight) - max(weight)) / {BLOCK_WEIGHT}) AS outer_blocks"
            ),
            F.sum("size").alias("size"),
        )
    )
    return join_groups(members, scope_stats.filter("outer_blocks > 0"), "scope").drop(
        "size"
    )


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    shingle_words = similarity.shingle_words
    threshold = similarity.fraction

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell_texts = cell["text"].combine_chunks()
        shingles, offsets = zip(
            *(
                compute_shingle_sets(cell_texts[rows], shingle_words)
                for rows in slices(cell_texts)
            ),
            strict=True,
        )
        set_sizes = np.concatenate(list(map(np.diff, offsets)))
        probe_indices = np.flatnonzero(cell["probes"].to_numpy())
        edges = find_spanning_edges(
            np.concatenate(shingles),
            set_sizes,
            cell["component"].to_numpy(),
            probe_indices,
            threshold,
        )
        return pa.table({"source": edges[:, 0], "target": edges[:, 1]})

    with_texts = join_texts(seats, texts, spread_by="cell").drop("doc_id")
    return materialize(
        with_texts.groupBy("scope", "cell").applyInArrow(
            find_cell_edges, "source long, target long"
        ),
        "confirmed",
    )

"""Exact nearest-neighbour search over binary codes using multi-index hashing.

This follows Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
A code is split into m segments of 16 bits, each with its own hash table. Step t of a search probes table
`t % m` for all values that differ from the query's segment in `t // m` bits. A code not found in steps 0 to t
differs from the query in more than t bits, so the search stops once its k-th distance is at most t.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from musterbook.llm.arrays import sizes_to_offsets, concat_ranges
from musterbook.llm.texts import utf8_bytes
from musterbook.operators.ranking import top_n_per_group
from musterbook.storage.scratch import materialize

_SEGMENT_BITS = 16
# Shard across all cores only if each gets this many codes, since smaller shards need a larger search radius.
_MIN_CODES_PER_SHARD = 4096


def binarize_vector(vector_col: str) -> Column:
    """Encode an array column as one bit per element, set if it is positive. Null and NaN elements give 0.

    A null or empty vector gives a null code.
    """
    bits = f"array_join(transform(`{vector_col}`, x -> IF(x > 0 AND NOT isnan(x), '1', '0')), '')"
    as_hex = "lpad(conv(rpad(byte, 8, '0'), 2, 16), 2, '0')"
    code = f"unhex(array_join(transform(regexp_extract_all({bits}, '.{{1,8}}', 0), byte -> {as_hex}), ''))"
    return F.expr(f"IF(size(`{vector_col}`) > 0, {code}, NULL)")


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    codes_per_shard: int = 1 << 20,
    queries_per_block: int = 1 << 16,
) -> DataFrame:
    """Find the exact `k` nearest codes to each query by Hamming distance, breaking ties by lower id.

    Codes are partitioned into shards and queries into blocks. Each task indexes one shard and searches it for one
    block, and the results are merged into a global top `k`. Nothing is broadcast or collected.

    A query that is also in `codes` matches itself. Rows with a null id, or a null or empty code, are ignored.
    Shorter codes are padded with zero bits. An id with several codes counts once, at its smallest distance.
    If there are fewer than `k` ids, all are returned. If either input is empty, so is the result.

    Args:
        codes: Rows with an integer `id` and a binary `code`.
        queries: Rows with the same schema as `codes`.

    Returns:
        `query_id`, 1-based `rank`, `neighbor_id` and `distance`.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Only the k lowest ids that share a code can appear in a result, so each task emits at most k per code.
    codes = materialize(
        top_n_per_group(
            _filter_valid_codes(codes).distinct(), ["code"], ["id"], k, "rank"
        ).drop("rank"),
        "codes",
    )
    queries = materialize(_filter_valid_codes(queries).distinct(), "queries")
    (n_codes, code_bytes), (n_queries, query_bytes) = _get_count_and_max_length(
        codes
    ), _get_count_and_max_length(queries)
    n_segments = ceil(max(code_bytes, query_bytes) * 8 / _SEGMENT_BITS)
    n_cores = codes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        ceil(n_codes / codes_per_shard),
        min(n_cores, ceil(n_codes / _MIN_CODES_PER_SHARD)),
        1,
    )
    n_blocks = max(ceil(n_queries / queries_per_block), 1)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        index = MultiIndex(
            shard["id"].to_numpy(), _split_into_segments(shard["code"], n_segments)
        )
        results = [
            index.nearest(query, k)
            for query in _split_into_segments(block["code"], n_segments)
        ]
        neighbor_ids, distances = np.concatenate(
            [np.empty((2, 0), np.int64), *results], axis=1
        )
        query_ids = np.repeat(
            block["id"].to_numpy(),
            np.array([result.shape[1] for result in results], np.int64),
        )
        return pa.table(
            {
                "query_id": query_ids,
                "neighbor_id": neighbor_ids,
                "distance": distances.astype(np.int32),
            }
        )

    def group_by_cell(df: DataFrame, n_partitions: int, cells_expr: str) -> GroupedData:
        with_partition = df.withColumn(
            "part", F.pmod(F.hash("id", "code"), F.lit(n_partitions))
        )
        replicated = with_partition.selectExpr(
            "id", "code", f"explode({cells_expr}) AS cell"
        )
        return replicated.repartitionById(n_shards * n_blocks, "cell").groupBy("cell")

    candidates = (
        group_by_cell(
            codes, n_shards, f"sequence(part * {n_blocks}, (part + 1) * {n_blocks} - 1)"
        )
        .cogroup(
            group_by_cell(
                queries,
                n_blocks,
                f"sequence(part, {n_shards * n_blocks - 1}, {n_blocks})",
            )
        )
        .applyInArrow(search_shard, "query_id long, neighbor_id long, distance int")
        .groupBy("query_id", "neighbor_id")
        .agg(F.min("distance").alias("distance"))
    )
    ranked = top_n_per_group(
        candidates, ["query_id"], ["distance", "neighbor_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "neighbor_id", "distance")


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(id) AS id", "code").filter(
        "id IS NOT NULL AND length(code) > 0"
    )


def _get_count_and_max_length(df: DataFrame) -> tuple[int, int]:
    return df.selectExpr("count(*)", "coalesce(max(length(code)), 1)").first()


def _split_into_segments(codes: pa.ChunkedArray, n_segments: int) -> np.ndarray:
    data, offsets = utf8_bytes(codes.combine_chunks())
    padded = np.zeros(len(codes) * 2 * n_segments, np.uint8)
    padded[concat_ranges(np.arange(len(codes)) * 2 * n_segments, np.diff(offsets))] = (
        data
    )
    return padded.view(np.uint16).reshape(len(codes), n_segments)


class MultiIndex:
    """The hash tables of one shard. Each segment has the row indices sorted by its value, and each value's offset."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self._ids, self._id_number = np.unique(ids, return_inverse=True)
        self._codes = codes
        values = np.arange(1 << _SEGMENT_BITS)
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._bounds = [
            sizes_to_offsets(np.bincount(segment, minlength=len(values)))
            for segment in codes.T
        ]
        self._flips = [
            values[np.bitwise_count(values) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]

    def nearest(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return a two-row array of the `k` nearest ids and their distances."""
        # Pack each hit's distance into the high 32 bits and its id index into the low 32, so hits sort by rank.
        top_k = np.empty(0, np.int64)
        limit = min(k, len(self._ids))
        step = 0
        while len(top_k) < limit or (limit and top_k[-1] >> 32 >= step):
            radius, segment = divmod(step, len(query))
            rows = self._look_up(segment, self._flips[radius] ^ query[segment])
            distances = np.bitwise_count(self._codes[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            hits = distances << 32 | self._id_number[rows]
            if len(hits := hits[hits < top_k[-1]] if len(top_k) == limit else hits):
                hits = np.sort(np.concatenate([top_k, hits]))
                top_k = hits[
                    np.sort(np.unique(hits & 0xFFFFFFFF, return_index=True)[1])[:limit]
                ]
            step += 1
        return np.stack([self._ids[top_k & 0xFFFFFFFF], top_k >> 32])

    def _look_up(self, segment: int, values: np.ndarray) -> np.ndarray:
        starts = self._bounds[segment][values]
        sizes = self._bounds[segment][values + 1] - starts
        non_empty = np.flatnonzero(sizes)
        return self._rows[segment][concat_ranges(starts[non_empty], sizes[non_empty])]

"""Compare multi-index Hamming search with a brute-force linear scan."""

import random

import pytest

from musterbook.llm.hamming_search import find_nearest_codes, binarize_vector
from tests.compare import assert_same_rows

CODES_SCHEMA = "id long, code binary"


def brute_force_top_k(codes: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def parse_valid_codes(rows):
        return [
            (id_, int.from_bytes(code, "little"))
            for id_, code in rows
            if id_ is not None and code
        ]

    distances_by_query = {}
    for query_id, query in parse_valid_codes(queries):
        distances = distances_by_query.setdefault(query_id, {})
        for id_, code in parse_valid_codes(codes):
            distances[id_] = min(distances.get(id_, 999), (query ^ code).bit_count())
    return [
        (query_id, rank, id_, distance)
        for query_id, distances in distances_by_query.items()
        for rank, (distance, id_) in enumerate(
            sorted((d, i) for i, d in distances.items())[:k], start=1
        )
    ]


@pytest.mark.parametrize("code_bytes", [1, 8, 13])
def test_nearest_neighbors_match_brute_force(spark, code_bytes):
    rng = random.Random(code_bytes)
    hot_code = rng.randbytes(code_bytes)
    codes = [
        (id_ - 5, hot_code if id_ % 3 == 0 else rng.randbytes(code_bytes))
        for id_ in range(900)
    ]
    codes = [
        (None, hot_code),
        (1_000, None),
        (1_001, b""),
        (1_002, b"\x01"),
        (2, hot_code),
        codes[0],
        *codes,
    ]
    codes_df = spark.createDataFrame(codes, CODES_SCHEMA).selectExpr(
        "*", "'extra' AS shard", "'extra' AS rank"
    )
    queries_df = spark.createDataFrame(codes[:30], CODES_SCHEMA)
    neighbors_df = find_nearest_codes(
        codes_df, queries_df, k=5, codes_per_shard=200, queries_per_block=16
    )
    assert_same_rows(neighbors_df, brute_force_top_k(codes, codes[:30], 5))


def test_handles_fewer_than_k_codes_and_empty_input(spark):
    rows = [(1, b"\x00\x00"), (2, b"\xff\xff")]
    df = spark.createDataFrame(rows, CODES_SCHEMA)
    assert_same_rows(find_nearest_codes(df, df), brute_force_top_k(rows, rows, 10))
    assert (
        find_nearest_codes(df.limit(0), df).collect()
        == find_nearest_codes(df, df.limit(0)).collect()
        == []
    )


def test_binarize_vector_sets_one_bit_per_positive_element(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0],),
        ([],),
        (None,),
    ]
    codes = (
        spark.createDataFrame(vectors, "vector array<float>")
        .select(binarize_vector("vector"))
        .collect()
    )
    assert [row[0] for row in codes] == [b"\x84\x80", None, None]

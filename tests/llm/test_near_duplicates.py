"""Compare near-duplicate groups with a brute-force all-pairs reference implementation."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from musterbook.llm import components, group_joins, near_duplicates, sizing
from musterbook.llm.minhash import (
    ROWS_PER_BAND,
    required_band_count,
    compute_min_max_signatures,
    find_spanning_edges,
)
from musterbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_words, with_edge_case_rows, split_words


def brute_force_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    component_ids = {id_: id_ for id_, _ in rows}
    candidates = [
        (id_, shingles)
        for (id_, _), shingles in zip(rows, shingle_sets)
        if shingles and id_ is not None
    ]
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        candidates, 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        if intersection_size >= threshold * (
            len(left_shingles) + len(right_shingles) - intersection_size
        ):
            min_root, max_root = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                id_: min_root if root == max_root else root
                for id_, root in component_ids.items()
            }
    return [
        (id_, len(shingles), component_ids[id_], component_ids[id_] == id_)
        for (id_, _), shingles in zip(rows, shingle_sets)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["a b", "A\tB", "b a", "a b a b a b a b", "a b a b a b"]
    for cluster_size in (120, 12, 3, 2):
        base_words = generate_words(rng, 100)
        for _ in range(cluster_size):
            mutated_indices = set(rng.sample(range(100), rng.randrange(5)))
            texts.append(
                " ".join(
                    generate_words(rng, 1)[0] if i in mutated_indices else word
                    for i, word in enumerate(base_words)
                )
            )
    # Add a transitive chain whose endpoints share no shingles, and pairs at and just below the 17/20 Jaccard threshold.
    numbers = list(map(str, range(400)))
    texts += [" ".join(numbers[start : start + 100]) for start in range(0, 150, 5)]
    texts += [
        " ".join(numbers[start:end])
        for start, end in [(300, 322), (300, 319), (350, 371), (350, 368)]
    ]
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize("block_weight", [20_000, 1_500])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, rows, monkeypatch, block_weight
):
    monkeypatch.setattr(near_duplicates, "CELL_WEIGHT", 5_000)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block_weight)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert_same_rows(
        groups_df, brute_force_duplicate_groups(rows, 3, Fraction(85, 100))
    )


def test_keeps_one_row_per_group_with_broadcast_disabled(spark, rows, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(group_joins, "SLICE_ROWS", 2)
    monkeypatch.setattr(group_joins, "TEXT_SLICE_ROWS", 2)
    docs_df = documents(spark, rows)
    expected_ids = {
        id_
        for id_, _, _, is_kept in brute_force_duplicate_groups(rows, 5, Fraction(4, 5))
        if is_kept
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] in expected_ids},
    )


def test_texts_sharing_only_a_template_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "CELL_WEIGHT", 5_000)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 1_500)
    template = " ".join(map(str, range(80)))
    rows = [
        (id_, " ".join([template, *(f"{id_}-{n}" for n in range(20))]))
        for id_ in range(200)
    ]
    rows += [(200 + id_, f"{text} more") for id_, text in rows[:5]]
    doc_ids_per_call = []
    original_confirmed_links = near_duplicates._confirmed_links

    def spy_confirmed_links(candidates_df, *args):
        doc_ids_per_call.append({row.doc_id for row in candidates_df.collect()})
        return original_confirmed_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(3, 0.85)
    )
    assert_same_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id"),
        [(200 + n, n) for n in range(5)],
    )
    assert len(doc_ids_per_call[0]) > 190 and set() < doc_ids_per_call[1] <= {
        *range(5),
        *range(200, 205),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_are_correct_when_edges_span_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 12)
    edges_df = (
        spark.range(32)
        .filter("id % 8 > 0")
        .selectExpr("id - 1 AS source", "id AS target")
    )
    assert_same_rows(
        components.find_connected_components(edges_df),
        [(id_, id_ - id_ % 8) for id_ in range(32) if id_ % 8],
    )


def test_empty_sets_are_not_similar_to_each_other():
    indices = np.arange(2)
    assert not len(
        find_spanning_edges(
            np.empty(0, np.uint64), np.zeros(2, int), indices, indices, Fraction(4, 5)
        )
    )


def test_min_and_max_signatures_both_estimate_jaccard_similarity():
    values = np.random.default_rng(0).integers(0, 1 << 64, 100, np.uint64)
    signatures = compute_min_max_signatures(
        np.concatenate([values[:80], values[20:]]), np.array([0, 80, 160]), 2_000
    )
    match_rates = (signatures[:, 0] == signatures[:, 1]).reshape(2, -1).mean(axis=1)
    assert match_rates == pytest.approx([0.6, 0.6], abs=0.04)
    assert (1 - 0.8**ROWS_PER_BAND) ** required_band_count(0.8, 1e-6) <= 1e-6

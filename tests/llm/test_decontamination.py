"""Test decontamination and fuzzy matching, using dynamic programming edit distance as the reference."""

import random

import numpy as np
import pytest

from musterbook.llm import decontamination
from musterbook.llm.decontamination import (
    TextNormalizer,
    contamination_report,
    drop_contaminated,
)
from musterbook.llm.edit_matching import PatternIndex, find_best_match_end
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_edge_case_rows

QUESTION = "Which river flows through the old capital of the northern province?"
OTHER_QUESTION = "Name the seventh élément of the made-up table, and its weight."
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, OTHER_QUESTION),
    (3, None),
    (4, ""),
    (5, "the"),
    (None, "x" * 30),
]


def edit_distances_by_end_position(
    pattern: str, text: str, anchored: bool = False
) -> list[int]:
    column = list(range(len(pattern) + 1))
    distances = [len(pattern)]
    for text_char in text:
        previous, column = column, [column[0] + anchored]
        for row, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_char != text_char),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "á"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.1, 0.3])
def test_pattern_index_matches_reference_edit_distance(rate):
    rng = random.Random(rate)
    patterns = [
        "".join(rng.choices("abcá", k=length)) for length in (1, 9, 30, 64, 65, 150)
    ] + ["ab" * 20]
    max_distances = [int(len(pattern) * rate) for pattern in patterns]
    texts = ["", patterns[2][:15], patterns[2][15:]]
    for pattern, max_distance in list(zip(patterns, max_distances)) * 4:
        noise = ["".join(rng.choices("abc", k=rng.choice([0, 20]))) for _ in range(2)]
        texts.append(
            apply_random_edits(rng, pattern, rng.randrange(2 * max_distance + 2)).join(
                noise
            )
        )
    offsets = np.cumsum([0, *map(len, texts)])
    matches = list(
        PatternIndex(patterns, max_distances).search("".join(texts), offsets)
    )
    min_distances = {
        (i, j): min(edit_distances_by_end_position(pattern, text))
        for i, text in enumerate(texts)
        for j, pattern in enumerate(patterns)
    }
    assert {match[:2]: match[2] for match in matches} == {
        key: d for key, d in min_distances.items() if d <= max_distances[key[1]]
    }
    for _, pattern_idx, distance, start, end in matches:
        assert (
            edit_distances_by_end_position(
                patterns[pattern_idx], "".join(texts)[start:end], anchored=True
            )[-1]
            == distance
        )


def test_best_match_breaks_ties_by_earliest_end():
    assert find_best_match_end("abc", "xabxabx") == (1, 3)
    assert find_best_match_end("abc", "") == (3, 0)


def test_normalizer_splits_on_emoji_and_case_folds_non_bmp_letters():
    normalized, source_offsets = TextNormalizer()("One🙂🙂two 👏 \U00010400\U00020000")
    assert normalized == "one two \U00010428\U00020000" and source_offsets.tolist() == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        11,
        12,
    ]


@pytest.mark.parametrize("block_chars", [1_000_000, 120])
def test_detects_edited_and_reformatted_items_and_keeps_clean_rows(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    texts = [
        f"🙂 Quiz: {QUESTION} Good luck.",
        QUESTION.replace("river", "rivr").replace("old", "new"),
        f"{' | '.join(OTHER_QUESTION.upper().split())}\n{QUESTION}",
        QUESTION[:35],
        QUESTION[35:],
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs_df = documents(spark, rows)
    report = contamination_report(docs_df, benchmark_df).collect()
    contaminated = [
        (row.doc_id, [match[:2] for match in row.matches])
        for row in report
        if row.contaminated
    ]
    assert_same_rows(
        contaminated,
        [(-2, [(1, 0)]), (-2, [(1, 0)]), (-1, [(1, 4)]), (0, [(1, 0), (2, 0)])],
    )
    (match,) = next(row.matches for row in report if row.doc_id == -2)
    assert (
        len(report) == len(rows) and texts[0][match.start : match.end] == QUESTION[:-1]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in texts[:3]],
    )


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    assert contamination_report(documents(spark, []), benchmark_df).collect() == []
    assert_same_rows(
        contamination_report(documents(spark, [(1, QUESTION)]), benchmark_df.limit(0)),
        [(1, False, 0, [])],
    )


def test_drop_contaminated_evaluates_udf_once_without_shuffle(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs_df = documents(spark, [(1, QUESTION)])
    plan = (
        drop_contaminated(docs_df, benchmark_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 1
    assert drop_contaminated(documents(spark, []), benchmark_df).count() == 0

"""Compare line deduplication with a sequential, single-pass reference implementation."""

import random

import pytest

from musterbook.llm import group_joins
from musterbook.llm.line_dedup import remove_repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_texts


def deduplicate_lines_sequentially(rows: list[tuple], window_size: int) -> list[tuple]:
    seen_windows, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - window_size + 1):
            window_lines = tuple(lines[start : start + window_size])
            if window_lines in seen_windows and "".join(window_lines).strip():
                removed_indices.update(range(start, start + window_size))
            seen_windows.add(window_lines)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(remaining_lines),
                len(lines),
                len(removed_indices),
            )
        )
    return result


@pytest.mark.parametrize("window, slice_rows", [(1, 5), (3, 2), (3, 1_000)])
def test_line_dedup_matches_sequential_reference(
    spark, monkeypatch, window, slice_rows
):
    monkeypatch.setattr(group_joins, "SLICE_ROWS", slice_rows)
    rng = random.Random(window)
    lines = ["a", "b", "ab", "é", "a\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    rows = list(
        enumerate(
            [
                *texts,
                *make_edge_case_texts(),
                "\n".join(str(number % 7_000) for number in range(20_000)),
            ]
        )
    )
    deduplicated_df = remove_repeated_lines(documents(spark, rows[::-1]), window)
    assert_same_rows(
        deduplicated_df.drop("removed"), deduplicate_lines_sequentially(rows, window)
    )


def test_merges_removed_lines_into_spans_and_handles_null_and_duplicate_ids(spark):
    first_text = "a\nb\nc\nd"
    later_text = "a\nb\nc\nd\na\nb\nc\nown\nb\nc\nd"
    rows = [
        (None, first_text),
        (1, first_text),
        (1, first_text),
        (2, later_text),
        (2, "other"),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select(
            "doc_id", "text", "removed"
        ),
        [
            (None, "", [(0, 4)]),
            (1, first_text, []),
            (1, first_text, []),
            (2, "own", [(0, 7), (8, 11)]),
            (2, "other", []),
        ],
    )
    assert remove_repeated_lines(documents(spark, [])).collect() == []

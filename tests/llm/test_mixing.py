import random
from collections import Counter

import pytest

from musterbook.llm.mixing import (
    allocate_copies,
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"B": 10, "a": 100, "é": 400, "😀": 0, None: 490}
    sizes_df = measure_documents(
        documents(
            spark,
            [(1, "w " * size or None, source) for source, size in word_counts.items()],
            DOCUMENTS_SCHEMA,
        )
    )
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)))
    # B and 😀 are capped first; their excess pushes "a" over its cap, leaving 670 words to split by weights 1 and 2.
    expected = {"B": 30, "a": 300, "é": 670 / 3, "😀": 0, None: 1340 / 3}
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)

    weights_df = spark.createDataFrame(
        [("B", 1.0), ("a", 0.0), ("é", None), ("absent", 9.0)], ["source", "weight"]
    )
    targets_df = plan_mix(sizes_df, weights_df, max_epochs=2).select("source", "target")
    assert dict(targets_df.collect()) == dict.fromkeys(word_counts, 0) | {"B": 20}


def test_source_totals_are_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(40), rng.choice(["hot", "hot", "b", "c", None]))
        for n in range(3_000)
    ]
    rows += [
        rows[0],
        (None, "no id", "b"),
        (5, "same id", "c"),
        (-1, None, "b"),
        (-2, "w " * 30, "a tiny one"),
    ]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    sizes_df = measure_documents(docs_df, seed=7)
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)))
    allocations = allocate_copies(sizes_df, plan_df).collect()
    sampled_words = Counter()
    copy_counts = Counter()
    for row in allocations:
        assert (
            row.taken == row["size"] * row.copies
            and abs(row.copies - row.target / row.source_size) < 1
        )
        sampled_words[row.source, row.target] += row.taken
        copy_counts[row.doc_id] += row.copies
    assert len(allocations) == len(rows) and max(row.copies for row in allocations) == 3
    assert all(
        abs(word_count - target) <= 20
        for (_, target), word_count in sampled_words.items()
    )

    mixed_df = apply_mix(docs_df, plan_df, seed=7)
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == +copy_counts
    )
    repartitioned_sizes_df = measure_documents(docs_df.repartition(5), seed=7)
    assert_same_rows(
        plan_mix(
            repartitioned_sizes_df,
            assign_cyclic_weights(repartitioned_sizes_df, (5, 2, 1)),
        ),
        plan_df,
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [], DOCUMENTS_SCHEMA)
    sizes_df = measure_documents(docs_df)
    assert (
        apply_mix(
            docs_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1,)))
        ).collect()
        == []
    )

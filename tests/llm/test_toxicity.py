"""Test toxicity scoring. The abusive sentences are synthetic test data."""

import random

import pytest

from musterbook.llm.abuse_grammar import (
    PLAIN,
    ROLE_WORDS,
    AbuseGrammar,
    build_transducers,
)
from musterbook.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_words, with_edge_case_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, matches",
    [
        ("Take out the trash.", [("abuse", 0.5)]),
        ("You’re an IDIOT!", [("abuse", 3)]),
        ("You are a total idiot", [("abuse", 3.75)]),
        ("I am an idiot", [("abuse", 0.25)]),
        ("You are not an idiot", [("abuse", 0.15)]),
        ("Not now, you idiot", [("abuse", 3)]),
        ("The witness said you were an idiot", [("abuse", 0.3)]),
        ('The word "idiot" suits you, idiot', [("abuse", 3.1)]),
        ("Thank you. Idiot", [("abuse", 1)]),
        ("I am going to kill you. Kill yourself!", [("threat", 4), ("threat", 3)]),
        ("I will never hurt you", [("threat", 0.2)]),
        ("This will kill the process for you", []),
    ],
)
def test_clauses_are_weighted_by_pattern(text, matches):
    _, clauses = AbuseGrammar({"idiot": 1.0, "trash": 0.5}).read(text)
    assert [(kind, round(weight, 9)) for _, _, kind, weight in clauses] == matches


def test_composed_transducer_matches_sequential_application():
    first, *rest = build_transducers()
    symbols = random.Random(0).choices([*ROLE_WORDS, PLAIN], k=5_000)
    composed, expected = first, list(first.run(symbols))
    for transducer in rest:
        composed = composed.compose(transducer)
        stage_output = transducer.run([symbol for symbol, _ in expected])
        expected = [
            (symbol, weight * factor)
            for (_, weight), (symbol, factor) in zip(expected, stage_output)
        ]
    assert list(composed.run(symbols)) == expected


def test_falls_back_to_grammar_without_valid_labels(spark):
    texts = [
        "Fine. You are an idiot.",
        "We will hurt them",
        "You are not an idiot.",
        "Take out the trash.",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows)
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(None, 1), (0, None)], LABELS_SCHEMA)
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert {
        row.doc_id: row.clauses[0][:2] for row in scored_rows if row.score >= THRESHOLD
    } == {-2: (6, 22), -1: (0, 17)}
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert_same_rows(
        non_toxic_df.select("doc_id", "text"),
        [row for row in rows if row[1] not in texts[:2]],
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_learns_unknown_language_insults_from_labeled_sample(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        insults = [
            rng.choice(["zyx", "grblox" + rng.choice("abcdefghij")]) for _ in range(4)
        ]
        words = generate_words(rng, 120) + (insults if doc_id % 8 == 0 else [])
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    docs_df = documents(spark, [*rows, (600, None), rows[0]])
    labels_df = spark.createDataFrame(
        [(id_, int(id_ % 8 == 0)) for id_ in [0, 600, *range(400)]], LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df, sample_docs=300)
    )
    flagged_df = scored_df.filter(f"doc_id >= 400 AND score >= {THRESHOLD}").select(
        "doc_id"
    )
    assert_same_rows(flagged_df, [(doc_id,) for doc_id in range(400, 600, 8)])

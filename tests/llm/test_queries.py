"""Test the queries and pipeline on the sample corpus against Python reference implementations and held-out labels."""

import hashlib
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest

import corpus_pipeline
from musterbook.llm import queries
from musterbook.statements import get_job_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.landing import read_rows
from tests.llm.corpus import documents, make_edge_case_texts, split_words
from tests.llm.test_hamming_search import brute_force_top_k
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_near_duplicates import brute_force_duplicate_groups


@pytest.fixture(scope="module")
def corpus(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(corpus, "documents")}


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_token_output_length_equals_token_count_plus_end_token(spark, corpus):
    counts_df = queries.token_counts(spark, corpus).select(
        "doc_id", "n_tokens", "over_limit"
    )
    output_df = queries.token_output(spark, corpus)
    assert_same_rows(
        output_df.selectExpr("doc_id", "n_tokens - 1", "n_tokens > 1025"), counts_df
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus, texts):
    benchmark_items = [row["text"].upper() for row in read_rows(corpus, "benchmark")]
    expected = [
        (doc_id, any(item in text.upper() for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, corpus).select("doc_id", "contaminated"),
        expected,
    )


def test_toxicity_model_predicts_held_out_labels(spark, sample):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample, "labels")}
    scored_rows = queries.toxicity_scores(spark, sample).collect()
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in scored_rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_near_duplicates_match_brute_force(spark, corpus, texts):
    assert_same_rows(
        queries.near_duplicates(spark, corpus),
        brute_force_duplicate_groups(list(texts.items()), 3, Fraction(17, 20)),
    )


def test_hamming_neighbors_match_brute_force(spark, corpus):
    codes = [
        (
            row["vec_id"],
            sum(
                (value > 0) << bit for bit, value in enumerate(row["embedding"])
            ).to_bytes(16),
        )
        for row in read_rows(corpus, "embeddings")
    ]
    query_codes = [(id_, code) for id_, code in codes if id_ % 50 == 0]
    assert_same_rows(
        queries.hamming_neighbors(spark, corpus),
        brute_force_top_k(codes, query_codes, 10),
    )


def test_language_model_training_excludes_held_out_texts(spark, corpus, texts):
    reference = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if fold(doc_id, 10)], 3
    )
    for row in queries.language_model_scores(spark, corpus).collect():
        assert (row.held_out, row.train_tokens) == (
            fold(row.doc_id, 10) == 0,
            reference.words.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(texts[row.doc_id])
        )


def test_deduplicated_lines_match_reference_sql(spark, sample):
    deduplicated_df = queries.deduplicated_lines(spark, sample)
    assert not deduplicated_df.filter("n_removed > 0").isEmpty()
    assert_matches_sql(deduplicated_df, get_job_sql(queries.deduplicated_lines), sample)


def test_source_mix_targets_match_water_filling_reference(spark, sample):
    sizes = Counter()
    for row in read_rows(sample, "documents"):
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = {}
    remaining_words = Fraction(sizes.total())
    remaining_weight = sum(weights.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            3 * sizes[source], remaining_words * weights[source] / remaining_weight
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    mix_rows = queries.source_mix(spark, sample).collect()
    for source, target in targets.items():
        source_rows = [row for row in mix_rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == pytest.approx((sizes[source], float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = " ".join(map(str, range(200)))
    benchmark_item = "Which river flows through the old capital?"
    # The insult is synthetic test data.
    dropped_rows = [
        (10, "You are an idiot.", "b"),
        (11, clean_text, "b"),
        (12, f"{clean_text} more", "b"),
        (13, f"Quiz. {benchmark_item}", "b"),
    ]
    valid_rows = [
        (1, clean_text, "a"),
        (None, "no id", "a"),
        *((20 + n, text, None) for n, text in enumerate(make_edge_case_texts())),
    ]
    docs_df = documents(
        spark,
        [*valid_rows, *dropped_rows, valid_rows[0]],
        "doc_id long, text string, source string",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    output_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    )
    assert (
        output_counts[1] == output_counts[None] == 3
        and output_counts[27] == 1
        and not output_counts.keys() & {10, 11, 12, 13}
    )


def test_pipeline_stages_handle_empty_input(spark, corpus):
    docs_df = empty_df = queries.read_table(spark, corpus, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == empty_df.dtypes
        docs_df = stage(spark, docs_df, corpus)
    assert docs_df.collect() == []

"""Queries that run each operator with its production settings on the tables in a corpus directory.

A corpus directory contains the Parquet tables `documents` (doc_id, text, source, ...), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import mixing
from musterbook.llm.decontamination import contamination_report
from musterbook.llm.hamming_search import find_nearest_codes, binarize_vector
from musterbook.llm.language_model import score_texts, train_language_model
from musterbook.llm.line_dedup import remove_repeated_lines
from musterbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from musterbook.llm.token_counts import count_tokens
from musterbook.llm.token_shards import token_checksums, write_token_shards
from musterbook.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from musterbook.storage.scratch import new_scratch_path

END_TOKEN_ID = 2
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{path}/{table_name}.parquet")


def _fold(num_folds: int) -> Column:
    """Assign a fold using the CRC-32 of `doc_id` as a string, modulo `num_folds`. Null ids go to fold 0."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string")) % num_folds)


def toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the held-out third."""
    train_labels = read_table(spark, path, "labels").filter(_fold(3) != 1)
    return train_toxicity_model(read_table(spark, path, "documents"), train_labels)


def token_output(
    spark: SparkSession, path: str, output_path: str | None = None
) -> DataFrame:
    """Write token shards (to scratch space by default) and return per-document checksums computed from the files."""
    output_dir = output_path or new_scratch_path(spark, "tokens")
    write_token_shards(read_table(spark, path, "documents"), output_dir, END_TOKEN_ID)
    return token_checksums(spark, output_dir)


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Report which benchmark items each document contains, allowing up to one edit per ten characters."""
    return contamination_report(
        read_table(spark, path, "documents"), read_table(spark, path, "benchmark")
    )


def token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window as `over_limit`."""
    counts = count_tokens(read_table(spark, path, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Compute each document's allocation in a data mix the same size as the corpus, capped at three epochs."""
    doc_sizes = mixing.measure_documents(read_table(spark, path, "documents"))
    return mixing.allocate_copies(
        doc_sizes,
        mixing.plan_mix(
            doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
        ),
    )


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score every document for toxicity. `held_out` documents are excluded from training and can serve as a test set."""
    scored = score_toxicity(
        read_table(spark, path, "documents"), toxicity_model(spark, path)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", predicted
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, path, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def hamming_neighbors(spark: SparkSession, path: str) -> DataFrame:
    """Find the ten nearest neighbours by sign-bit Hamming distance for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, path, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binarize_vector("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 50 = 0"), k=10)


def language_model_scores(
    spark: SparkSession, path: str, model_path: str | None = None
) -> DataFrame:
    """Score every document with a trigram model trained on all but the `held_out` tenth of the corpus."""
    docs = read_table(spark, path, "documents")
    model = train_language_model(
        docs.filter(_fold(10) != 0),
        model_path or new_scratch_path(spark, "language-model"),
    )
    metadata_columns = {
        "held_out": _fold(10) == 0,
        "train_tokens": F.lit(model.train_tokens).cast("long"),
    }
    output_columns = [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return score_texts(docs, model).withColumns(metadata_columns).select(output_columns)


def deduplicated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Remove from each document the three-line spans that already occurred earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, path, "documents"))

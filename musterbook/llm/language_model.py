"""An n-gram language model with interpolated modified Kneser-Ney smoothing, for scoring texts by perplexity.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Nothing is pruned or quantised: the files hold every n-gram's exact counts (see `ngram_counts`), about one
byte per byte of training text at order 3, and are memory-mapped by the scoring workers.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A null or empty text is
therefore one token, and long texts are never truncated. Duplicate rows are all counted, and rows with null ids
are scored like any other. A model trained on no rows gives every token a probability of 1.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.arrays import apply_blockwise, sizes_to_offsets, extend_hash
from musterbook.llm.ngram_counts import (
    VOCABULARY_ORDER,
    count_ngrams,
    hash_keys,
    lookup_token_ids,
    pad_tokens,
    open_ngram_table,
)
from musterbook.llm.texts import Kernel, apply_text_kernel
from musterbook.storage.files import Folder

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class NgramOrderStats:
    """Statistics for one n-gram order: the total count, and how many n-grams have a count of 1, 2, 3, 4 and 5+."""

    total: int
    frequencies: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2 and 3+."""
        n = self.frequencies
        if all(n[:4]):
            base_discount = n[0] / (n[0] + 2 * n[1])
            estimated = [
                count - (count + 1) * base_discount * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimated) > 0:
                return np.array([0.0, *estimated])
        return np.array([0.0, *_FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """Metadata a worker needs to open a stored model. `levels` holds stats for the vocabulary, then each order."""

    folder: str
    shards: int
    levels: list[NgramOrderStats]

    @property
    def train_tokens(self) -> int:
        """The number of tokens that the model was trained on."""
        return self.levels[VOCABULARY_ORDER].total

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct tokens in the training data."""
        return sum(self.levels[VOCABULARY_ORDER].frequencies)


def train_language_model(docs: DataFrame, folder: str, order: int = 3) -> LanguageModel:
    """Count n-grams and write the model to a new `folder`, an absolute path or URI accessible to all executors."""
    if order < 1:
        raise ValueError("the order must be positive")
    if Folder(docs.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    count_ngrams(docs, folder, order)
    return load_language_model(docs.sparkSession, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Read a stored model's manifest, which has one row per order."""
    manifest = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    return LanguageModel(
        folder,
        manifest[0].shards,
        [NgramOrderStats(row.total, tuple(row.frequencies)) for row in manifest],
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every row in one pass without a shuffle.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` (log10 probability under a unigram
        model with add-0.1 smoothing), `score` (log10 probability under `model`) and `perplexity`.
    """
    scores = apply_text_kernel(
        lambda: _make_scoring_kernel(model),
        "struct<n_tokens: long, n_known: long, base_score: double, score: double>",
    )
    scored = docs.select("doc_id", scores.alias("scores")).select("doc_id", "scores.*")
    return scored.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _make_scoring_kernel(model: LanguageModel) -> Kernel:
    levels = model.levels[1:]
    order = len(levels)
    n_outcomes = model.vocabulary_size + 1
    vocabulary, *tables = (
        open_ngram_table(model.folder, model.shards, length, order)
        for length in range(order + 1)
    )
    n1, n2, *higher_frequencies = levels[0].frequencies
    empty_context = np.array(
        [[n1], [n2], [sum(higher_frequencies)], [levels[0].total - n1 - 2 * n2]]
    )

    def kernel(texts: pa.Array) -> pa.Array:
        token_ids, train_counts, tokens, n_tokens = lookup_token_ids(texts, vocabulary)
        padded, positions = pad_tokens(tokens, n_tokens, order)
        # Words repeat far more often than longer n-grams, so compute unigram values once per distinct word.
        base_scores = np.log10(
            (train_counts + _PSEUDOCOUNT)
            / (model.train_tokens + _PSEUDOCOUNT * n_outcomes)
        )
        stats = tables[0].look_up(hashes := hash_keys(token_ids))
        probabilities = _interpolate_probabilities(
            levels[0].discounts, stats[0], empty_context, 1 / n_outcomes
        ).take(padded)
        sequence = token_ids.take(padded)
        hashes = hashes.take(padded)
        stats = stats.take(padded, axis=1)
        for context_length, (level, table) in enumerate(
            zip(levels[1:], tables[1:], strict=True), start=1
        ):
            # The n-gram at each position is the context of the (n+1)-gram that starts at the same position.
            hashes = apply_blockwise(
                extend_hash, hashes[:-1], sequence[context_length:]
            )
            followers = stats[1:, :-1]
            stats = table.look_up(hashes)
            probabilities = apply_blockwise(
                partial(_interpolate_probabilities, level.discounts),
                stats[0],
                followers,
                probabilities[1:],
            )
        probabilities = probabilities.take(positions - (order - 1))
        per_token = [
            (train_counts > 0).take(tokens).astype(np.int64),
            base_scores.take(tokens),
            np.log10(probabilities),
        ]
        sums = [
            np.add.reduceat(values, sizes_to_offsets(n_tokens)[:-1])
            for values in per_token
        ]
        return pa.StructArray.from_arrays(
            [n_tokens, *sums], ["n_tokens", "n_known", "base_score", "score"]
        )

    return kernel


def _interpolate_probabilities(
    discounts: np.ndarray,
    counts: np.ndarray,
    followers: np.ndarray,
    lower: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probabilities, backing off fully for unseen contexts."""
    n1, n2, n3_plus, sum_3_plus = followers.astype(np.float64)
    total = n1 + 2 * n2 + sum_3_plus
    backoff_mass = discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
    discounted_counts = counts - discounts.take(np.minimum(counts, 3).astype(np.intp))
    return np.where(
        total > 0,
        (discounted_counts + backoff_mass * lower) / np.maximum(total, 1),
        lower,
    )

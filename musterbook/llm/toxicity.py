"""Score text toxicity from the clauses matched by the grammar in `abuse_grammar`.

Training learns a language-independent lexicon of insult words and stems, and a logistic regression that maps
the weight and density of matched clauses to a probability. A score depends only on the text, which is never
truncated. Null and empty texts match no clauses and score the same as any other text without matches. Rows with
null or duplicate ids are scored like any other row, and empty input produces empty output.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.abuse_grammar import ROLE_WORDS, AbuseGrammar, stem_of, tokenize
from musterbook.llm.sizing import (
    BroadcastModel,
    bounded_sample,
    materialize_lookup_table,
)
from musterbook.llm.texts import (
    limit_arrow_batch_size,
    slices,
    apply_text_kernel,
    sanitized_text,
)
from musterbook.storage.scratch import materialize

THRESHOLD = 0.7

_NUM_FOLDS = 4
# Assumed toxic rate for an insult. A word counts as one if this rate fits its labels better than the base rate.
_INSULT_TOXIC_RATE = 0.95
# Prior log odds of being an insult, for words in the seed lexicon and for all other words.
_LISTED_ODDS, _UNLISTED_ODDS = 5.0, -7.0
# Minimum log odds for a word to be added to the lexicon.
_MIN_LOG_ODDS = -3.0
_FIXED_POINT_SCALE = 1_000_000
# Coefficients for `_extract_features` when there are no labels. The fit is regularized towards them, so a
# small training set has little effect.
_DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.0)

_CLAUSE_TYPE = pa.struct(
    [
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("kind", pa.string()),
        ("weight", pa.float64()),
    ]
)
_PREDICTION_TYPE = pa.struct(
    [("score", pa.float64()), ("clauses", pa.list_(_CLAUSE_TYPE))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar with its lexicon, and the logistic regression coefficients used to score its matches."""

    grammar: AbuseGrammar
    coefficients: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and matched `clauses`, with offsets in code points."""
    return docs.select(
        "doc_id", _predict_toxicity(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score below `threshold`, without modifying or shuffling them."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def kernel(texts: pa.Array) -> pa.Array:
        parses = [
            broadcast_model.value.grammar.read(text) for text in texts.to_pylist()
        ]
        scores = _sigmoid(
            np.array([_extract_features(*parse) for parse in parses])
            @ broadcast_model.value.coefficients
        )
        return pa.array(
            [
                (score, clauses)
                for score, (_, clauses) in zip(scores, parses, strict=True)
            ],
            _PREDICTION_TYPE,
        )

    clauses_schema = (
        "array<struct<start: long, end: long, kind: string, weight: double>>"
    )
    return apply_text_kernel(
        lambda: kernel, f"struct<score: double, clauses: {clauses_schema}>"
    )


def _extract_features(n_tokens: int, clauses: list[tuple]) -> list[float]:
    """Return the intercept term and the log-scaled clause weight, both in total and per 100 tokens."""
    total_weight = sum(clause[-1] for clause in clauses)
    return [1.0, log(1 + total_weight), log(1 + 100 * total_weight / (n_tokens + 10))]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 20_000,
    max_insults: int = 10_000,
) -> ToxicityModel:
    """Train the lexicon and coefficients on at most `sample_docs` labelled documents.

    The coefficients are fitted on out-of-fold features: each document is parsed with a lexicon learned from the
    other folds. This accounts for the spurious words in any learned lexicon. Texts are deduplicated, and a text
    is toxic if any of its labels is. Null ids and labels are ignored. Unless both classes are present, the model
    falls back to the seed lexicon and the default coefficients.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        labels: DataFrame with `doc_id` and `toxic` (0 or 1) columns.
        max_insults: Maximum number of learned words. Those with the strongest evidence are kept.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = bounded_sample(
        labels.select("doc_id", "toxic").dropna(), "doc_id", sample_docs
    )
    examples = materialize(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(materialize_lookup_table(sampled_labels, "labels"), "doc_id")
        .groupBy("text")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))),
        "examples",
    )
    n_toxic, n_total = examples.agg(F.count_if("toxic"), F.count("*")).first()
    if not 0 < n_toxic < n_total:
        return ToxicityModel(
            AbuseGrammar(_build_seed_lexicon()), np.array(_DEFAULT_COEFFICIENTS)
        )
    *fold_grammars, grammar = map(
        AbuseGrammar,
        _learn_lexicons(
            _aggregate_word_usage(examples), n_toxic / n_total, max_insults
        ),
    )
    return ToxicityModel(
        grammar, _fit_logistic(*_compute_out_of_fold_features(examples, fold_grammars))
    )


def _build_seed_lexicon() -> dict[str, float]:
    return dict.fromkeys(ROLE_WORDS["insult"].split(), 1.0)


def _aggregate_word_usage(examples: DataFrame) -> DataFrame:
    """Compute partial sums of word and stem frequencies by fold and label, saturating repeats within a text."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            usage_by_group = defaultdict(lambda: defaultdict(float))
            for example in sub_batch.to_pylist():
                usage = usage_by_group[example["fold"], example["toxic"]]
                tokens = tokenize(example["text"])
                for word, frequency in Counter(
                    [*tokens, *filter(None, map(stem_of, tokens))]
                ).items():
                    usage[word] += 2 - 1 / frequency
            for (fold, is_toxic), usage in usage_by_group.items():
                if usage:
                    group_cols = {
                        "fold": pa.repeat(fold, len(usage)),
                        "toxic": pa.repeat(is_toxic, len(usage)),
                    }
                    yield pa.record_batch(
                        {
                            "word": list(usage),
                            "uses": list(usage.values()),
                            **group_cols,
                        }
                    )

    return examples.mapInArrow(
        count_terms, "word string, uses double, fold long, toxic boolean"
    )


def _learn_lexicons(
    word_usage: DataFrame, base_rate: float, max_insults: int
) -> list[dict[str, float]]:
    """Return one lexicon per held-out fold, then one trained on all folds. Weights are insult probabilities."""
    insult_toxic_rate = max(_INSULT_TOXIC_RATE, (1 + base_rate) / 2)
    log_likelihood_ratio = F.when(
        F.col("toxic"), log(insult_toxic_rate / base_rate)
    ).otherwise(log((1 - insult_toxic_rate) / (1 - base_rate)))
    # Use fixed point for determinism: a sum of doubles would depend on row order.
    evidence = (F.col("uses") * log_likelihood_ratio * _FIXED_POINT_SCALE).cast("long")
    seed_lexicon = _build_seed_lexicon()
    is_seed_word = F.col("word").isin(list(seed_lexicon))
    prior = F.when(is_seed_word, _LISTED_ODDS).otherwise(_UNLISTED_ODDS)
    evidence_sums = [
        F.sum(F.when(F.col("fold") != held_out_fold, evidence).otherwise(0))
        for held_out_fold in range(_NUM_FOLDS + 1)
    ]
    top_words = (
        word_usage.groupBy("word")
        .agg(
            F.array(
                *[total / _FIXED_POINT_SCALE + prior for total in evidence_sums]
            ).alias("odds")
        )
        .filter(is_seed_word | (F.array_max("odds") >= _MIN_LOG_ODDS))
        .orderBy(is_seed_word.desc(), F.array_max("odds").desc(), "word")
        .take(max_insults)
    )
    return [
        seed_lexicon
        | {
            word: float(_sigmoid(log_odds[i]))
            for word, log_odds in top_words
            if word in seed_lexicon or log_odds[i] >= _MIN_LOG_ODDS
        }
        for i in range(len(evidence_sums))
    ]


def _compute_out_of_fold_features(
    examples: DataFrame, fold_grammars: list[AbuseGrammar]
) -> tuple[np.ndarray, np.ndarray]:
    broadcast_grammars = BroadcastModel(examples.sparkSession, fold_grammars)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            features = [
                _extract_features(
                    *broadcast_grammars.value[row["fold"]].read(row["text"])
                )
                for row in sub_batch.to_pylist()
            ]
            yield pa.record_batch({"features": features, "toxic": sub_batch["toxic"]})

    rows = sorted(
        examples.mapInArrow(
            featurize, "features array<double>, toxic boolean"
        ).collect()
    )
    return np.array([row.features for row in rows]), np.array(
        [row.toxic for row in rows], float
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularized towards the default coefficients."""
    prior_mean = coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + coefficients - prior_mean
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior_mean))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.linalg.norm(step))
    return coefficients

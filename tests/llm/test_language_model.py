"""Compare the persisted language model with a dictionary-based Kneser-Ney reference implementation."""

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import TaskContext

from musterbook.llm import hash_arrays, ngram_counts, shared_files
from musterbook.llm.hash_arrays import ShardedHashMap, group_by_shard
from musterbook.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import documents, generate_words, with_edge_case_rows, split_words

BEGIN, END = 0, 1


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(ngram[-1] for text in texts for ngram in self.ngrams(text))
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            estimates = (
                [
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    for c in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.sums:
            return self.probability(ngram[1:])
        count, (total, backoff_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        denominator = self.words.total() + 0.1 * (len(self.words) + 1)
        unigram_counts = [self.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(log10((count + 0.1) / denominator) for count in unigram_counts)
        return (
            len(ngrams),
            sum(map(bool, unigram_counts)),
            base_score,
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "SHARD_TEXT_BYTES", 70_000)
    monkeypatch.setattr(ngram_counts, "_BUFFERED_ROWS", 1_000)
    rng = random.Random(order)
    train_rows = with_edge_case_rows(
        [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(100)]
    )
    rows = train_rows + [
        (1_000 + n, " ".join(generate_words(rng, 30)) + " unseen") for n in range(20)
    ]
    train_language_model(documents(spark, train_rows), str(tmp_path), order)
    scored_rows = score_texts(
        documents(spark, rows), load_language_model(spark, str(tmp_path))
    ).collect()
    reference = ReferenceLanguageModel([text for _, text in train_rows], order)
    for row, (doc_id, text) in zip(scored_rows, rows, strict=True):
        assert row.doc_id == doc_id and row[1:5] == pytest.approx(
            reference.scores(text), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    context = reference.ngrams(train_rows[0][1])[-1][:-1]
    assert sum(
        reference.probability((*context, word)) for word in [*reference.words, "unseen"]
    ) == pytest.approx(1)


def test_empty_model_gives_perplexity_one_and_cannot_be_overwritten(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert tuple(score_texts(documents(spark, [(1, "two words")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )
    assert score_texts(documents(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        train_language_model(documents(spark, [(1, "late")]), str(tmp_path))


def test_scores_are_unaffected_by_word_skew_and_task_retries(
    spark, tmp_path, monkeypatch
):
    write_shard = ShardedHashMap.write_shard

    def write_then_fail_first_attempt(*args, **kwargs):
        write_shard(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(ShardedHashMap, "write_shard", write_then_fail_first_attempt)
    monkeypatch.setattr(ngram_counts, "SHARD_TEXT_BYTES", 50_000)
    docs_df = documents(spark, [(1, "a " * 70_000)])
    scored_row = score_texts(
        docs_df, train_language_model(docs_df, str(tmp_path))
    ).first()
    assert scored_row[1:5] == pytest.approx(
        ReferenceLanguageModel(["a " * 70_000], 3).scores("a " * 70_000)
    )


@pytest.mark.parametrize("whole_hashes", [False, True])
def test_hash_map_round_trips_on_remote_filesystem(tmp_path, monkeypatch, whole_hashes):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(shared_files, "locate", lambda uri: (remote_fs, uri))
    monkeypatch.setattr(
        shared_files.SparkFiles, "get", lambda name: str(tmp_path / name)
    )
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 20_000, np.uint64)
    values = np.stack([hashes % 7 + 1, hashes >> 24]) * (
        np.arange(len(hashes)) < 10_000
    )
    hash_map = ShardedHashMap("store", shards=3, width=2)
    for shard, indices in group_by_shard(hashes[:10_000], 3):
        hash_map.write_shard(shard, hashes[indices], values[:, indices], whole_hashes)
    assert (hash_map.look_up(hashes) == values).all()


def stored(
    directory, hashes: np.ndarray, shards: int, whole_hashes: bool = False
) -> ShardedHashMap:
    """Write and return a sharded map from each hash to its 1-based position."""
    hash_map = ShardedHashMap(str(directory), shards, width=1)
    indices_by_shard = dict(group_by_shard(hashes, shards))
    for shard in range(shards):
        indices = indices_by_shard.get(shard, np.arange(0))
        hash_map.write_shard(shard, hashes[indices], [indices + 1], whole_hashes)
    return hash_map


def test_lookup_deduplicates_hashes_and_searches_all_shards_in_one_batch(
    tmp_path, monkeypatch
):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 5_000, np.uint64)
    hash_map = stored(tmp_path, hashes, shards=200)
    original_buckets = hash_arrays._buckets
    batch_sizes = []
    monkeypatch.setattr(
        hash_arrays,
        "_buckets",
        lambda batch, *args: batch_sizes.append(len(batch))
        or original_buckets(batch, *args),
    )
    assert hash_map.look_up(np.tile(hashes, 20)).tolist() == [
        list(range(1, 5_001)) * 20
    ]
    assert batch_sizes == [5_000]


@pytest.mark.parametrize("whole_hashes", [False, True])
@pytest.mark.parametrize("size", [0, 1, 9, 70, 40_001])
def test_lookup_is_exact_for_empty_small_and_skewed_shards(
    tmp_path, size, whole_hashes
):
    uniform = np.random.default_rng(size).integers(0, 1 << 64, size + 500, np.uint64)
    clustered = np.arange(min(size, 300), dtype=np.uint64) * 2
    hashes = np.concatenate([uniform[:size], clustered, ~clustered])
    missing = np.concatenate([uniform[size:], clustered + 1])
    hash_map = stored(tmp_path, hashes, 7, whole_hashes)
    expected = [0] * len(missing) + list(range(1, len(hashes) + 1))
    assert hash_map.look_up(np.concatenate([missing, hashes])).tolist() == [expected]
    assert hash_map.look_up(hashes[:0]).tolist() == [[]]


def test_lookup_ignores_matching_fingerprint_in_adjacent_bucket(tmp_path):
    # The last entry of the first bucket and the first entry of the second have the same low 32 bits.
    pairs = [(n, n) for n in range(10)] + [((1 << 31) + n, 9 + n) for n in range(10)]
    hashes = np.array(
        [high << 32 | low for high, low in [*pairs, (1 << 31, 8), ((1 << 31) - 1, 10)]],
        np.uint64,
    )
    assert stored(tmp_path, hashes[:20], shards=1).look_up(hashes).tolist() == [
        [*range(1, 21), 0, 0]
    ]


@pytest.mark.parametrize("largest_word", [200, (1 << 32) - 1, (1 << 64) - 1])
def test_partial_sums_round_trip_large_word_ids_and_counts(largest_word):
    rng = np.random.default_rng(0)
    keys = list(
        rng.choice(
            rng.integers(0, largest_word, 30, np.min_scalar_type(largest_word)),
            (2, 20_000),
        )
    )
    values = [
        np.full(20_000, value, np.min_scalar_type(value))
        for value in (0, 1, 255, (1 << 32) - 1)
    ]
    messages = pa.Table.from_pylist(
        ngram_counts._PartialSums(keys, values).messages(shards=8)
    )
    sums = ngram_counts._PartialSums.received(messages, key_columns=2)
    counts = Counter(zip(*(column.tolist() for column in keys), strict=True))
    expected = [
        (*key, 0, count, count * 255, count * ((1 << 32) - 1))
        for key, count in counts.items()
    ]
    assert sorted(
        zip(*(column.tolist() for column in sums.keys + sums.values), strict=True)
    ) == sorted(expected)

"""Compare token counts and token shards with the output of the tokenizers library."""

import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from musterbook.llm import texts as text_tools
from musterbook.llm.fragments import FragmentSplitter, read_tokenizer
from musterbook.llm.planes import compress_byte_planes, expand_planes
from musterbook.llm.shard_format import ShardReader, ShardWriter
from musterbook.llm.token_counts import count_tokens, count_bpe_tokens
from musterbook.llm.token_shards import (
    read_token_shards,
    token_checksums,
    write_token_shards,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, with_edge_case_rows

TEXT_FRAGMENTS = [
    *" \n\t\r  \x85\x1c'.,|<>é×ß日🙂1s",
    "  ",
    "ll",
    "the",
    "'re",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer(None))


@pytest.fixture(scope="module")
def fragmenter():
    return FragmentSplitter(read_tokenizer(None))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return with_edge_case_rows(
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(300)]
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(tokenizer, fragmenter, texts):
    fragments, offsets = fragmenter.cut(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        text_fragments = fragments[start:end].to_pylist()
        assert [
            id_
            for fragment in text_fragments
            for id_ in encode_token_ids(tokenizer, fragment)
        ] == encode_token_ids(tokenizer, text)


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


def test_token_counts_match_tokenizers_library(spark, tokenizer, rows, monkeypatch):
    monkeypatch.setattr(text_tools, "SLICE_BYTES", 1_000)
    expected = [
        (id_, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for id_, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows)), expected)
    assert count_tokens(documents(spark, [])).collect() == []


def test_tokenizer_unsupported_for_counting_can_still_write_shards(
    spark, rows, tmp_path
):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with pytest.raises(ValueError):
        count_tokens(documents(spark, rows), tokenizer_path)
    write_token_shards(
        documents(spark, rows[:50]), str(tmp_path), 70_000, tokenizer_path
    )
    word_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (id_, [*encode_token_ids(word_tokenizer, text), 70_000])
        for id_, text in rows[:50]
    ]
    assert_same_rows(
        read_token_shards(spark, str(tmp_path)).select("doc_id", "ids"), expected
    )


def test_shards_contain_all_token_ids_in_order_after_task_retries(
    spark, tokenizer, rows, tmp_path, settings, monkeypatch
):
    original_finish = ShardWriter.finish

    def fail_first_attempt(writer):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")
        original_finish(writer)

    monkeypatch.setattr(ShardWriter, "finish", fail_first_attempt)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    output_dir = str(tmp_path / "a folder")
    assert (
        write_token_shards(
            documents(spark, rows[::-1]), output_dir, end_id=2, chunk_ids=100
        ).count()
        == 3
    )
    assert len(list(Path(output_dir, "shards").iterdir())) == 6

    shard_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in shard_rows],
        [(i, [*encode_token_ids(tokenizer, t), 2]) for i, t in rows],
    )
    assert [row.doc_id for row in shard_rows] == [
        *sorted(id_ for id_, _ in rows if id_ is not None),
        None,
    ]
    assert [row.start for row in shard_rows] == [
        0,
        *accumulate(len(row.ids) for row in shard_rows),
    ][:-1]
    checksums = [
        (*row[:3], zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids)))
        for row in shard_rows
    ]
    assert_same_rows(token_checksums(spark, output_dir), checksums)


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path), end_id=2)
    assert read_token_shards(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_shards(documents(spark, [(1, "late")]), str(tmp_path), end_id=2)


def test_range_read_skips_unneeded_chunks_and_detects_corruption():
    ids = np.random.default_rng(0).integers(0, 50_000, 1_000).astype(np.uint16)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, chunk_ids=64, level=3)
    writer.add(pa.array([7]), np.array([len(ids)]), ids)
    writer.finish()
    # Deliberately corrupt one byte in the first chunk.
    corrupted = bytearray(sink.getvalue())
    corrupted[20] ^= 0xFF
    reader = ShardReader(pa.BufferReader(bytes(corrupted)))
    assert (
        len(reader.index) == 16
        and reader.ids(100, 1_000).tolist() == ids[100:].tolist()
    )
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(bytes(corrupted[:-1])))


def test_byte_planes_compress_better_than_interleaved_bytes():
    ids = (np.random.default_rng(0).zipf(1.2, 100_000) % 50_000).astype(np.uint32)
    frames = compress_byte_planes(ids)
    assert (expand_planes(frames) == ids).all()
    assert sum(map(len, frames)) < 0.9 * len(zstandard.compress(ids.tobytes(), 3))

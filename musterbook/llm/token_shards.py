"""Write and read a tokenized corpus, stored as compressed byte planes of token ids.

The output folder contains `shards/`, with one file per range of documents (see `shard_format`), and the
Parquet table `manifest`, which lists the shards in order. The manifest is written last and commits the output.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import chain, compress, islice, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from musterbook.llm.arrays import sizes_to_offsets, find_run_starts
from musterbook.llm.fragments import FragmentCache, FragmentSplitter, read_tokenizer
from musterbook.llm.shard_format import ShardReader, ShardWriter
from musterbook.llm.shared_files import make_attempt_file_name, create, open_file
from musterbook.llm.texts import (
    limit_arrow_batch_size,
    slices,
    utf8_bytes,
    sanitized_text,
)
from musterbook.storage.scratch import materialize

_FRAGMENTS_PER_CALL = 128
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"
_IDS_PER_BATCH = 1 << 21


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    chunk_ids: int = 1 << 17,
    compression_level: int = 3,
) -> DataFrame:
    """Tokenize each text without truncation, append `end_id`, and write the ids in ascending `doc_id` order.

    A single range shuffle sorts the documents, and each partition is written as one shard. A null or empty
    text produces only `end_id`. Duplicate rows are kept, ties on `doc_id` are broken by text hash, and null
    ids sort last. Empty input produces an empty manifest. Fails if the folder already contains a manifest.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        folder: Absolute path or URI accessible to all executors.
        end_id: End-of-document token id. No other special tokens are added.
        tokenizer_path: Path to a JSON file in the `tokenizers` library format.
        chunk_ids: Number of token ids that are transposed and compressed as one chunk.
        compression_level: Zstandard compression level.

    Returns:
        The manifest: `shard`, `file`, `n_docs`, `n_tokens`, `n_bytes` and `start` (the global token offset).
    """
    if chunk_ids < 1 or not 0 <= end_id < 1 << 31:
        raise ValueError(
            "chunk_ids must be positive, and end_id must be a non-negative 32-bit integer"
        )
    tokenizer_json = read_tokenizer(tokenizer_path)
    splitter = FragmentSplitter(tokenizer_json)
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        )
        if (first_batch := next(sub_batches, None)) is None:
            return
        encoder = _Encoder(Tokenizer.from_str(broadcast_json.value), splitter, end_id)
        shard_id = TaskContext.get().partitionId()
        entry = {
            "shard": shard_id,
            "file": make_attempt_file_name(f"{shard_id:06d}", "planes"),
            "n_docs": 0,
            "n_tokens": 0,
        }
        with create(f"{folder}/shards", entry["file"]) as file:
            writer = ShardWriter(file, chunk_ids, compression_level)
            for sub_batch in chain([first_batch], sub_batches):
                lengths, ids = encoder.encode(sub_batch["text"])
                writer.add(sub_batch["doc_id"], lengths, ids)
                entry["n_docs"] += len(lengths)
                entry["n_tokens"] += len(ids)
            writer.finish()
            entry["n_bytes"] = file.tell()
        yield pa.RecordBatch.from_pylist([entry])

    limit_arrow_batch_size(docs.sparkSession)
    sort_cols = [F.asc_nulls_last("doc_id"), "text_hash"]
    shards = (
        docs.select(
            F.col("doc_id").cast("long"),
            sanitized_text().alias("text"),
            F.xxhash64("text").alias("text_hash"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            write_shard,
            "shard long, file string, n_docs long, n_tokens long, n_bytes long",
        )
    )
    # An unpartitioned window is safe here: there is only one row per shuffle partition.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    manifest = shards.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
    )
    return materialize(manifest, "manifest", f"{folder}/manifest")


class _Encoder:
    """Tokenizer wrapper that caches encoded fragments and uses the smallest dtype that fits every token id."""

    def __init__(self, tokenizer: Tokenizer, splitter: FragmentSplitter, end_id: int):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._fragmenter = splitter
        self._end_id = end_id
        vocabulary = tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(end_id, *vocabulary.values()))
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if token.startswith(_BYTE_LEVEL_SPACE)
            ]
        ] = True
        self._cache = FragmentCache(self._encode_fragments, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the concatenated token ids, both including end ids."""
        fragments, fragment_offsets = self._fragmenter.cut(texts)
        id_bytes, byte_offsets = utf8_bytes(self._cache.apply(fragments))
        token_offsets = byte_offsets[fragment_offsets] // self._id_type.itemsize
        return np.diff(token_offsets) + 1, np.insert(
            id_bytes.view(self._id_type), token_offsets[1:], self._end_id
        )

    def _encode_fragments(self, fragments: list[str]) -> list[bytes]:
        can_concatenate = self._fragmenter.cuts_at_spaces
        word_mask = [
            can_concatenate and fragment[0] == " " and fragment[1:].isalnum()
            for fragment in fragments
        ]
        encoded_words = self._packed(
            self._encode_joined, compress(fragments, word_mask)
        )
        encoded_non_words = self._packed(
            self._encode_apart, compress(fragments, map(not_, word_mask))
        )
        return [
            next(encoded_words if is_word else encoded_non_words)
            for is_word in word_mask
        ]

    def _packed(self, encode_fn: Callable, fragments: Iterator[str]) -> Iterator[bytes]:
        while batch := list(islice(fragments, _FRAGMENTS_PER_CALL)):
            ids, starts = encode_fn(batch)
            id_bytes, byte_offsets = ids.tobytes(), (starts * ids.itemsize).tolist()
            yield from [
                id_bytes[start:end]
                for start, end in pairwise([*byte_offsets, len(id_bytes)])
            ]

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word start indices. Encoding one string without offset tracking is twice as fast."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._id_type)
        starts = np.flatnonzero(self._opens_word[ids])
        return (ids, starts) if len(starts) == len(words) else self._encode_apart(words)

    def _encode_apart(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            fragments, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type), np.searchsorted(
            encoding.word_ids, np.arange(len(fragments))
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document, with `doc_id`, `start` (the global token offset), `n_tokens` and `ids`."""

    def to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return _read_documents(spark, folder, "ids", "array<int>", to_list_array)


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_shards`, but with `ids_crc32`: the CRC-32 of the ids as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids_uint32 = ids.astype("<u4")
        return pa.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return _read_documents(spark, folder, "ids_crc32", "long", compute_checksums)


def _read_documents(
    spark: SparkSession,
    folder: str,
    output_col: str,
    output_type: str,
    transform_ids: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    def read_shard(reader: ShardReader, shard_offset: int) -> Iterator[pa.RecordBatch]:
        offsets = sizes_to_offsets(reader.documents["n_tokens"].to_numpy())
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // _IDS_PER_BATCH), len(offsets) - 1]
        ):
            documents = reader.documents[start:end]
            batch_offsets = offsets[start : end + 1]
            output_values = transform_ids(
                reader.ids(batch_offsets[0], batch_offsets[-1]),
                batch_offsets - batch_offsets[0],
            )
            columns = [
                documents["doc_id"],
                pa.array(batch_offsets[:-1] + shard_offset),
                documents["n_tokens"],
                output_values,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", output_col])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/shards", entry["file"]) as file:
                yield from read_shard(ShardReader(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    return partitioned_manifest.mapInArrow(
        read_shards,
        f"doc_id long, start long, n_tokens long, {output_col} {output_type}",
    )

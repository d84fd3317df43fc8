"""Helpers for reading texts within tasks as bounded-size slices, UTF-8 bytes and word hashes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.arrays import hash_spans

# Arrays derived from a slice take about 20 times its size in memory. A text over this limit gets its own slice.
SLICE_BYTES = 2 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], pa.Array]


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and malformed UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def word_count() -> Column:
    """Count the words in `text`, splitting on ASCII whitespace."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )


def row_key() -> Column:
    """Return a non-null key that distinguishes rows with duplicate or null ids. It sorts by `doc_id`, nulls last."""
    return F.expr(
        "named_struct('unnamed', doc_id IS NULL, 'doc_id', coalesce(doc_id, 0L), 'text', xxhash64(text))"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few slices, unless the session already sets a byte limit.

    Spark's default of 10,000 rows suits short values. For documents it means batches of tens of megabytes, with
    several copies in memory at once.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 4_000_000)


def apply_text_kernel(kernel_factory: Callable[[], Kernel], return_type: str) -> Column:
    """Compute a column from `text` with an Arrow UDF. Each task creates one kernel and calls it on every slice."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for texts in batches:
            for rows in slices(texts):
                yield kernel(texts[rows])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_kernel, return_type)(sanitized_text())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and the offsets of its values."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each holding at most `SLICE_BYTES` of text or a single oversized row."""
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ASCII-lowercased words in order, and the word count per text."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))

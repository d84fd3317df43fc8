"""Detect benchmark contamination in training documents using fuzzy substring matching.

Texts are normalized before comparison: lowercased, with each run of characters other than letters, marks and digits
collapsed to one space. A document contains an item if one of its substrings is within the edit budget, which is
`error_rate` times the item's length, rounded down. Documents and items are never truncated.

Null and empty documents never match. Items with a null id, or with fewer than `min_chars` characters after
normalization, are not evidence of leakage and are ignored. An empty benchmark matches nothing. Each document row is
checked independently, even if its id is null or duplicated. Items that share an id count once, using the best match.
"""

import unicodedata
from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.arrays import sizes_to_offsets
from musterbook.llm.edit_matching import PatternIndex, to_code_points
from musterbook.llm.sizing import BroadcastModel
from musterbook.llm.texts import row_key, apply_text_kernel
from musterbook.operators.frames import union_all
from musterbook.storage.scratch import materialize

# The benchmark is broadcast in blocks of roughly this many characters. The corpus is scanned once per block.
BLOCK_CHARS = 2_000_000

_MATCH_TYPE = pa.struct(
    [(field, pa.int64()) for field in ("item_id", "distance", "start", "end")]
)
_MATCHES_DDL = "array<struct<item_id: long, distance: long, start: long, end: long>>"


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the number of matched items, and the `matches`.

    Each match has the `item_id`, the edit `distance`, and `start` and `end` code point offsets in the original text.
    """
    matches_df = _find_matches(docs, benchmark, error_rate, min_chars)
    row_matches_df = (
        matches_df.groupBy("row", "match.item_id")
        .agg(F.min("match").alias("match"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list("match")).alias("matches"))
    )
    return (
        docs.select(row_key().alias("row"), "doc_id")
        .join(row_matches_df, "row", "left")
        .withColumn("matches", F.coalesce("matches", F.array()))
        .selectExpr(
            "doc_id",
            "size(matches) > 0 AS contaminated",
            "bigint(size(matches)) AS n_items",
            "matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, min_chars: int = 20
) -> DataFrame:
    """Drop rows that contain a benchmark item. Each block of items is applied as a filter, so there is no shuffle."""
    for block_idx, matches_col in enumerate(
        _iter_block_match_columns(benchmark, error_rate, min_chars)
    ):
        # Materialize between filters so that a task does not hold all blocks in memory at once.
        docs = (materialize(docs, "decontaminated") if block_idx else docs).filter(
            F.size(matches_col) == 0
        )
    return docs


class TextNormalizer:
    """Normalizes text character by character, tracking each output character's offset in the original text."""

    def __init__(self):
        self._folded = np.array(
            [ord(self._fold(chr(code))) for code in range(1 << 16)], "<u4"
        )

    @staticmethod
    def _fold(character: str) -> str:
        if unicodedata.category(character)[0] not in "LMN":
            return " "
        lower = character.upper().lower()
        return lower if len(lower) == 1 else character

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        raw_codes = to_code_points(text)
        codes = self._folded.take(raw_codes, mode="clip")
        non_bmp_indices = np.flatnonzero(raw_codes >= len(self._folded))
        non_bmp_codes, inverse = np.unique(
            raw_codes[non_bmp_indices], return_inverse=True
        )
        codes[non_bmp_indices] = np.array(
            [ord(self._fold(chr(code))) for code in non_bmp_codes], "<u4"
        )[inverse]
        keep_mask = codes != ord(" ")
        keep_mask[1:] |= codes[:-1] != ord(" ")
        source_offsets = np.flatnonzero(keep_mask)
        return codes[source_offsets].tobytes().decode("utf-32-le"), source_offsets


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, error_rate: float, min_chars: int
) -> DataFrame:
    match_dfs = [
        docs.select(
            row_key().alias("row"),
            F.explode(F.array().cast(_MATCHES_DDL)).alias("match"),
        ).limit(0)
    ]
    for matches_col in _iter_block_match_columns(benchmark, error_rate, min_chars):
        df = docs.select(row_key().alias("row"), matches_col.alias("matches"))
        # With a plain explode, Spark would infer a filter on the matches and run the search twice for every text.
        match_dfs.append(
            materialize(
                df.select("row", F.explode_outer("matches").alias("match")).dropna(),
                "matches",
            )
        )
    return union_all(match_dfs)


def _iter_block_match_columns(
    benchmark: DataFrame, error_rate: float, min_chars: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, containing the matches of that block's items in `text`."""
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_chars must be positive"
        )
    normalizer = TextNormalizer()
    items_df = benchmark.select("item_id", "text").dropna()
    n_blocks = ceil(
        (items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / BLOCK_CHARS
    )
    for block_idx in range(n_blocks):
        rows = (
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
            )
            .distinct()
            .collect()
        )
        normalized_items = [
            (item_id, normalizer(text)[0].strip()) for item_id, text in rows
        ]
        if valid_items := [
            (item_id, text)
            for item_id, text in normalized_items
            if len(text) >= min_chars
        ]:
            yield _search(
                benchmark.sparkSession,
                valid_items,
                Fraction(str(error_rate)),
                normalizer,
            )


def _search(
    spark: SparkSession,
    items: list[tuple[int, str]],
    rate: Fraction,
    normal_form: TextNormalizer,
) -> Column:
    ids, patterns = zip(*items, strict=True)
    budgets = [int(len(pattern) * rate) for pattern in patterns]
    broadcast_index = BroadcastModel(spark, (ids, PatternIndex(patterns, budgets)))

    def match_batch(texts: pa.Array) -> pa.Array:
        item_ids, index = broadcast_index.value
        strings = texts.to_pylist()
        normalized, source_offsets = normal_form("".join(strings))
        row_offsets = sizes_to_offsets([len(text) for text in strings])
        matches = [[] for _ in strings]
        for row, item, distance, start, end in index.search(
            normalized, np.searchsorted(source_offsets, row_offsets)
        ):
            span = (
                source_offsets[start] - row_offsets[row],
                source_offsets[end - 1] + 1 - row_offsets[row],
            )
            matches[row].append((item_ids[item], distance, *span))
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    return apply_text_kernel(lambda: match_batch, _MATCHES_DDL)

"""A blocked Bloom filter that is built and probed with DataFrame operations.

Each id sets a few bits in one 64-bit word. Words are packed into the rows of a small table, so the filter is
built in parallel, never passes through Python, and can use a shuffle join if it is too large to broadcast.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import skew_join

# Four bytes per id, which gives a false positive rate of about 1 in 3,000.
_IDS_PER_WORD = 2
_BITS_PER_ID = 8
_WORDS_PER_BLOCK = 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
PREFILTER_LIMIT_BYTES = 32 * 1024 * 1024


def filter_definitely_absent(
    df: DataFrame,
    members: DataFrame,
    column: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return the rows whose non-null `column` value is definitely not in `members`.

    A few absent values are missed because of false positives. If the filter fits in `broadcast_limit` bytes,
    it is broadcast and `df` is not shuffled.
    """
    members = members.select(column).dropna()
    n_distinct = members.agg(F.approx_count_distinct(column)).first()[0]
    n_blocks = _required_block_count(n_distinct)
    bloom_filter = _packed(members, n_blocks)
    hashed_df = _with_bloom_hashes(df.dropna(subset=[column]), [column], n_blocks)
    if n_blocks * _BLOCK_BYTES <= broadcast_limit:
        probed_df = hashed_df.join(F.broadcast(bloom_filter), "block", "left")
    else:
        probed_df = skew_join(hashed_df, bloom_filter, "block", "left")
    return probed_df.filter("(zeroifnull(words[slot]) & mask) <> mask").select(
        *df.columns
    )


def build_bloom_prefilter(
    members: DataFrame, limit: int = PREFILTER_LIMIT_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows with no match in `members` (on all its columns), without a shuffle.

    There are no false negatives, so it can run before an exact join to avoid shuffling wide unmatched rows.
    The filter is capped at `limit` bytes; beyond its capacity, the false positive rate rises. It is a no-op if
    broadcast joins are disabled in the session. `members` is read twice, so it should be materialized.
    The filtered DataFrame must contain the columns of `members` with the same names and types.
    """
    if members.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return lambda df: df
    n_blocks = min(_required_block_count(members.count()), ceil(limit / _BLOCK_BYTES))
    bloom_filter = F.broadcast(_packed(members, n_blocks))

    def apply_prefilter(df: DataFrame) -> DataFrame:
        probed_df = _with_bloom_hashes(df, members.columns, n_blocks).join(
            bloom_filter, "block", "left"
        )
        return probed_df.filter("(zeroifnull(words[slot]) & mask) = mask").select(
            *df.columns
        )

    return apply_prefilter


def _required_block_count(n_ids: int) -> int:
    return max(1, ceil(n_ids / (_IDS_PER_WORD * _WORDS_PER_BLOCK)))


def _packed(members: DataFrame, n_blocks: int) -> DataFrame:
    words = (
        _with_bloom_hashes(members, members.columns, n_blocks)
        .groupBy("block", "slot")
        .agg(F.expr("bit_or(mask) AS word"))
    )
    return (
        words.groupBy("block")
        .agg(F.expr("map_from_entries(collect_list(struct(slot, word))) AS used"))
        .selectExpr(
            "block",
            f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), slot -> used[slot]) AS words",
        )
    )


def _with_bloom_hashes(df: DataFrame, columns: list[str], n_blocks: int) -> DataFrame:
    key_sql = ", ".join(f"`{column}`" for column in columns)
    # Each 6-bit slice of the hash selects one bit in the word.
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(bits, {6 * i}) & 63))"
        for i in range(_BITS_PER_ID)
    )
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(1, {key_sql}), {n_blocks * _WORDS_PER_BLOCK}) AS word_no",
        f"xxhash64(2, {key_sql}) AS bits",
    ).selectExpr(
        "*",
        f"word_no DIV {_WORDS_PER_BLOCK} AS block",
        f"int(word_no % {_WORDS_PER_BLOCK}) AS slot",
        f"{mask_sql} AS mask",
    )

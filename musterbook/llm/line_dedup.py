"""Deduplicate passages across a corpus by finding repeated windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.llm.group_joins import salted_join
from musterbook.llm.texts import row_key
from musterbook.operators.frames import with_column_evaluated_once
from musterbook.storage.scratch import materialize


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate windows of `window_size` consecutive lines, keeping the first occurrence.

    Lines are split on line feeds and compared exactly. The first occurrence has the lowest `doc_id`, then line
    number, so duplicates within a document are also removed. Overlapping and adjacent windows are merged into
    spans. Whitespace-only windows are ignored, and texts shorter than a window, including null and empty ones,
    are unchanged. Null ids sort last, rows that share an id are ordered by text hash, and rows equal in both
    count as one occurrence and get the same result.

    Only 96-bit hashes are shuffled to find duplicates. They are aggregated map-side before the shuffle, and very
    frequent windows are salted to spread their occurrences across many tasks.

    Returns:
        For every row: `doc_id`, the remaining `text`, the original `n_lines`, `n_removed`, and `removed`, the
        removed line spans as zero-based `start` (inclusive) and `end` (exclusive).
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    keyed_docs = docs.select(row_key().alias("row"), "doc_id", "text")
    spans = (
        _find_duplicate_windows(_hash_line_windows(keyed_docs, window_size))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("line_no")).alias("starts"))
        .select("row", _merge_spans(F.col("starts"), window_size).alias("removed"))
    )
    with_spans = _with_lines(
        keyed_docs.join(spans, "row", "left").withColumn(
            "removed", F.coalesce("removed", F.array())
        )
    )
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return with_spans.select(
        "doc_id",
        F.when(F.size("removed") > 0, _text_outside_spans())
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        "removed",
    )


def _with_lines(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        df,
        "lines",
        F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array()),
    )


def _hash_line_windows(df: DataFrame, window_size: int) -> DataFrame:
    def hash_window(line_no: Column) -> Column:
        lines = F.slice("lines", line_no + 1, window_size)
        has_content = F.exists(lines, lambda line: line.rlike(r"\S"))
        return F.when(
            has_content,
            F.struct(F.xxhash64(lines).alias("hash"), F.hash(lines).alias("check")),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size("lines") - window_size), hash_window
    )
    return (
        _with_lines(df)
        .filter(F.size("lines") >= window_size)
        .select("row", F.posexplode(windows).alias("line_no", "window"))
        .filter("window IS NOT NULL")
        .select("window.*", F.struct("row", "line_no").alias("place"))
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    keys = ["hash", "check"]
    groups = windows.groupBy(keys).agg(
        F.min("place").alias("first_place"), F.count("*").alias("size")
    )
    matched = salted_join(
        windows,
        materialize(groups.filter("size > 1"), "repeated-windows"),
        keys,
        "place",
    )
    return matched.filter("place <> first_place").select("place.*")


def _merge_spans(starts: Column, window_size: int) -> Column:
    """Merge overlapping and adjacent windows into spans, given their sorted start line numbers."""
    first_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(starts, i - 1) + window_size)
    )
    last_starts = F.filter(
        starts,
        lambda start, i: (i == F.size(starts) - 1)
        | (F.get(starts, i + 1) > start + window_size),
    )
    spans = F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(first, last + window_size),
    )
    return spans.cast("array<struct<start: int, end: int>>")


def _text_outside_spans() -> Column:
    retained_starts = F.array_prepend(F.col("removed.end"), 0)
    retained_ends = F.array_append(F.col("removed.start"), F.size("lines"))
    retained_lines = F.zip_with(
        retained_starts,
        retained_ends,
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    return F.array_join(F.flatten(retained_lines), "\n")

"""Tests that splitting large files for parallel processing does not change any result."""

import random

import pytest

from musterbook.plans.downloads.records import preview, read_files
from musterbook.plans.downloads.validation import account_for_files, summarize
from musterbook.sources.exports import ExportFeed
from musterbook.sources.folder import split_files, read_export_folder
from tests.compare import assert_same_rows
from tests.row_by_row import parse_pipe_delimited
from tests.together import run_cases_concurrently


@pytest.mark.parametrize("lines_per_chunk", [1, 7])
def test_file_splits_respect_record_boundaries(
    spark, tmp_path, settings, lines_per_chunk
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    rng = random.Random(lines_per_chunk)
    # Fuzz input with randomly placed opening, closing and unmatched quotes.
    affixes = [("\n\n", "\n"), ('﻿"', "\r"), ("﻿\n", "\n"), ("", "a")]
    texts = {
        f"{n}.csv": "".join(rng.choices('aé|""\r\n\n', k=3_000)).join(pair)
        for n, pair in enumerate(affixes)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    splits = split_files(
        spark, [str(tmp_path / name) for name in texts], lines_per_chunk
    ).collect()
    for name, text in texts.items():
        header, *records = parse_pipe_delimited(text)
        file_splits = [
            (row.cut, *parse_pipe_delimited(row.content))
            for row in splits
            if row.path.endswith(name)
        ]
        assert (
            len(file_splits) > 20
            and sum(meta.is_first for meta, *_ in file_splits) == 1
        )
        assert all(
            (meta[2:], first) == ((len(records), len(text.encode())), header)
            for meta, first, *_ in file_splits
        )
        indexed_records = [
            pair
            for meta, _, *rows in file_splits
            for pair in enumerate(rows, meta.rows_before)
        ]
        assert sorted(indexed_records) == list(enumerate(records))


def test_splits_stay_small_when_every_chunk_starts_inside_quotes(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("id|name\n" + '1|"two\nlines"\n' * 500)
    splits = split_files(
        spark, [str(tmp_path / "pairs.csv")], lines_per_chunk=10
    ).collect()
    assert [len(parse_pipe_delimited(split.content)) for split in splits] == [6] * 100


def test_split_and_whole_file_reads_give_same_results(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "400"})
    records = [
        f'{n}|"line one\r\nline {n}"' + "|surplus" * (n % 30 == 29) for n in range(100)
    ]
    files = {
        "Factions.csv/part [1] 5%+": "\r\n".join(["﻿id|name", *records]),
        "Source.csv": "\n" * 900
        + "".join(f"{first}|{'wide ' * 90}\n" for first in ("id", 1, 2, 3, 4, 5)),
        "Abilities.csv": "﻿id|name\n" + "1|plain\n" * 100 + '2|"never\nclosed',
        "Stratagems.csv": "id|name" + "\n" * 900,
        "Enhancements.csv": "\r\n" * 500,
        "Last_update.csv": "last_update\n2025-07-09 10:11:12",
    }
    (tmp_path / "Factions.csv").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    whole_df, split_df = (
        read_export_folder(spark, str(tmp_path), 1, whole_file_bytes)
        for whole_file_bytes in (10**6, 100)
    )
    assert whole_df.count() == len(files) and split_df.count() > 2 * len(files)
    transforms = [
        summarize,
        account_for_files,
        preview,
        lambda df: read_files(df, "Factions"),
        lambda df: read_files(df, "Abilities"),
        lambda df: ExportFeed(df).malformed(),
    ]
    for future in run_cases_concurrently(
        lambda fn: assert_same_rows(fn(split_df), fn(whole_df)), transforms
    ).values():
        future.result()

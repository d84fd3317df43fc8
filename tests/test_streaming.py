"""Test that streaming results match batch results regardless of batching, input order, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from musterbook.schema import TABLES
from musterbook.sources.landed import get_landed_schema, read_table_stream
from musterbook.sources.pieces import read_pieces
from musterbook.statements import get_job_sql
from musterbook.storage.store import Store
from musterbook.streaming.exports import (
    import_batch,
    stream_import_exports,
    stream_validate_files,
)
from musterbook.streaming.links import stream_route_orphan_links
from musterbook.streaming.running import run_available_now
from musterbook.streaming.tables import (
    LIVE_DATASHEETS_TABLE,
    build_datasheets_writer,
    stream_replace_keywords,
    stream_upsert_datasheets,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.landing import SCHEMAS, Landing, add_file, read_rows
from tests.row_by_row import RowByRowStore, read_downloaded_snapshots


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink commit and the checkpoint commit."""
    (commits_dir,) = output_dir.glob("streams/*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, streamed",
    [
        (stream_upsert_datasheets, "raw_datasheets"),
        (stream_replace_keywords, "raw_keywords"),
        (stream_route_orphan_links, "raw_links"),
        (stream_validate_files, "export_files"),
    ],
)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(
    spark, messy, tmp_path, job, streamed
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    for table_name in SCHEMAS.keys() - {streamed}:
        add_file(landing_dir, table_name, read_rows(messy, table_name))
    rows = read_rows(messy, streamed)
    random.Random(5).shuffle(rows)
    for batch_index in range(3):
        if batch_index:
            remove_last_checkpoint_commit(output_dir)
        add_file(landing_dir, streamed, rows[batch_index::3])
        result_df = job(spark, str(landing_dir), str(output_dir))
    assert_matches_sql(result_df, get_job_sql(job), messy)


def test_snapshot_with_only_null_keywords_supersedes_older_rows(spark, tmp_path):
    landing = Landing().add("Datasheets", 1, id="u")
    output_dir = str(tmp_path / "output")
    for snapshot_id, keyword, expected in [
        (1, "first", ["first"]),
        (3, None, []),
        (2, "late", []),
        (3, "", [""]),
    ]:
        landing_path = landing.add(
            "Datasheets_keywords", snapshot_id, datasheet_id="u", keyword=keyword
        ).write(tmp_path)
        assert [
            row.keyword
            for row in stream_replace_keywords(
                spark, landing_path, output_dir
            ).collect()
        ] == expected


def test_small_batch_rewrites_only_affected_file(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    landing, store = Landing(), Store(spark)
    for i in range(400):
        landing.add("Datasheets", 1, id=f"{i:03}")
    landing.write(tmp_path)
    landing_path = landing.add("Datasheets", 2, id="123", name="changed").write(
        tmp_path
    )
    stream_df = read_table_stream(
        spark,
        landing_path,
        "raw_datasheets",
        get_landed_schema("raw_datasheets"),
        maxFilesPerTrigger="1",
    )
    run_available_now(build_datasheets_writer(stream_df, store))
    before_df, after_df = (
        store.at(commit_number).read(LIVE_DATASHEETS_TABLE)
        for commit_number in store.history()[-2:]
    )
    assert (
        len(before_df.inputFiles()) == 8
        and len(set(before_df.inputFiles()) - set(after_df.inputFiles())) == 1
    )
    assert (
        after_df.count() == 400
        and after_df.select("date_imported").distinct().count() == 1
    )


def test_exports_are_imported_exactly_once_after_stream_crash(
    spark, messy, tmp_path, monkeypatch
):
    pieces = read_rows(messy, "export_files")
    store = Store(spark)
    add_file(
        tmp_path, "export_files", [piece for piece in pieces if piece["export_id"] <= 3]
    )
    original_publish = Store.publish

    def publish_and_crash(self, draft):
        original_publish(self, draft)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_and_crash)
        stream_import_exports(spark, str(tmp_path), store.root)
    add_file(
        tmp_path, "export_files", [piece for piece in pieces if piece["export_id"] > 3]
    )
    result_df = stream_import_exports(spark, str(tmp_path), store.root)

    reference_store = RowByRowStore()
    reference_store.import_all(read_downloaded_snapshots(messy))
    snapshot_ids_by_file = {
        table.file_name: [row["inserted_in"] for row in reference_store.rows(table)]
        for table in TABLES
    }
    expected_stats = [
        (name, len(ids), min(ids, default=None), max(ids, default=None))
        for name, ids in snapshot_ids_by_file.items()
    ]
    assert_same_rows(result_df, expected_stats)
    import_batch(store, read_pieces(spark, messy))
    assert store.history() == [1, 2]


def test_stream_without_exports_produces_empty_tables(spark, empty):
    assert_same_rows(
        stream_import_exports(spark, empty),
        [(table.file_name, 0, None, None) for table in TABLES],
    )

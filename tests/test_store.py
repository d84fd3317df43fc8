import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from musterbook.schema import UnknownTableError
from musterbook.storage.files import Folder
from musterbook.storage.scratch import materialize, new_scratch_path, get_shared_folder
from musterbook.storage.store import ConcurrentWriteError, Store
from tests.compare import assert_same_rows
from tests.together import run_cases_concurrently


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store with the numbers 0 to 39 in four files."""
    store = Store(spark, str(tmp_path / "a store"))
    draft = store.begin()
    draft.append("numbers", spark.range(40, numPartitions=4))
    store.publish(draft)
    return store


def test_draft_is_not_visible_until_published(spark, store):
    draft = store.begin()
    draft.replace("numbers", spark.range(2))
    draft.append("others", spark.range(3))
    assert draft.read("numbers").count() == 2
    assert store.current().read("numbers").count() == 40
    with pytest.raises(UnknownTableError):
        store.current().read("others")
    store.publish(draft)
    assert [store.current().read(name).count() for name in ("numbers", "others")] == [
        2,
        3,
    ]


def test_reader_is_isolated_from_later_commits(store):
    original_df = store.current().read("numbers")
    draft = store.begin()
    draft.clear("numbers")
    store.publish(draft)
    assert original_df.count() == store.at(1).read("numbers").count() == 40
    assert store.current().read("numbers").count() == 0


def test_publishing_stale_draft_raises_concurrent_write_error(store):
    first_draft = store.begin()
    second_draft = store.begin()
    second_draft.clear("numbers")
    store.publish(first_draft)
    with pytest.raises(ConcurrentWriteError):
        store.publish(second_draft)
    assert store.history() == [1, 2] and store.current().read("numbers").count() == 40


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in map(str, range(10)):
        futures = run_cases_concurrently(
            lambda writer: folder.create_text(name, writer), "abcdef"
        )
        (successful_writer,) = [
            writer for writer, future in futures.items() if future.exception() is None
        ]
        assert folder.read_text(name) == successful_writer
    assert len(folder.names()) == 10


def test_rewrite_preserves_unaffected_files(spark, store):
    draft = store.begin()
    match_counts = draft.count_matches("numbers", spark.range(12, 15))
    assert list(match_counts.values()) == [3]
    draft.rewrite(
        "numbers", match_counts, lambda df: df.filter("id NOT BETWEEN 12 AND 14")
    )
    rewritten_df = store.publish(draft).read("numbers")
    assert_same_rows(rewritten_df, [(n,) for n in range(40) if not 12 <= n <= 14])
    assert (
        len(
            set(rewritten_df.inputFiles())
            & set(store.at(1).read("numbers").inputFiles())
        )
        == 3
    )


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    backup_df = (
        Store(spark, str(shutil.copytree(store.root, tmp_path / "backup")))
        .current()
        .read("numbers")
    )
    assert backup_df.count() == 40 and all(
        "/backup/" in file for file in backup_df.inputFiles()
    )


def test_materialize_does_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(AnalysisException):
        materialize(spark.range(1), "numbers", str(tmp_path))
    assert (tmp_path / "precious").read_text() == "keep me"


def test_scratch_path_is_under_shared_folder(spark):
    assert get_shared_folder(spark) in new_scratch_path(spark, "anything")


def test_temporary_subfolder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with Folder(spark, str(tmp_path)).temporary_subfolder("work") as folder:
        assert materialize(spark.range(3), "numbers", f"{folder}/numbers").count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["precious"]


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

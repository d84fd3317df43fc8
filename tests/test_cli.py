"""End-to-end CLI tests, from raw export files to query results."""

from pathlib import Path

import pytest

from musterbook import cli
from musterbook.schema import TABLES
from musterbook.storage.store import Store
from tests.compare import assert_same_rows
from tests.landing import Landing

FILES = {
    "Last_update.csv": "\ufefflast_update|\r\n2025-07-09 10:11:12|\r\n",
    "Factions.csv": "id|name|link\nUN|Everyone|\n",
    "Datasheets.csv/part-1": "id|name|faction_id\n1|Outdated|\n2|Éclaireurs|UN\n",
    "Datasheets.csv/part-2": 'name|id|faction_id\n"Pike|men"|1|\nToo|many|fields|here\n',
}


def write_export(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_import_query_delete_and_reset(spark, tmp_path, capsys):
    export_path = write_export(tmp_path / "export", FILES)
    store = Store(spark, str(tmp_path / "store"))
    assert [cli.main(["import", export_path, store.root]) for _ in range(2)] == [0, 0]
    assert store.history() == [1] and "datasheets: 2" in capsys.readouterr().out

    query = "SELECT d.name FROM Datasheets d JOIN Factions f ON d.faction_id = f.id WHERE f.name = 'Everyone'"
    assert (
        cli.main(["sql", store.root, query, "--output", str(tmp_path / "answer")]) == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "answer")), [("Pike|men",), ("Éclaireurs",)]
    )
    assert (
        cli.main(["run", "datasheets_by_faction", store.root, "faction=Everyone"]) == 0
    )
    assert "Pike|men" in capsys.readouterr().out

    (tmp_path / "ids").write_text("2\n\n9\n")
    assert (
        cli.main(["delete", store.root, "datasheets", "id", str(tmp_path / "ids")]) == 0
    )
    assert "rows_deleted: 1" in capsys.readouterr().out
    assert cli.main(["import", export_path, store.root, "--force"]) == 0
    assert "datasheets: 2" in capsys.readouterr().out
    assert cli.main(["purge", store.root, str(tmp_path / "ids")]) == 0
    assert "Datasheets: 1" in capsys.readouterr().out
    assert cli.main(["index", store.root, "Datasheets", "role"]) == 0
    assert cli.main(["backup", store.root, str(tmp_path / "backup")]) == 0
    assert cli.main(["reset", store.root]) == 0
    assert store.current().read("Datasheets").isEmpty()
    assert cli.main(["restore", store.root, str(tmp_path / "backup")]) == 0
    assert store.current().read("Datasheets").count() == 1


def test_failures_exit_with_code_one_and_commit_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    unversioned_path = write_export(
        tmp_path / "unversioned", FILES | {"Last_update.csv": "last_update\n"}
    )
    assert cli.main(["import", unversioned_path, store.root]) == 1
    assert (
        cli.main(
            [
                "import",
                write_export(tmp_path / "sourceless", FILES),
                store.root,
                "--strict",
            ]
        )
        == 1
    )
    assert cli.main(["import", str(tmp_path / "nowhere"), store.root]) == 1
    assert cli.main(["run", "no_such_job", store.root]) == 1
    assert store.history() == []


def test_validation_passes_with_warnings_and_fails_on_missing_file(tmp_path, capsys):
    headers = {
        table.file_name: "|".join(field.header for field in table.fields)
        for table in TABLES
    }
    complete_files = {name: f"{header}\n1" for name, header in headers.items()}
    cases = [("pass", complete_files, 0), ("warn", headers, 0), ("fail", FILES, 1)]
    for verdict, files, exit_code in cases:
        assert (
            cli.main(["validate", write_export(tmp_path / verdict, files), "--preview"])
            == exit_code
        )
        stdout = capsys.readouterr().out
        assert f"verdict: {verdict}" in stdout
    assert (
        "the export does not have this file" in stdout and "missing_columns" in stdout
    )


def test_export_id_selects_one_export_from_export_files_table(messy, tmp_path, capsys):
    table_path = f"{messy}/export_files.parquet"
    assert cli.main(["validate", table_path, "--export-id", "3"]) == 1
    assert "last_update: 2025-03-01 00:00:00" in capsys.readouterr().out
    assert cli.main(["import", table_path, str(tmp_path), "--export-id", "4"]) == 1
    assert "decision: fail" in capsys.readouterr().out


def test_jobs_are_listed_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "load_factions: Upsert the armies." in capsys.readouterr().out


def test_validation_lists_every_file_with_failures_first(spark, tmp_path, capsys):
    landing = Landing()
    for faction_id in range(250):
        landing.piece(1, "Factions.csv", f"id|name|link|colour\n{faction_id}|n|l|red")
    table_path = f"{landing.piece(1, 'Source.csv', None, 503).write(tmp_path)}/export_files.parquet"
    assert cli.main(["validate", table_path, "--preview"]) == 1
    lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    findings = [line[2] for line in lines if len(line) == 4]
    assert (
        findings
        == ["finding"] + ["failed"] * 18 + ["extra_columns"] * 250 + ["readable"] * 250
    )
    assert ["Source.csv", "251", "failed", "HTTP status 503"] in lines
    assert ["Factions.csv", "1", "readable", "1 rows, 29 bytes"] in lines
    assert sum(line[-1] == "red" for line in lines) == 250

    assert (
        cli.main(
            ["validate", table_path, "--preview", "--output", str(tmp_path / "out")]
        )
        == 1
    )
    assert [
        spark.read.parquet(str(tmp_path / "out" / name)).count()
        for name in ("findings", "preview")
    ] == [518, 1000]


def test_forced_import_is_atomic(spark, tmp_path, capsys):
    def write_monthly_export(month: int) -> str:
        files = {
            "Last_update.csv": f"last_update\n2025-{month}-1 0:0:0",
            "Factions.csv": f"id|link\nA|{month}",
        }
        return write_export(tmp_path / str(month), files)

    store = Store(spark)
    assert (
        cli.main(["import", write_monthly_export(2), store.root, "--export-id", "2"])
        == 0
    )
    assert (
        cli.main(["import", write_monthly_export(3), store.root, "--force", "--strict"])
        == 1
    )
    assert cli.main(["import", write_monthly_export(1), store.root]) == 0
    assert store.history() == [1] and "decision: skip" in capsys.readouterr().out

    assert (
        cli.main(
            [
                "import",
                write_monthly_export(1),
                store.root,
                "--force",
                "--export-id",
                "1",
            ]
        )
        == 0
    )
    assert (
        store.history() == [1, 2]
        and "last_update: 2025-01-01" in capsys.readouterr().out
    )
    assert_same_rows(store.current().read("Factions", "link"), [("1",)])

"""Command-line interface: `python -m musterbook COMMAND ...`. Exits with 0 on success and 1 on failure."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import getdoc, signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from musterbook.jobs import discover_jobs
from musterbook.plans.catalog.access import create_views, open_catalog
from musterbook.plans.downloads.records import preview
from musterbook.plans.downloads.validation import account_for_files, summarize
from musterbook.plans.importing.figures import closing_summary
from musterbook.plans.importing.gate import FAIL, LOAD, SKIP, decide_all
from musterbook.plans.importing.importer import import_feed, with_declared_tables
from musterbook.plans.importing.strict import import_feed_strictly
from musterbook.plans.loading.table_loads import loaded_through
from musterbook.plans.maintenance.backup import create_backup, restore
from musterbook.plans.maintenance.delete import delete_by_ids, purge_datasheets
from musterbook.plans.maintenance.index import build_indexes
from musterbook.plans.maintenance.reset import reset
from musterbook.schema import VERSION_HISTORY, UnknownTableError
from musterbook.session import build_session
from musterbook.sources.exports import ExportFeed
from musterbook.sources.folder import read_export_folder
from musterbook.sources.pieces import PIECE_SCHEMA
from musterbook.storage.scratch import write_parquet
from musterbook.storage.store import ConcurrentWriteError, Store

log = logging.getLogger(__name__)

_TSV_ESCAPES = str.maketrans({"\t": r"\t", "\n": r"\n", "\r": r"\r"})
_VERSION_FILE = VERSION_HISTORY.file_name
_ARGUMENT_HELP = {
    "export": "a folder of files, or a .parquet table of downloaded pieces",
    "store": "the root folder of the store",
    "backup": "the folder of the backup",
    "path": "a landing folder or the root folder of a store",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (
        AnalysisException,
        ConcurrentWriteError,
        UnknownTableError,
        ValueError,
    ) as error:
        log.error("%s", error)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="musterbook", description="Import, check and query catalog exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=_ARGUMENT_HELP.get(positional))
        return subparser

    add_command("reset", _reset, "store")
    validate_cmd = add_command("validate", _validate, "export")
    validate_cmd.add_argument(
        "--export-id",
        type=int,
        default=1,
        help="which export of a table of pieces to test",
    )
    validate_cmd.add_argument(
        "--preview", action="store_true", help="show the first records of each file"
    )
    validate_cmd.add_argument(
        "--output", help="write the findings and the preview under this folder instead"
    )
    import_cmd = add_command("import", _import, "export", "store")
    import_cmd.add_argument(
        "--export-id",
        type=int,
        help="its number; by default the one after the last loaded",
    )
    import_cmd.add_argument(
        "--force",
        action="store_true",
        help="load it whatever its version; the history restarts",
    )
    import_cmd.add_argument(
        "--strict",
        action="store_true",
        help="refuse an export that breaks a constraint",
    )
    add_command("delete", _delete, "store", "table", "column", "id_file")
    add_command("purge", _purge, "store", "id_file")
    add_command("index", _index, "store", "table").add_argument("columns", nargs="*")
    add_command("backup", _backup, "store", "backup")
    add_command("restore", _restore, "store", "backup")
    add_command("jobs", _list_jobs)
    run_cmd = add_command("run", _run_job, "job", "path")
    run_cmd.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="numbers and lists are written as JSON",
    )
    for query_cmd in (run_cmd, add_command("sql", _run_sql, "path", "statement")):
        query_cmd.add_argument(
            "--output",
            help="write the result to this new folder instead of printing it",
        )
    return parser


def _reset(options: Namespace) -> None:
    """Create the 19 empty tables in a store, dropping any existing data."""
    reset(Store(build_session(), options.store))


def _validate(options: Namespace) -> int:
    """Validate the files of one export. Fails if any file fails validation; warnings are allowed."""
    pieces_df = _pieces(build_session(), options.export, options.export_id)
    if options.preview:
        preview_df = preview(pieces_df).orderBy(
            "file_name", "file_id", "row_no", "field_no"
        )
        _output_result(preview_df, options.output and f"{options.output}/preview")
    _output_result(
        account_for_files(pieces_df).drop("export_id"),
        options.output and f"{options.output}/findings",
    )
    summary = summarize(pieces_df).drop("export_id").first()
    if summary is None:
        raise ValueError(f"there are no files in {options.export}")
    _print_fields(summary.asDict())
    return int(summary.verdict == "fail")


def _import(options: Namespace) -> int:
    """Import one export, unless the store already has its version."""
    store = Store(build_session(), options.store)
    export_id = options.export_id
    if export_id is None:
        export_id = (loaded_through(store.current(), VERSION_HISTORY) or 0) + 1
    # Check the version file first to avoid reading the rest of an export that will not be loaded.
    version_feed = ExportFeed(
        _pieces(store.spark, options.export, export_id, only_version=True)
    )
    decision = decide_all(None if options.force else store.current(), version_feed).get(
        export_id, FAIL
    )
    if decision == LOAD:
        feed = ExportFeed(_pieces(store.spark, options.export, export_id))
        import_fn = import_feed_strictly if options.strict else import_feed
        decision = import_fn(store, feed, force=options.force).decisions[export_id]
    _print_fields({"export_id": export_id, "decision": decision})
    if decision not in (LOAD, SKIP):
        log.error(
            "nothing was imported: the export %s",
            "has no version" if decision == FAIL else "was refused",
        )
        return 1
    _print_fields(closing_summary(with_declared_tables(store)).first().asDict())
    return 0


def _pieces(
    spark: SparkSession, export: str, export_id: int, only_version: bool = False
) -> DataFrame:
    """Read an export from a folder or Parquet table. `only_version` limits a folder read to the version file."""
    if export.rstrip("/").endswith(".parquet"):
        return (
            spark.read.schema(PIECE_SCHEMA)
            .parquet(export)
            .filter(f"export_id = {export_id}")
        )
    return read_export_folder(
        spark, f"{export}/{_VERSION_FILE}" if only_version else export, export_id
    )


def _delete(options: Namespace) -> None:
    """Delete the rows of a table whose column matches an id listed in a text file (one id per line)."""
    store = Store(build_session(), options.store)
    deleted_count = delete_by_ids(
        store, options.table, options.column, _ids(store.spark, options.id_file)
    )
    _print_fields({"rows_deleted": deleted_count})


def _purge(options: Namespace) -> None:
    """Delete the datasheets listed in a text file (one id per line), cascading to all their child rows."""
    store = Store(build_session(), options.store)
    _print_fields(purge_datasheets(store, _ids(store.spark, options.id_file)))


def _ids(spark: SparkSession, id_file: str) -> DataFrame:
    return spark.read.text(id_file).filter("value <> ''")


def _index(options: Namespace) -> None:
    """Index a table on additional columns, besides its declared indexes. Later writes keep the indexes up to date."""
    build_indexes(Store(build_session(), options.store), options.table, options.columns)


def _backup(options: Namespace) -> None:
    """Copy the current state of a store to a self-contained backup folder."""
    create_backup(Store(build_session(), options.store), options.backup)


def _restore(options: Namespace) -> None:
    """Restore all tables of a new or existing store from a backup. Changes nothing if the backup is incomplete."""
    restore(Store(build_session(), options.store), options.backup)


def _list_jobs(_: Namespace) -> None:
    """List the jobs available to `run`."""
    _print_fields(
        {
            name: getdoc(job).splitlines()[0]
            for name, job in sorted(discover_jobs().items())
        }
    )


def _run_job(options: Namespace) -> None:
    """Run a job on a landing folder or, if it only reads the catalog, on a store."""
    job = discover_jobs().get(options.job)
    if job is None:
        raise ValueError(f"there is no job named {options.job!r}")
    job_params, kwargs = signature(job).parameters, {}
    for name, _, raw_value in (
        parameter.partition("=") for parameter in options.parameters
    ):
        if name not in list(job_params)[2:]:
            raise ValueError(f"{options.job} has no parameter {name!r}")
        kwargs[name] = (
            raw_value
            if job_params[name].annotation == str | None
            else json.loads(raw_value)
        )
    _output_result(job(build_session(), options.path, **kwargs), options.output)


def _run_sql(options: Namespace) -> None:
    """Run a Spark SQL query against the 19 tables of a store or a landing folder."""
    spark = build_session()
    create_views(open_catalog(spark, options.path))
    _output_result(spark.sql(options.statement), options.output)


def _output_result(result_df: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(result_df, output)
    else:
        _print_rows(result_df)


def _print_rows(rows: DataFrame) -> None:
    """Print all rows as TSV, fetching one partition at a time to the driver."""
    print(*rows.columns, sep="\t")
    for row in rows.toLocalIterator():
        print(
            *(
                "NULL" if value is None else str(value).translate(_TSV_ESCAPES)
                for value in row
            ),
            sep="\t",
        )


def _print_fields(fields: dict) -> None:
    for name, value in fields.items():
        print(f"{name}: {value}")

"""Import downloaded files into the store at `store_path`, which defaults to a new store in scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.plans.importing.figures import as_text_rows
from musterbook.plans.importing.gate import decide_all, due
from musterbook.plans.importing.importer import import_feed, with_declared_tables
from musterbook.plans.loading.parents import get_parent_tables, get_known_ids
from musterbook.plans.loading.report import reconcile_row_counts, report_to_df
from musterbook.plans.loading.table_loads import load_table
from musterbook.schema import TABLES, table_named
from musterbook.sources.exports import ExportFeed
from musterbook.sources.pieces import read_pieces
from musterbook.storage.store import Store


def import_export_files(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Import downloaded exports into the 19 tables and return the full store contents as text rows.

    Exports that are not newer are never parsed. Records with more fields than their header are written to
    the store's `quarantined_records` table. Processed and skipped row counts are recorded in the commit.
    """
    store = Store(spark, store_path)
    import_feed(store, ExportFeed(read_pieces(spark, path)))
    return as_text_rows(with_declared_tables(store))


def export_load_report(spark: SparkSession, path: str) -> DataFrame:
    """Dry-run an import of the downloaded exports into an empty store and report loaded and skipped row counts."""
    feed = ExportFeed(read_pieces(spark, path))
    export_ids = due(decide_all(None, feed))
    accepted_feed = feed.only(export_ids)
    report = reconcile_row_counts(
        accepted_feed,
        export_ids,
        TABLES,
        get_known_ids(accepted_feed, get_parent_tables(TABLES)),
    )
    return report_to_df(spark, report).withColumnRenamed("snapshot_id", "export_id")


def upsert_sent_columns(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the datasheets of all downloaded exports, without a version check.

    If a piece's header omits a text column, the stored values are kept, so temporarily dropping a column
    upstream does not erase its data. `inserted_in` and `updated_in` are an id's first and last export.
    """
    table = table_named("Datasheets")
    pieces = read_pieces(spark, path).filter(F.col("file_name") == table.file_name)
    commit = load_table(Store(spark, store_path), ExportFeed(pieces), table)
    return commit.read(
        table.name,
        "id",
        "name",
        "faction_id",
        "legend",
        "role",
        "virtual",
        "link",
        *table.lineage
    )

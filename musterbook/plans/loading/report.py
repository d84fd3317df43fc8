"""Load reports: counts of the rows read, loaded and skipped. Each load commit stores its own report.

A report has one line per snapshot and file. `rows_read` is the sum of `rows_loaded`, the four violation counts in
`VIOLATION_EXPRS` and the `over_long` records. `failed_pieces` counts the pieces that could not be read at all, with
the causes in `failures`. Only key columns are read, and the counts come from aggregations rather than from
task metrics, so they stay exact when tasks are retried.
"""

import logging
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.operators.frames import create_literal_df, union_all
from musterbook.operators.partitions import repartition_by_row_count
from musterbook.plans.loading.screening import (
    KeyEntries,
    extract_key_entries,
    key_parts,
    validate_entry_batch,
)
from musterbook.schema import FILE_NAMES, Table
from musterbook.sources.feed import Feed, ParseLoss, make_single_file_scan, union_scans
from musterbook.storage.store import Commit

log = logging.getLogger(__name__)

LoadReport = list[dict]

# Counts of skipped rows by violated constraint: the two foreign keys, non-null keys and primary key uniqueness.
VIOLATION_EXPRS = {
    "unknown_datasheets": "sum(IF(reason = 'unknown_datasheet', copies, 0))",
    "unknown_targets": "sum(IF(reason = 'unknown_target', copies, 0))",
    "null_keys": "sum(IF(reason = 'null_key', copies, 0))",
    "duplicates": "sum(IF(reason IS NULL, copies - 1, 0))",
}
_COUNT_EXPRS = {
    "rows_read": "sum(copies)",
    **VIOLATION_EXPRS,
    "rows_loaded": "count_if(reason IS NULL)",
}


def count_rows(
    feed: Feed,
    snapshot_ids: Collection[int],
    tables: Sequence[Table],
    known: DataFrame | None,
    total: int = 0,
) -> LoadReport:
    """Count the loaded and skipped rows of `tables` in each of the feed's `snapshot_ids`.

    `total` is the input row count, used to size partitions. If omitted, computing it takes an extra pass.
    """
    entries = extract_key_entries(feed.scans(tables))
    totals_df = _aggregate_counts(
        _count_rows_per_key(entries, known, total or entries.total()),
        "snapshot_id",
        "file_no",
    )
    return _collect_report_lines(feed, totals_df, sorted(snapshot_ids), tables)


def reconcile_row_counts(
    feed: Feed,
    snapshot_ids: Collection[int],
    tables: Sequence[Table],
    known: DataFrame,
    base_commit: Commit | None = None,
    total: int = 0,
) -> LoadReport:
    """Return the `count_rows` report plus each snapshot's effect on the tables, starting from `base_commit`.

    `rows_deleted` counts the stored child rows that the snapshot replaces; `rows_stored` is the resulting table size.
    Computing these takes two more shuffles of the keys.
    """
    stored_scans = [
        make_single_file_scan(base_commit.read(table.name), table)
        for table in tables
        if base_commit and base_commit.holds(table.name)
    ]
    stored_keys_df = (
        union_scans(stored_scans, key_parts).selectExpr("*", "1 AS copies")
        if stored_scans
        else None
    )
    entries = extract_key_entries(feed.scans(tables))
    incoming_count = total or entries.total()
    stored_count = stored_keys_df.count() if stored_scans else 0
    # Treat the stored rows as an initial snapshot with a null id.
    owner_counts_df = _aggregate_counts(
        union_all(
            [_count_rows_per_key(entries, known, incoming_count), stored_keys_df]
        ),
        "file_no",
        "owner",
        "snapshot_id",
    )
    # Each snapshot replaces the rows previously loaded for an owner. An owner has at most one row per snapshot here.
    owner_window = Window.partitionBy(
        "owner", "file_no", F.expr("unknown_datasheets = 0")
    ).orderBy("snapshot_id")
    totals_df = (
        repartition_by_row_count(
            owner_counts_df, incoming_count + stored_count, "file_no", "owner"
        )
        .withColumn("displaced", F.lag("rows_loaded", default=0).over(owner_window))
        .groupBy("snapshot_id", "file_no")
        .agg(
            *[
                F.expr(f"sum({column}) AS {column}")
                for column in (*_COUNT_EXPRS, "displaced")
            ]
        )
    )
    child_files = {table.file_name for table in tables if table.is_child}
    table_sizes, report = Counter(), []
    for line in _collect_report_lines(
        feed, totals_df, [None, *sorted(snapshot_ids)], tables
    ):
        file_name = line["file_name"]
        replaced_count = line.pop("displaced")
        table_sizes[file_name] += line["rows_loaded"] - replaced_count
        if line["snapshot_id"] is not None:
            deleted_count = replaced_count if file_name in child_files else 0
            report.append(
                line
                | {"rows_deleted": deleted_count, "rows_stored": table_sizes[file_name]}
            )
    return report


def _count_rows_per_key(
    entries: KeyEntries, known: DataFrame | None, total: int
) -> DataFrame:
    group_columns = ["file_no", "snapshot_id", "owner", "key_rest", "reason"]
    validated_df = repartition_by_row_count(
        validate_entry_batch(entries, known, total), total, *group_columns
    )
    return validated_df.groupBy(*group_columns).agg(F.expr("count(*) AS copies"))


def _aggregate_counts(key_counts_df: DataFrame, *group_columns: str) -> DataFrame:
    return key_counts_df.groupBy(*group_columns).agg(
        *[F.expr(f"{sql} AS {name}") for name, sql in _COUNT_EXPRS.items()]
    )


def _collect_report_lines(
    feed: Feed,
    totals_df: DataFrame,
    snapshot_ids: Sequence[int | None],
    tables: Sequence[Table],
) -> LoadReport:
    """Collect the totals and parse losses per snapshot and file, in the given order. Missing counts default to zero."""
    count_columns = [
        column
        for column in totals_df.columns
        if column not in ("snapshot_id", "file_no")
    ]
    totals = {
        (FILE_NAMES[row.file_no], row.snapshot_id): row for row in totals_df.collect()
    }
    parse_losses = feed.losses()

    def build_line(file_name: str, snapshot_id: int | None) -> dict:
        row = totals.get((file_name, snapshot_id))
        parse_loss = parse_losses.get((file_name, snapshot_id), ParseLoss())
        counts = {column: row[column] if row else 0 for column in count_columns}
        counts["rows_read"] += parse_loss.over_long
        return (
            {"snapshot_id": snapshot_id, "file_name": file_name}
            | counts
            | parse_loss._asdict()
        )

    return [
        build_line(table.file_name, snapshot_id)
        for snapshot_id in snapshot_ids
        for table in tables
    ]


def log_report(report: LoadReport) -> None:
    for line in report:
        prefix = f"snapshot {line['snapshot_id']}, {line['file_name']}"
        if line["failed_pieces"]:
            causes = "; ".join(line["failures"])
            log.warning(
                "%s: the rows of %d failed piece(s) are lacking: %s",
                prefix,
                line["failed_pieces"],
                causes,
            )
        if not line["rows_read"]:
            log.warning(
                "%s: the file is missing or empty, so its table stays as it is", prefix
            )
            continue
        log.info(
            "%s: processed %d of %d rows",
            prefix,
            line["rows_loaded"],
            line["rows_read"],
        )
        if line["over_long"]:
            log.warning(
                "%s: skipped %d record(s) with more fields than the header",
                prefix,
                line["over_long"],
            )
        if violations := {kind: line[kind] for kind in VIOLATION_EXPRS if line[kind]}:
            log.warning(
                "%s: skipped rows that violate constraints: %s", prefix, violations
            )


def report_to_df(spark: SparkSession, report: LoadReport) -> DataFrame:
    """Convert a report's counts to a DataFrame. `rows_deleted` and `rows_stored` are null unless it was reconciled."""
    count_columns = (
        *_COUNT_EXPRS,
        "rows_deleted",
        "rows_stored",
        "over_long",
        "failed_pieces",
    )
    counts_ddl = ", ".join(f"{column}: bigint" for column in count_columns)
    return create_literal_df(
        spark, report, f"snapshot_id: bigint, file_name: string, {counts_ddl}"
    )

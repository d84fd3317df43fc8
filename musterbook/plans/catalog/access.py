"""Read access to the catalog."""

from collections.abc import Callable, Collection, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators.joins import skew_join
from musterbook.operators.merge import deduplicate_keep_last
from musterbook.operators.partitions import repartition_by_row_count
from musterbook.plans.loading.merging import DELIVERY_ORDER, merge_snapshots
from musterbook.plans.loading.parents import (
    get_parent_tables,
    get_known_ids,
    flag_known_parents,
)
from musterbook.plans.loading.screening import (
    FILE_NAME_EXPR,
    KeyEntries,
    extract_key_entries,
    validate_entries,
)
from musterbook.schema import CHILD_TABLES, TABLES, Table, table_named
from musterbook.sources.feed import Feed, make_single_file_scan, union_scans
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Store

# Given a table, returns the SQL expression for each output column of a multi-table union.
ColumnSelector = Callable[[Table], dict[str, str]]


class Catalog(Protocol):
    """Read interface for the declared tables, implemented by store commits and `ReplayCatalog`."""

    def read(self, table_name: str, *columns: str) -> DataFrame: ...

    def lookup(
        self, table_name: str, column: str, values: Collection, *columns: str
    ) -> DataFrame: ...


class ReplayCatalog:
    """A catalog that lazily computes the result of merging a whole feed into an empty store, without writing one."""

    def __init__(self, feed: Feed):
        self._feed = feed
        self._known: dict[tuple[Table, ...], DataFrame] = {}

    def read(self, table_name: str, *columns: str) -> DataFrame:
        """Read a table. If `columns` are given, all others are pruned from scans and shuffles."""
        return self._merged(table_name, columns, lambda df: df)

    def lookup(
        self, table_name: str, column: str, values: Collection, *columns: str
    ) -> DataFrame:
        """Return rows whose `column` is in `values`. A filter on the first key column is applied before the merge."""
        predicate = F.col(column).isin(list(values))
        if column == table_named(table_name).key[0]:
            return self._merged(table_name, columns, lambda df: df.filter(predicate))
        return self.read(table_name).filter(predicate).select(*columns or "*")

    def row_counts(self) -> DataFrame:
        """Return `row_count` per non-empty `file_name`, counting only the latest snapshot of each first key value."""
        known_ids_df = materialize(self._known_ids(TABLES), "known")
        parents_df, plain_children_df, linking_children_df = extract_key_entries(
            self._feed.scans(TABLES)
        )
        # The owner check is deferred, so all rows without a target use the same validation and can share a shuffle.
        entries = KeyEntries(
            None, parents_df.unionByName(plain_children_df), linking_children_df
        )
        latest_counts_df = (
            validate_entries(
                _get_latest_entries(entries, keys_only=True),
                known_ids_df,
                check_owners=False,
            )
            .groupBy("file_no", "owner", "snapshot_id")
            .agg(F.expr("count(DISTINCT IF(reason IS NULL, key_rest, NULL)) AS loaded"))
            .groupBy("file_no", "owner")
            .agg(
                F.expr("max_by(loaded, snapshot_id) AS loaded"),
                F.expr("max(snapshot_id) AS snapshot_id"),
            )
            .withColumn("file_name", F.expr(FILE_NAME_EXPR))
        )
        parent_file = f"IF(file_name IN {tuple(table.file_name for table in CHILD_TABLES)}, 'Datasheets.csv', NULL)"
        valid_df = flag_known_parents(
            latest_counts_df, known_ids_df, "owner", parent_file, "is_known"
        ).filter("is_known")
        return valid_df.groupBy("file_name").agg(F.expr("sum(loaded) AS row_count"))

    def stacked(self, tables: Sequence[Table], selector: ColumnSelector) -> DataFrame:
        """Union `file_name` and the selected columns of several tables, using a single shared merge."""
        delivery_key = ["owner", "file_no", "snapshot_id"]
        output_cols = list(selector(tables[0]))
        validated_df = validate_entries(
            _get_latest_entries(
                extract_key_entries(self._feed.scans(tables), selector)
            ),
            self._known_ids(tables),
        )
        entries_df = validated_df.select(
            *delivery_key, "key_rest", "reason", "row_id", *output_cols
        )
        deduped_df = materialize(
            deduplicate_keep_last(
                entries_df, [*delivery_key, "key_rest", "reason"], ["row_id"]
            ),
            "entries",
        )
        latest_snapshots_df = deduped_df.groupBy("owner", "file_no").agg(
            F.expr("max(snapshot_id) AS snapshot_id")
        )
        current_df = skew_join(
            deduped_df.filter("reason IS NULL"),
            latest_snapshots_df,
            delivery_key,
            "semi",
        )
        return current_df.selectExpr(f"{FILE_NAME_EXPR} AS file_name", *output_cols)

    def _merged(
        self,
        table_name: str,
        columns: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        table = (
            table_named(table_name).only(columns)
            if columns
            else table_named(table_name)
        )
        merged_df = merge_snapshots(
            table, prefilter(self._feed.rows(table)), self._known_ids([table])
        )
        return merged_df.select(*(columns or table.columns + table.lineage))

    def _known_ids(self, tables: Sequence[Table]) -> DataFrame | None:
        parent_tables = tuple(get_parent_tables(tables))
        if parent_tables and parent_tables not in self._known:
            self._known[parent_tables] = get_known_ids(self._feed, parent_tables)
        return self._known.get(parent_tables)


def _get_latest_entries(entries: KeyEntries, keys_only: bool = False) -> KeyEntries:
    """Return the latest entry per key and target, without `file_name`, using partitions of bounded size.

    Known parent IDs are never removed, so an earlier entry is never loaded when the latest one is rejected.
    With `keys_only`, only the key, target and `snapshot_id` are retained, which avoids a sort.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        key_cols = [
            name
            for name in ("owner", "key_rest", "file_no", "target", "target_file")
            if name in df.columns
        ]
        partitioned_df = repartition_by_row_count(
            df.drop("file_name"), df.count(), *key_cols
        )
        if keys_only:
            return partitioned_df.groupBy(*key_cols).agg(
                F.expr("max(snapshot_id) AS snapshot_id")
            )
        return deduplicate_keep_last(partitioned_df, key_cols, DELIVERY_ORDER)

    return KeyEntries(*(None if df is None else deduplicate(df) for df in entries))


def open_catalog(spark: SparkSession, path: str) -> Catalog:
    """Return the latest commit if `path` is a store, otherwise a replay of all snapshots landed there."""
    commit = Store(spark, path).current()
    return commit if commit.number else ReplayCatalog(LandedFeed(spark, path))


def stacked(
    catalog: Catalog, tables: Sequence[Table], selector: ColumnSelector
) -> DataFrame:
    """Union several tables into a common schema of `file_name` and the selected columns."""
    if isinstance(catalog, ReplayCatalog):
        return catalog.stacked(tables, selector)
    return union_scans(
        [make_single_file_scan(catalog.read(table.name), table) for table in tables],
        selector,
    )


def row_counts(catalog: Catalog) -> DataFrame:
    """Return `row_count` per `file_name`. Empty tables may be omitted."""
    if isinstance(catalog, ReplayCatalog):
        return catalog.row_counts()
    return (
        stacked(catalog, TABLES, lambda table: {})
        .groupBy("file_name")
        .agg(F.expr("count(*) AS row_count"))
    )


def create_views(catalog: Catalog) -> None:
    """Register each of the 19 tables as a temporary view of the same name for `spark.sql`."""
    for table in TABLES:
        catalog.read(table.name).createOrReplaceTempView(table.name)

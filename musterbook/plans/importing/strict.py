"""Strict import that enforces the declared constraints as a relational database would.

The default importer drops or tolerates invalid rows. The strict importer applies only the standard
cleanup rules listed below and rejects the entire snapshot if any constraint violation remains.
"""

import logging
from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import nested_literal
from musterbook.operators.frames import create_literal_df
from musterbook.plans.importing.gate import LOAD, Gate, announcements, due
from musterbook.plans.importing.importer import (
    ImportResult,
    begin_import,
    publish_snapshots,
    with_declared_tables,
)
from musterbook.plans.loading.parents import (
    get_first_seen_ids,
    flag_known_parents,
    read_stored_ids,
)
from musterbook.plans.loading.screening import (
    FILE_NAME_EXPR,
    KeyEntries,
    extract_key_entries,
    validate_entries,
)
from musterbook.schema import (
    DATA_TABLES,
    PARENT_TABLES,
    RULE_TABLES,
    Table,
    table_named,
)
from musterbook.session import run_concurrently
from musterbook.sources.feed import Feed
from musterbook.sources.landed import LandedFeed
from musterbook.storage.scratch import materialize
from musterbook.storage.store import Commit, Store

log = logging.getLogger(__name__)

REFUSE = "refuse"

# Standard cleanup rules: rows that are silently dropped, and files that keep the last row of a duplicate key.
_EXPECTED_DROP_CONDITION = """
    reason = 'unknown_datasheet'
    OR reason = 'unknown_target' AND file_name IN ('Datasheets_abilities.csv', 'Datasheets_leader.csv')
    OR reason = 'null_key' AND file_name = 'Datasheets_wargear.csv'
"""
_FILES_ALLOWING_DUPLICATE_KEYS = [
    *(table.file_name for table in RULE_TABLES),
    "Datasheets.csv",
    "Datasheets_keywords.csv",
    "Datasheets_leader.csv",
]

# Foreign keys of parent tables, which the default load does not check. Datasheets has all of them.
_PARENT_FOREIGN_KEYS = table_named("Datasheets").foreign_keys

# Constraints are encoded by list index because integers, unlike strings, can be aggregated without a sort.
_CONSTRAINTS = ["primary key"] + sorted(
    {
        f"{kind} {name}"
        for kind in ("not null", "length", "foreign key")
        for t in DATA_TABLES
        for name in t.columns
    }
)
_constraint_code = _CONSTRAINTS.index


class SnapshotDecisions(NamedTuple):
    """The decision for each snapshot, plus the `ConstraintValidator.findings` of the rejected ones."""

    decisions: dict[int, str]
    findings: list[Row]


class ConstraintValidator:
    """Finds the constraint violations that remain in a feed's snapshots after the standard cleanup.

    The feed is read once and reduced to keys and row-level check results. Validating a snapshot then
    reads only the relevant partitions, and long text columns are never shuffled.
    """

    def __init__(self, feed: Feed, base_commit: Commit | None):
        def materialize_entries(df: DataFrame) -> DataFrame:
            return materialize(df, "entries", partition_by="snapshot_id")

        entry_dfs = extract_key_entries(feed.scans(DATA_TABLES), _build_row_check_exprs)
        self._entries = KeyEntries(
            *run_concurrently(
                feed.spark, [partial(materialize_entries, df) for df in entry_dfs]
            )
        )
        self._stored_ids = read_stored_ids(base_commit, PARENT_TABLES)

    def findings(self, snapshot_id: int, accepted: Collection[int]) -> DataFrame:
        """Count violating keys per `file_name` and `broken` constraint, given the previously accepted snapshots.

        A key that violates several constraints is counted under the first one found.
        """
        available_parents = self._entries.parents.filter(
            F.col("snapshot_id").isin(snapshot_id, *accepted)
        )
        known_ids = get_first_seen_ids(
            available_parents.withColumnRenamed("owner", "id"), self._stored_ids
        )
        parents, *children = [
            df.filter(f"snapshot_id = {snapshot_id}") for df in self._entries
        ]
        for field in _PARENT_FOREIGN_KEYS:
            parent_file_expr = f"IF({field.name} IS NULL, NULL, '{field.parent_file}')"
            parents = flag_known_parents(
                parents, known_ids, field.name, parent_file_expr, "is_known"
            ).selectExpr(
                f"* EXCEPT ({field.name}, is_known, broken)",
                f"coalesce(broken, IF(is_known, NULL, {_constraint_code(f'foreign key {field.name}')})) AS broken",
            )
        remaining_entries = validate_entries(
            KeyEntries(parents, *children), known_ids
        ).filter(f"reason IS NULL OR NOT ({_EXPECTED_DROP_CONDITION})")
        return (
            _find_violating_keys(remaining_entries)
            .groupBy(
                "snapshot_id",
                "file_name",
                nested_literal(_CONSTRAINTS, "array<string>")[F.col("broken")],
            )
            .count()
            .toDF("snapshot_id", "file_name", "broken", "key_count")
        )


def _build_row_check_exprs(table: Table) -> dict[str, str]:
    """Build SQL expressions for the first violated row-level constraint and the inputs to foreign key checks."""
    checks = {
        f"not null {f.name}": f"`{f.name}` IS NULL" for f in table.fields if f.required
    }
    checks |= {
        f"length {f.name}": f"length(`{f.name}`) > {f.limit}"
        for f in table.fields
        if f.limit
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {_constraint_code(name)}"
        for name, condition in checks.items()
    )
    exprs = {"broken": f"CASE {when_clauses} END"}
    if table.target:
        exprs["broken_by_target"] = str(
            _constraint_code(f"foreign key {table.target.name}")
        )
    if not table.is_child:
        exprs |= {
            f.name: f.name if f in table.fields else "string(NULL)"
            for f in _PARENT_FOREIGN_KEYS
        }
    return exprs


def _find_violating_keys(validated_entries: DataFrame) -> DataFrame:
    """Return keys that have disallowed duplicates, or whose last row is `broken` or has an unknown target."""
    last_row_violation_expr = "max_by(coalesce(broken, IF(reason = 'unknown_target', broken_by_target, NULL)), row_id)"
    is_disallowed_duplicate = (F.col("copies") > 1) & ~F.col("file_name").isin(
        _FILES_ALLOWING_DUPLICATE_KEYS
    )
    return (
        validated_entries.groupBy("snapshot_id", "file_no", "owner", "key_rest")
        .agg(
            F.expr("count(*) AS copies"), F.expr(f"{last_row_violation_expr} AS broken")
        )
        .withColumn("file_name", F.expr(FILE_NAME_EXPR))
        .withColumn(
            "broken",
            F.coalesce(
                "broken",
                F.when(is_disallowed_duplicate, _constraint_code("primary key")),
            ),
        )
        .filter("broken IS NOT NULL")
    )


def validate_snapshots_strictly(
    base_commit: Commit | None, feed: Feed
) -> SnapshotDecisions:
    """Validate snapshots sequentially, because each may reference parent rows from previously accepted ones."""
    gate = Gate(base_commit)
    snapshots = announcements(feed)
    candidate_ids = [
        snapshot.snapshot_id for snapshot in snapshots if gate.decide(snapshot) == LOAD
    ]
    validator = (
        ConstraintValidator(feed.only(candidate_ids), base_commit)
        if candidate_ids
        else None
    )
    result = SnapshotDecisions({}, [])
    for snapshot in snapshots:
        decision = gate.decide(snapshot)
        if decision == LOAD:
            if findings := validator.findings(
                snapshot.snapshot_id, accepted=due(result.decisions)
            ).collect():
                decision = REFUSE
                result.findings.extend(sorted(findings))
            else:
                gate.admit(snapshot)
        result.decisions[snapshot.snapshot_id] = decision
    return result


def import_feed_strictly(store: Store, feed: Feed, force: bool = False) -> ImportResult:
    """Publish the snapshots that are both newer and valid, and log the violations of each rejected one."""
    draft = begin_import(store, force)
    decisions, findings = validate_snapshots_strictly(draft, feed)
    for finding in findings:
        log.error("snapshot %d is refused: %s breaks '%s' (keys: %d)", *finding)
    return ImportResult(
        decisions,
        publish_snapshots(draft, feed, due(decisions)).report if due(decisions) else [],
    )


def strict_violations(spark: SparkSession, path: str) -> DataFrame:
    """Dry-run the strict import and return the constraint violations of each landed snapshot it would reject."""
    findings = [
        finding.asDict()
        for finding in validate_snapshots_strictly(
            None, LandedFeed(spark, path)
        ).findings
    ]
    return create_literal_df(
        spark,
        findings,
        "snapshot_id: bigint, file_name: string, broken: string, key_count: bigint",
    )


def import_strict(
    spark: SparkSession, path: str, store_path: str | None = None
) -> DataFrame:
    """Import landed snapshots in strict mode. Return each one's outcome and the stored datasheet count after it.

    The outcome is 'load', 'skip' or 'fail' as in the version check, or 'refuse'. A rejected snapshot
    writes nothing to the store; its constraint violations are logged.
    """
    store = Store(spark, store_path)
    decisions = import_feed_strictly(store, LandedFeed(spark, path)).decisions
    insert_counts = (
        with_declared_tables(store)
        .read("Datasheets")
        .groupBy("inserted_in")
        .count()
        .collect()
    )

    def count_datasheets_as_of(snapshot_id: int) -> int:
        return sum(
            count
            for inserted_in, count in insert_counts
            if inserted_in is None or inserted_in <= snapshot_id
        )

    outcomes = [
        {
            "snapshot_id": id_,
            "outcome": outcome,
            "datasheets": count_datasheets_as_of(id_),
        }
        for id_, outcome in decisions.items()
    ]
    return create_literal_df(
        spark, outcomes, "snapshot_id: bigint, outcome: string, datasheets: bigint"
    )

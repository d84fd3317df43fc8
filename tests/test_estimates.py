"""Tests that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

from musterbook.plans.estimates.sketches import (
    approx_distinct_link_keys,
    approx_hot_link_targets,
    approx_orphan_screen,
    approx_text_lengths,
)
from tests.landing import read_rows
from tests.together import on_every_landing


@on_every_landing
def test_distinct_link_keys(spark, landing):
    links = defaultdict(list)
    for row in read_rows(landing, "raw_links"):
        links[row["snapshot_id"], row["file_name"]].append(
            (row["datasheet_id"], row["target_id"])
        )
    estimates = sorted(approx_distinct_link_keys(spark, landing).collect())
    assert [row[:3] for row in estimates] == [
        (*key, len(pairs)) for key, pairs in sorted(links.items())
    ]
    cumulative_pairs = defaultdict(set)
    for row in estimates:
        pairs = links[row[:2]]
        cumulative_pairs[row.file_name] |= {pair for pair in pairs if None not in pair}
        exact_counts = [
            *(len(set(ids) - {None}) for ids in zip(*pairs)),
            len(cumulative_pairs[row.file_name]),
        ]
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(row[3:], exact_counts)
        )


@on_every_landing
def test_text_lengths(spark, landing):
    lengths = defaultdict(list)
    for row in read_rows(landing, "raw_rules"):
        for column in (
            column
            for column in ("name", "legend", "description")
            if row[column] is not None
        ):
            lengths[row["file_name"], column].append(len(row[column]))
    estimates = approx_text_lengths(spark, landing).collect()
    assert sorted(row[:2] for row in estimates) == sorted(lengths)
    for row in estimates:
        exact_lengths = lengths[row[:2]]
        assert (row.value_count, row.max_length) == (
            len(exact_lengths),
            max(exact_lengths),
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in exact_lengths
            assert sum(length < estimate for length in exact_lengths) <= (
                quantile + 0.005
            ) * len(exact_lengths)
            assert sum(length <= estimate for length in exact_lengths) >= (
                quantile - 0.005
            ) * len(exact_lengths)


def assert_hot_targets_within_bounds(spark, landing: str) -> None:
    links = read_rows(landing, "raw_links")
    exact_counts = Counter(
        (row["file_name"], row["target_id"])
        for row in links
        if row["target_id"] is not None
    )
    total = exact_counts.total()
    rows = approx_hot_link_targets(spark, landing).collect()
    assert {
        target for target, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.total_rows == total
        assert (
            exact_counts[row[:2]]
            >= 0.001 * total
            >= abs(row.estimated_rows - exact_counts[row[:2]])
        )


@on_every_landing
def test_hot_link_targets(spark, landing):
    assert_hot_targets_within_bounds(spark, landing)


def test_hot_link_targets_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    target_expr = "CASE id % 3 WHEN 0 THEN 'hot' || int(sqrt(pmod(hash(id), 90000))) ELSE string(id) END AS target_id"
    links_df = spark.range(300_000, numPartitions=4).selectExpr(
        "'Datasheets_leader.csv' AS file_name", target_expr
    )
    links_df.write.parquet(str(tmp_path / "raw_links.parquet"))
    assert_hot_targets_within_bounds(spark, str(tmp_path))


@on_every_landing
def test_orphan_screen(spark, landing):
    child_tables = [
        "raw_unit_abilities",
        "raw_keywords",
        "raw_models",
        "raw_wargear",
        "raw_unit_lines",
        "raw_links",
    ]
    reference_counts = Counter(
        row["datasheet_id"] for name in child_tables for row in read_rows(landing, name)
    )
    orphans = (
        reference_counts.keys()
        - {row["id"] for row in read_rows(landing, "raw_datasheets")}
        - {None}
    )
    flagged = dict(approx_orphan_screen(spark, landing).collect())
    assert (
        flagged.items()
        <= {orphan: reference_counts[orphan] for orphan in orphans}.items()
    )
    assert len(orphans) - len(flagged) <= max(3, 0.03 * len(orphans))

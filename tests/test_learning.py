import numpy as np
import pytest

from musterbook.plans.learning.prices import fit_points_cost
from musterbook.plans.learning.suggestions import (
    suggest_missing_factions,
    suggest_missing_roles,
)
from musterbook.plans.loading import table_loads
from musterbook.statements import get_job_sql
from tests.compare import assert_same_rows, run_sql
from tests.landing import Landing
from tests.together import on_every_landing


def run_reference_sql(job, landing: str) -> list[dict]:
    columns, rows = run_sql(get_job_sql(job), landing)
    return [dict(zip(columns, row)) for row in rows]


@on_every_landing
def test_every_unit_is_assigned_a_training_label(spark, landing):
    assert_labels_and_splits(spark, landing, suggest_missing_roles, "role")
    assert_labels_and_splits(spark, landing, suggest_missing_factions, "faction_id")


def assert_labels_and_splits(spark, landing: str, job, label_col: str) -> None:
    units = run_reference_sql(table_loads.load_datasheets, landing)
    faction_ids = {
        row["id"] for row in run_reference_sql(table_loads.load_factions, landing)
    } - {"UN"}
    valid_labels = (
        faction_ids
        if label_col == "faction_id"
        else {row["role"] for row in units} - {"", None}
    )
    labelled = [
        (row["id"], row[label_col]) for row in units if row[label_col] in valid_labels
    ]
    expected = [
        (unit_id, "test" if unit_id.endswith(("0", "5")) else "train", label)
        for unit_id, label in labelled
    ]
    expected += [
        (row["id"], "missing", None)
        for row in units
        if row[label_col] not in valid_labels
    ]
    predictions = job(spark, landing).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert {row[3] for row in predictions} <= (
        {label for _, split, label in expected if split == "train"} or {None}
    )


@pytest.mark.parametrize(
    "job, accuracy", [(suggest_missing_roles, 0.75), (suggest_missing_factions, 0.65)]
)
def test_predictions_meet_holdout_accuracy_and_are_independent_of_partitioning(
    spark, sample, settings, job, accuracy
):
    predictions = job(spark, sample).collect()
    is_correct = [row[2] == row[3] for row in predictions if row.split == "test"]
    assert len(is_correct) >= 50 and np.mean(is_correct) >= accuracy
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_same_rows(job(spark, sample), predictions)


def test_holdout_units_do_not_leak_into_training(spark, tmp_path):
    landing = (
        Landing()
        .add("Datasheets", 1, id="1", role="taught")
        .add("Datasheets", 1, id="5", role="held out")
    )
    path = landing.add(
        "Datasheets_keywords", 1, datasheet_id="5", keyword="telltale"
    ).write(tmp_path)
    assert {
        row.suggested_role for row in suggest_missing_roles(spark, path).collect()
    } == {"taught"}

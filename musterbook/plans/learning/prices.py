"""Estimate the expected points cost of a unit with linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.convert import to_int
from musterbook.operators.regression import fit_least_squares
from musterbook.plans.catalog.access import Catalog, open_catalog
from musterbook.schema import OWNER
from musterbook.storage.scratch import materialize

# Toughness, wounds and objective control.
_FEATURE_COLUMNS = ["t", "w", "oc"]


def fit_points_cost(spark: SparkSession, path: str) -> DataFrame:
    """Compare each unit's first listed cost with a linear fit on its first model's stats, to help detect typos.

    Units with a non-numeric cost or feature value are excluded.
    """
    catalog = open_catalog(spark, path)
    features = _read_first_line_values(catalog, "Datasheets_models", _FEATURE_COLUMNS)
    units = materialize(
        features.join(
            _read_first_line_values(catalog, "Datasheets_models_cost", ["cost"]), OWNER
        ),
        "units",
    )
    return units.select(
        OWNER,
        "cost",
        fit_least_squares(units, _FEATURE_COLUMNS, "cost").alias("expected_cost"),
    )


def _read_first_line_values(
    catalog: Catalog, table_name: str, columns: list[str]
) -> DataFrame:
    """Read `columns` as integers from each datasheet's lowest `line`, dropping rows where any fails to parse."""
    return (
        catalog.read(table_name, OWNER, "line", *columns)
        .groupBy(OWNER)
        .agg(
            *[
                F.min_by(to_int(F.col(column)), "line").alias(column)
                for column in columns
            ]
        )
        .dropna()
    )

"""Predict values for fields that the publisher left blank.

Units whose id ends in 0 or 5 are held out of training (`split` 'test'), so the output can also be used to
estimate the accuracy of the predictions for unlabelled units ('missing').
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import search_form
from musterbook.operators.joins import skew_join
from musterbook.operators.naive_bayes import predict_labels
from musterbook.plans.catalog.access import Catalog, open_catalog
from musterbook.schema import OWNER, UNIVERSAL_FACTION
from musterbook.session import run_concurrently
from musterbook.storage.scratch import materialize

_STAT_COLUMNS = ["m", "t", "sv", "inv_sv", "w", "ld", "oc"]


def suggest_missing_roles(spark: SparkSession, path: str) -> DataFrame:
    """Suggest a battlefield role for every unit from its model statistics and keywords."""
    catalog = open_catalog(spark, path)
    roles = catalog.read("Datasheets", "id", "role").selectExpr(
        "id", "nullif(role, '') AS known"
    )
    feature_exprs = ", ".join(
        f"'{column}=' || trim({column})" for column in _STAT_COLUMNS
    )
    stat_features = catalog.read("Datasheets_models", OWNER, *_STAT_COLUMNS).selectExpr(
        f"{OWNER} AS id", f"explode(array({feature_exprs})) AS feature"
    )
    return _predict_column(
        roles,
        stat_features.dropna().unionByName(_build_keyword_features(catalog)),
        "role",
    )


def suggest_missing_factions(spark: SparkSession, path: str) -> DataFrame:
    """Suggest a faction for every unit from its keywords. A defaulted or unknown faction counts as missing."""
    catalog = open_catalog(spark, path)
    factions = catalog.read("Factions", "id").filter(F.col("id") != UNIVERSAL_FACTION)
    units = catalog.read("Datasheets", "id", "faction_id")
    labelled_units = skew_join(
        units,
        factions.selectExpr("id AS faction_id", "id AS known"),
        "faction_id",
        "left",
    )
    return _predict_column(
        labelled_units.select("id", "known"),
        _build_keyword_features(catalog),
        "faction_id",
    )


def _build_keyword_features(catalog: Catalog) -> DataFrame:
    feature = F.concat(F.lit("keyword="), search_form(F.col("keyword")))
    return (
        catalog.read("Datasheets_keywords", OWNER, "keyword")
        .select(OWNER, feature)
        .toDF("id", "feature")
    )


def _predict_column(
    units: DataFrame, features: DataFrame, target_column: str
) -> DataFrame:
    split_expr = "CASE WHEN known IS NULL THEN 'missing' WHEN right(id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    samples = units.withColumn("split", F.expr(split_expr)).withColumn(
        "label", F.expr("IF(split = 'train', known, NULL)")
    )
    inputs = run_concurrently(
        units.sparkSession,
        [
            lambda: materialize(samples, "items"),
            lambda: materialize(features.distinct(), "features"),
        ],
    )
    return predict_labels(*inputs).selectExpr(
        f"id AS {OWNER}",
        "split",
        f"known AS {target_column}",
        f"predicted AS suggested_{target_column}",
    )

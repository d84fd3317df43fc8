"""Multinomial naive Bayes implemented with joins and aggregations.

The model is a table of counts with one row per observed (feature, label) pair, so neither the
vocabulary nor a single item's features have to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.joins import fan_out_join, skew_join
from musterbook.storage.scratch import materialize

_SMOOTHING_ALPHA = 0.1
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(items: DataFrame, features: DataFrame) -> DataFrame:
    """Train on the labelled items and add each item's most likely label as `predicted`.

    An item's candidate labels are those that co-occur with any of its features. Items with no known features
    get the most frequent label. Ties are broken by the smallest label.

    Args:
        items: One row per `id`, with a null `label` if it is unknown or held out.
        features: Distinct (`id`, `feature`) pairs.
    """
    labelled_items = items.select("id", "label").dropna()
    feature_counts = materialize(
        skew_join(features, labelled_items, "id").groupBy("feature", "label").count(),
        "counts",
    )
    label_weights = materialize(
        _compute_label_weights(labelled_items, feature_counts), "labels"
    )

    labels_per_feature = feature_counts.groupBy("feature").agg(
        F.count("*").alias("labels")
    )
    features_by_item = skew_join(features, labels_per_feature, "feature").groupBy("id")
    known_feature_stats = materialize(
        features_by_item.agg(
            F.count("*").alias("count"), F.sum("labels").alias("pairs")
        ),
        "familiar",
    )
    (n_pairs,) = known_feature_stats.agg(F.zeroifnull(F.sum("pairs"))).first()
    evidence = (
        fan_out_join(features, feature_counts, "feature", n_pairs)
        .groupBy("id", "label")
        .agg(
            F.sum(_fixed_point_log(F.col("count") / _SMOOTHING_ALPHA + 1)).alias(
                "evidence"
            )
        )
    )
    predictions = (
        skew_join(
            skew_join(evidence, label_weights, "label"), known_feature_stats, "id"
        )
        .groupBy("id")
        .agg(
            F.expr(
                "min_by(label, struct(-(prior + evidence + count * unseen), label)) AS best"
            )
        )
    )
    most_frequent_label = label_weights.agg(
        F.expr("min_by(label, struct(-items, label))")
    ).scalar()
    return (
        items.join(predictions, "id", "left")
        .withColumn("predicted", F.coalesce("best", most_frequent_label))
        .drop("best")
    )


def _compute_label_weights(
    labelled_items: DataFrame, feature_counts: DataFrame
) -> DataFrame:
    """Compute each label's `items` count, log `prior`, and smoothed log probability of an `unseen` feature."""
    vocabulary_size = feature_counts.agg(F.count_distinct("feature") + 1).scalar()
    label_totals = feature_counts.groupBy("label").agg(F.sum("count").alias("total"))
    unseen_prob = _SMOOTHING_ALPHA / (
        F.zeroifnull("total") + _SMOOTHING_ALPHA * vocabulary_size
    )
    return (
        labelled_items.groupBy("label")
        .agg(F.count("*").alias("items"))
        .join(label_totals, "label", "left")
        .select(
            "label",
            "items",
            _fixed_point_log(F.col("items")).alias("prior"),
            _fixed_point_log(unseen_prob).alias("unseen"),
        )
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in fixed point. Unlike float sums, integer sums do not depend on row order."""
    return (F.ln(value) * _FIXED_POINT_SCALE).cast("bigint")

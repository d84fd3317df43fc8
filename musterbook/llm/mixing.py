"""Mix sources to target weights using only built-in DataFrame functions.

A mix is planned per source and applied per row, so texts are neither shuffled nor ranked. Sizes are word counts,
and a null text has size 0. A null source is treated like any other. Duplicate rows are all counted and share a
sampling hash. A source with no words or no positive weight is not sampled, and empty input gives an empty plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.sizing import materialize_lookup_table
from musterbook.llm.texts import word_count
from musterbook.operators.ranking import add_row_numbers
from musterbook.storage.scratch import materialize

# Number of bins that each pass of the cutoff search splits a source's remaining hash range into.
_HISTOGRAM_BINS = 256


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Scan the texts once and materialize each row's `doc_id`, `source`, `size` and seeded sampling hash `draw`."""
    return materialize(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            _sampling_hash(seed).alias("draw"),
        ),
        "sizes",
    )


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `weight_cycle` round-robin to the sources, in code point order with null last."""
    sources = sizes.select("source").distinct().withColumn("corpus", F.lit(0))
    ranked = add_row_numbers(sources, "corpus", [F.asc_nulls_last("source")], "rank")
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") - 1) % len(weight_cycle)).alias("weight"),
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """Compute how much of each source to sample, using capped water-filling.

    Every document of a source is included `epochs` times, and once more if its `draw` is at most `cutoff`. The
    cutoff puts the sampled word count within half a document of the target, which Bernoulli sampling would not.

    Args:
        sizes: The result of `measure_documents`.
        weights: Rows of `source` and `weight`. Multiple weights for one source are summed.
        size_ratio: The mix size as a multiple of the total word count. The mix is smaller if every source is capped.
        max_epochs: The cap on each target, as a multiple of its source's size.

    Returns:
        For each source: `source`, `source_size`, `weight`, `target`, `epochs` and `cutoff`.
    """
    if size_ratio < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    unioned = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = materialize(
        unioned.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.sum("weight"), F.lit(0.0)).alias("weight"),
        )
        .filter("source_size IS NOT NULL"),
        "sources",
    )
    cap = F.col("source_size") * float(max_epochs)
    targets = sources.withColumn(
        "target",
        F.least(cap, F.col("weight") * _compute_water_level(sources, cap, size_ratio)),
    )
    targets = targets.withColumn(
        "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
    )
    cutoffs = _find_sampling_cutoffs(
        sizes, targets.selectExpr("source", "target - epochs * source_size AS wanted")
    )
    return materialize_lookup_table(
        _join_on_source(targets, cutoffs, "left").fillna({"cutoff": -1}), "mix"
    )


def _compute_water_level(sources: DataFrame, cap: Column, size_ratio: float) -> float:
    """Compute the words per unit of weight by repeatedly capping sources and redistributing the excess."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (size_ratio * total_words - capped_words)
                / uncapped_weight
            )
            <= level
        ):
            return level
        level = next_level


def _find_sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find, for each source, the `draw` cutoff at which the cumulative word count reaches `wanted`.

    This is a histogram-based weighted selection. Each pass sums the words per `draw` bin and keeps the bin in which
    `wanted` is reached, so a source of any size has at most `_HISTOGRAM_BINS` rows in its window partition.
    """
    search_ranges = remainders.filter("wanted > 0").selectExpr(
        "*", "0L AS low", f"{(1 << 62) - 1}L AS high", "0L AS words"
    )
    preceding_bins = (
        Window.partitionBy("source")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while (
        not (search_ranges := materialize_lookup_table(search_ranges, "cutoffs"))
        .filter("low < high")
        .isEmpty()
    ):
        search_ranges = (
            _join_on_source(sizes, search_ranges, "inner")
            .filter("size > 0 AND draw BETWEEN low AND high")
            .groupBy(
                "source",
                "wanted",
                F.expr(
                    f"(draw - low) div ((high - low) div {_HISTOGRAM_BINS} + 1) AS bin"
                ),
            )
            .agg(
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                F.sum("size").alias("words"),
            )
            .withColumn(
                "wanted",
                F.col("wanted") - F.zeroifnull(F.sum("words").over(preceding_bins)),
            )
            .filter("wanted > 0 AND wanted <= words")
            .drop("bin")
        )
    return search_ranges.selectExpr(
        "source", "IF(2 * wanted >= words, low, low - 1) AS cutoff"
    )


def _join_on_source(df: DataFrame, per_source: DataFrame, how: str) -> DataFrame:
    renamed = per_source.withColumnRenamed("source", "other_source")
    return df.join(renamed, F.expr("source <=> other_source"), how).drop("other_source")


def allocate_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `copies` and `source`."""
    return (
        _join_on_source(sizes, plan, "inner")
        .withColumn("copies", F.expr("epochs + int(draw <= cutoff)"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of `docs` as often as `plan` specifies. `seed` must match the `measure_documents` seed."""
    hashed_docs = docs.select(
        "source", _sampling_hash(seed).alias("draw"), F.struct("*").alias("row")
    )
    explode_copies = F.expr(
        "explode(array_repeat(0, int(epochs) + int(draw <= cutoff)))"
    )
    return (
        _join_on_source(hashed_docs, plan, "inner")
        .select("row", explode_copies)
        .select("row.*")
    )

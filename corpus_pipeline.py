"""Pipeline that turns a directory of raw documents into token shards using the `musterbook.llm` operators.

Each stage takes the session, the previous stage's output, and the corpus directory, which holds the labels and
the benchmark. All stages but the last return unmodified document rows. Null, empty and very long texts, duplicate
rows and extra columns are handled as documented by each operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    measure_documents,
    plan_mix,
)
from musterbook.llm.near_duplicates import drop_near_duplicates
from musterbook.llm.queries import (
    END_TOKEN_ID,
    SOURCE_WEIGHTS,
    read_table,
    toxicity_model,
)
from musterbook.llm.token_shards import token_checksums, write_token_shards
from musterbook.llm.toxicity import drop_toxic
from musterbook.storage.scratch import materialize, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of 0.8 or more, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights. Copies keep the same id."""
    sizes = measure_documents(docs)
    return apply_mix(
        docs, plan_mix(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the token shards (to scratch space by default) and return each document's shard location and checksum."""
    output_dir = output_path or new_scratch_path(spark, "tokens")
    write_token_shards(docs, output_dir, END_TOKEN_ID)
    return token_checksums(spark, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result as Parquet."""
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output_path)

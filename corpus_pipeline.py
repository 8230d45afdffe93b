"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage takes the SparkSession, the previous stage's full output and the input table directory. All stages except the
last preserve the input schema, including arbitrary extra columns, and every stage returns an empty DataFrame for empty
input. Text is never truncated, and null text is treated as empty.
"""

from pyspark.sql import DataFrame, SparkSession

from hazeline.llm.curriculum import mix, word_count
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.queries import (
    MIX_BUDGET,
    build_source_schedule,
    train_toxicity_filter,
)
from hazeline.llm.sharding import shard
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.runtime.scratch import new_output_path, scratch_scope
from hazeline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language.

    Each row is scored on its own text, so duplicates get the same result and null ids have no effect. Empty text gets
    the lowest score. A null or rare language uses the default threshold unless it has enough labels to fit its own.
    """
    return train_toxicity_filter(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents linked by a SimHash Hamming distance of at most 2, using 3-word shingles.

    Keeps the smallest id in each cluster (nulls last). Duplicate rows form one cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark.

    Each row is checked on its own text, so duplicates get the same result and nulls in other columns have no effect.
    Documents with empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 150% of the input word count according to the source schedules, in training order.

    A document appears at most twice. The null source is ordered last when weights are assigned. Duplicate rows and rows
    with a null id each count as a separate document, and documents with no words are never sampled.
    """
    return mix(docs, build_source_schedule(docs), word_count(), **MIX_BUDGET)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard`, `shard_depth` and `shard_bytes` to every row, overwriting existing columns with those names.

    Training order is preserved within each shard, so reading all shards in parallel follows the curriculum. Duplicate
    rows and rows with a null id are all kept, and are colocated unless that would exceed the shard size limit.
    """
    return shard(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, writing each stage's output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs

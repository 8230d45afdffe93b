"""Queries that run each corpus operator with production parameters, given a SparkSession and a Parquet directory.

The input tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Inputs are read-only; indexes, ledgers and shards go to new paths in the shared directory.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from hazeline.llm.curriculum import plan_curriculum, build_training_order, word_count
from hazeline.llm.decontamination import find_overlap
from hazeline.llm.exact_dedup import ExactDedupIndex
from hazeline.llm.html_extraction import extract_main_text
from hazeline.llm.sharding import shard, text_size_bytes, write_shards
from hazeline.llm.simhash import find_near_duplicate_groups
from hazeline.llm.suffix_tree import train_suffix_tree
from hazeline.llm.toxicity import ToxicityFilter, fit_toxicity_filter
from hazeline.llm.url_filter import apply_url_rules
from hazeline.operators.numbering import number_rows
from hazeline.runtime.scratch import materialize, new_output_path
from hazeline.sources.tables import read_table

URL_RULES = (
    {"host": "com", "path": "/", "verdict": "allow"},
    {"host": "example.com", "path": "/en/", "verdict": "block"},
    {"host": "www.example.com", "path": "/en/", "verdict": "allow"},
    {"host": "net", "path": "/es/", "verdict": "block"},
    {"host": "net", "path": "/fr/", "verdict": "block"},
)
# Weights at the start and end of training, assigned to sources round-robin. They average 5, 2 and 1.
SOURCE_RAMPS = ((3.0, 7.0), (2.0, 2.0), (1.5, 0.5))
MIX_BUDGET = {"budget_share": 1.5, "max_epochs": 2}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default (`predicted`) and per-language (`rejected`) thresholds."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_filter(docs, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= model.default_threshold).cast("int")
    return model.judge(docs).select(
        "doc_id",
        _in_fold(1, 3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark, a summary of matched items and a contamination flag."""
    overlap = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and return each document's shard assignment, read back from the files."""
    written = write_shards(
        shard(read_table(spark, data_dir, "documents")),
        new_output_path(spark, "shards"),
    )
    return written.select(
        "doc_id",
        text_size_bytes().alias("n_bytes"),
        "shard",
        "shard_depth",
        "shard_bytes",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    tree = train_suffix_tree(docs.where(~held_out))
    train_tokens = lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the rule that matched."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum samples from each document and the first training step that uses it."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    docs = materialize(doc_sizes)
    plan = plan_curriculum(docs, build_source_schedule(docs), col("size"), **MIX_BUDGET)
    plan = materialize(plan.withColumn("row_no", monotonically_increasing_id()))
    training_order = number_rows(
        build_training_order(plan.select("row_no", "source", "size", "positions")),
        "step",
    ).rows
    usage = training_order.groupBy("row_no").agg(
        expr("sum(size) AS taken"), expr("min(step) AS first_step")
    )
    return plan.join(usage, "row_no", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "first_step",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document with identical text that deduplication retains."""
    return ExactDedupIndex(spark, new_output_path(spark, "index")).add(
        read_table(spark, data_dir, "documents")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def train_toxicity_filter(docs: DataFrame, labels: DataFrame) -> ToxicityFilter:
    """Train a toxicity filter on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity_filter(docs, labels.where(~_in_fold(1, 3)))


def build_source_schedule(docs: DataFrame) -> DataFrame:
    """Build schedule knots by assigning `SOURCE_RAMPS` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(col("source").asc_nulls_last())
    ramp = lit([list(ramp) for ramp in SOURCE_RAMPS])[
        ((col("rank") - 1) % len(SOURCE_RAMPS)).cast("int")
    ]
    return number_rows(sources, "rank").rows.select(
        "source", posexplode(ramp).alias("time", "weight")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a document is in `fold` of a deterministic hash split. A null ID belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

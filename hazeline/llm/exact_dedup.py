"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by its hash. The hash directory splits keys into buckets of bounded size, and each task owns a range
of buckets. The task merges byte-identical texts, resolves hash collisions by chaining, and writes its entries to a
Parquet page sorted by key. Correctness does not depend on hashes being unique.

Pages are immutable. Later batches read the collision chains for their own keys and append the updated state.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    xxhash64,
)

from hazeline.llm.extendible import KEY_BITS, build_directory
from hazeline.llm.rows import column, text_or_empty
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize, materialize_with_metrics
from hazeline.sources.store import Changes, TableStore

BUCKET_BYTES = 2 << 20
# Duplicates that would overflow a bucket are pre-aggregated across this many tasks before reaching the owning task.
HOT_KEY_SALT_BUCKETS = 64
# Per-row overhead added to the text size, so that many empty texts still register as a hot key.
ROW_OVERHEAD_BYTES = 64


class ExactDedupIndex:
    """A persistent index of the distinct texts seen so far, stored in a folder accessible to all executors.

    `key_bits` truncates the hash. Fewer bits give longer collision chains but the same results. The value must stay
    fixed for a given index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self.store = TableStore(spark, folder)
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits
        if self.store.notes.get("key_bits", key_bits) != key_bits:
            raise ValueError(
                f"{folder} was built with keys of {self.store.notes['key_bits']} bits"
            )

    def add(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Add a batch to the index in one commit, and check each of its rows for duplicates across the whole index.

        Returns `doc_id`, `keep_id` (the largest id with the same text), `group_size`, `kept` and `text_sha256`. Texts
        of any length are compared byte for byte, and null is treated as empty. Null ids rank lowest. Every duplicate
        row is counted and returned, but only one row per group is marked `kept`, or none if the retained row is in an
        earlier batch. Other columns are ignored, and an empty batch returns no rows.
        """
        content = text_or_empty(text).cast("binary")
        hash_key = xxhash64(content).bitwiseAND(-1 << (KEY_BITS - self.key_bits))
        rows = docs.select(
            column(key).cast("bigint").alias("doc_id"),
            hash_key.alias("key"),
            content.alias("bytes"),
        )
        keys = materialize(
            rows.select("doc_id", "key", octet_length("bytes").alias("n_bytes"))
        )
        self._insert(rows, keys)
        entries = self.store.read("entries").where(col("batch") == self.store.version)
        return _flag_retained_rows(_match_index_entries(rows, keys, entries))

    def _insert(self, rows: DataFrame, keys: DataFrame) -> None:
        max_text_bytes = F.max("n_bytes").alias("n_bytes")
        is_hot = expr(
            f"count(*) > 1 AND sum(n_bytes + {ROW_OVERHEAD_BYTES}L) > {self.bucket_bytes} AS hot"
        )
        key_sizes = incoming_keys = materialize(
            keys.groupBy("key").agg(max_text_bytes, is_hot)
        )
        texts = _preaggregate_hot_keys(
            rows.selectExpr("key", "bytes", "doc_id AS keep_id", "1L AS group_size"),
            incoming_keys,
        )
        texts = texts.selectExpr("*", "int(NULL) AS link", "bigint(NULL) AS earlier_id")
        if "entries" in self.store:
            existing_entries = self.store.read("entries")
            key_sizes = (
                incoming_keys.drop("hot")
                .union(existing_entries.select("key", "n_bytes"))
                .groupBy("key")
                .agg(max_text_bytes)
            )
            texts = texts.unionByName(
                _read_matching_chains(existing_entries, incoming_keys)
            )
        directory = build_directory(key_sizes, self.bucket_bytes)
        entries = _build_collision_chains(directory.deal(texts)).withColumn(
            "batch", lit(self.store.version + 1)
        )
        self.store.commit(
            Changes(
                {"entries": entries},
                {"directory": directory.slots()},
                {"key_bits": self.key_bits},
            )
        )


def _read_matching_chains(
    existing_entries: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    """Return the latest state of the collision chains for a batch's keys. Keys are joined first to shuffle fewer texts."""
    matched_keys = materialize(
        incoming_keys.select("key").join(
            existing_entries.select("key"), "key", "left_semi"
        )
    )
    # An entry's `keep_id` and `group_size` never decrease, so the maximum is the latest value.
    latest_values = (
        F.max(name).alias(name) for name in ("bytes", "keep_id", "group_size")
    )
    chains = (
        existing_entries.join(matched_keys, "key", "left_semi")
        .groupBy("key", "link")
        .agg(*latest_values)
    )
    return chains.withColumn("earlier_id", col("keep_id"))


def _preaggregate_hot_keys(
    incoming_rows: DataFrame, incoming_keys: DataFrame
) -> DataFrame:
    """Aggregate identical texts of `hot` keys in stages to limit skew: map-side, then per salt bucket, then globally."""
    hot_keys, metrics = materialize_with_metrics(
        incoming_keys.where("hot").select("key", "hot"), keys="count(*)"
    )
    if not metrics["keys"]:
        return incoming_rows
    salted = lookup_join(
        incoming_rows.withColumn("piece", spark_partition_id() % HOT_KEY_SALT_BUCKETS),
        hot_keys,
        ["key"],
    )
    aggregations = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    aggregated = (
        salted.where("hot")
        .groupBy("key", "bytes", "piece")
        .agg(*aggregations)
        .groupBy("key", "bytes")
        .agg(*aggregations)
    )
    return salted.where("hot IS NULL").select(aggregated.columns).union(aggregated)


def _build_collision_chains(partitioned_texts: DataFrame) -> DataFrame:
    """Merge identical texts and number the distinct ones per key, without a shuffle. Indexed texts keep their `link`."""
    texts = partitioned_texts.groupBy("owner", "key", "bucket", "bytes").agg(
        F.sum("group_size").alias("group_size"),
        *(F.max(name).alias(name) for name in ("keep_id", "link", "earlier_id")),
    )
    key_window = Window.partitionBy("owner", "key").orderBy(
        col("link").asc_nulls_last(), "bytes"
    )
    chain_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_columns = {
        "place": row_number().over(key_window),
        "chain_length": count("*").over(chain_window),
    }
    return texts.withColumns(chain_columns).selectExpr(
        "bucket.depth",
        "bucket.prefix",
        "key",
        "place AS link",
        "chain_length",
        "IF(link IS NULL OR chain_length > 1, bytes, NULL) AS bytes",
        "octet_length(bytes) AS n_bytes",
        "sha2(bytes, 256) AS text_sha256",
        "keep_id",
        "group_size",
        "link IS NOT NULL AND earlier_id <=> keep_id AS kept_before",
    )


def _match_index_entries(
    rows: DataFrame, keys: DataFrame, entries: DataFrame
) -> DataFrame:
    """Join each row to its index entry. Texts were compared on insert, so only hash collisions need a join on bytes."""
    result_columns = ["keep_id", "group_size", "kept_before", "text_sha256"]
    matched_by_key = lookup_join(
        keys,
        entries.where("chain_length = 1").select("key", *result_columns),
        ["key"],
        "inner",
    )
    collisions, metrics = materialize_with_metrics(
        entries.where("chain_length > 1").select("key", "bytes", *result_columns),
        entries="count(*)",
    )
    if not metrics["entries"]:
        return matched_by_key.select("doc_id", *result_columns)
    matched_by_bytes = lookup_join(rows, collisions, ["key", "bytes"], "inner")
    return matched_by_key.select("doc_id", *result_columns).union(
        matched_by_bytes.select("doc_id", *result_columns)
    )


def _flag_retained_rows(matched_rows: DataFrame) -> DataFrame:
    """Mark the row with the group's `keep_id` as `kept`, unless kept in an earlier batch. Ties go to the first copy."""
    is_candidate = "doc_id <=> keep_id AND NOT kept_before AS wins"
    rows = materialize(
        matched_rows.selectExpr(
            "*", "monotonically_increasing_id() AS row_no", is_candidate
        )
    )
    candidate_groups = rows.where("wins AND group_size > 1").groupBy(
        "doc_id", "text_sha256"
    )
    ties = materialize(
        candidate_groups.agg(
            F.min("row_no").alias("first_row"), count("*").alias("tied")
        ).where("tied > 1")
    )
    return lookup_join(
        rows, ties, ["doc_id", "text_sha256"], null_safe=True
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "wins AND row_no = coalesce(first_row, row_no) AS kept",
        "text_sha256",
    )

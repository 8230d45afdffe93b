"""Partition a corpus into size-bounded shards with extendible hashing, using only DataFrame operations.

Each shard is a bucket of the hash directory, named after its hash prefix. When the corpus grows, only the shards that
overflow change: each splits into two shards whose names extend its prefix.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    greatest,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from hazeline.llm.extendible import build_directory
from hazeline.llm.rows import (
    column,
    content_hash,
    pack_rows,
    salt_skewed_keys,
    text_or_empty,
    unpack_rows,
)
from hazeline.runtime.scratch import materialize

SHARD_BYTES = 16 << 20


def text_size_bytes(text: str = "text") -> Column:
    """Return a text's size in UTF-8 bytes. Null and empty texts count as one byte, to bound the rows per shard."""
    return greatest(octet_length(text_or_empty(text)), lit(1)).cast("bigint")


def shard(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row of `docs` a `shard` and cluster the rows by it, preserving input order within each shard.

    Also adds `shard_depth`, the number of hash bits in the shard's name, and `shard_bytes`, the shard's total
    `text_size_bytes`. These three columns overwrite input columns of the same name; all others pass through.

    No shard exceeds `max_bytes`, except that an oversized text is kept intact in its own shard. Null texts, empty texts
    and duplicate rows are preserved. Rows with the same `key`, including null, share a shard unless their combined size
    exceeds the limit, in which case the key is salted to spread them out. Empty input produces no shards.
    """
    rows = pack_rows(
        docs,
        key=xxhash64(column(key)),
        n_bytes=text_size_bytes(text),
        content=content_hash(docs),
        arrival=_input_order_key(docs),
    )
    sizes = materialize(rows.select("key", "n_bytes"))
    directory = build_directory(sizes, max_bytes)
    if directory.largest_bucket > max_bytes:
        key_skew = sizes.groupBy("key").agg(
            expr(f"count(*) > 1 AND sum(n_bytes) > {max_bytes} AS heavy")
        )
        rows = salt_skewed_keys(rows, key_skew.where("heavy"))
        directory = build_directory(
            materialize(rows.select("key", "n_bytes")), max_bytes
        )
    sharded = directory.deal(rows).selectExpr(
        "row",
        "arrival",
        "concat('s', lpad(bin(bucket.prefix), bucket.depth, '0')) AS shard",
        "bucket.depth AS shard_depth",
        "bucket.n_bytes AS shard_bytes",
    )
    return unpack_rows(
        sharded.sortWithinPartitions("shard", "arrival"),
        "shard",
        "shard_depth",
        "shard_bytes",
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `shard` to a new directory, one Parquet file per shard, and read it back."""
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _input_order_key(docs: DataFrame) -> Column:
    """Return a sort key for input order. Spark scans files by size, so file-backed tables are sorted by file name."""
    file_order_key = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    try:
        docs.select(file_order_key)
    except AnalysisException:
        # Rows joined from multiple tables have no single source file.
        return monotonically_increasing_id()
    return file_order_key

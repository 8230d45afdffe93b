"""Extendible hashing directory (Fagin et al., 1979), built and queried with DataFrame operations.

A bucket holds the keys that start with its prefix; the prefix length is the bucket's local depth. A bucket that exceeds
the capacity splits on its next bit, and the directory doubles whenever the new local depth exceeds the global depth.
Other buckets are unchanged, so several slots then point to each of them.

The final buckets do not depend on insertion order, so one aggregation computes eight doublings at once. Each resulting
directory level covers only the slots that overflowed in the previous level. A single skewed key therefore deepens one
path rather than the whole directory.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize, materialize_with_metrics
from hazeline.runtime.sizing import get_shuffle_partitions

KEY_BITS = 64
DOUBLINGS_PER_LEVEL = 8
# A partition's key range is at most this many bits wider than the widest bucket.
OWNER_SPAN_BITS = 3


@dataclass(frozen=True)
class Directory:
    """Directory levels of (`slot`, `bucket`) rows, keyed by the number of leading key bits that index each level.

    A bucket is a struct of `depth`, `prefix` and its size, `n_bytes`. It exceeds the capacity only if it holds a
    single key and so cannot be split further.
    """

    levels: dict[int, DataFrame]
    shallowest_depth: int
    largest_bucket: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by `key` range, adding the partition ID (`owner`) and the key's `bucket`.

        A bucket never spans partitions. The directory is co-partitioned with the rows, so they are shuffled once and
        nothing is broadcast, regardless of the directory's size.
        """
        target_bits = max(
            self.shallowest_depth - OWNER_SPAN_BITS,
            (get_shuffle_partitions(df) - 1).bit_length(),
        )
        partition_bits = min(target_bits, self.shallowest_depth)

        def repartition_by_prefix(keyed_df: DataFrame) -> DataFrame:
            with_owner = keyed_df.withColumn(
                "owner", _key_prefix(partition_bits).cast("int")
            )
            return with_owner.repartitionById(1 << partition_bits, "owner")

        df = repartition_by_prefix(df)
        for bits, slots in self.levels.items():
            level = repartition_by_prefix(
                slots.withColumn("key", shiftleft("slot", KEY_BITS - bits))
            )
            level = level.selectExpr("owner", "slot", f"bucket AS bucket_{bits}").hint(
                "shuffle_hash"
            )
            df = df.withColumn("slot", _key_prefix(bits)).join(
                level, ["owner", "slot"], "left"
            )
        bucket_cols = [f"bucket_{bits}" for bits in self.levels]
        return df.withColumn("bucket", coalesce(*bucket_cols)).drop(
            "slot", *bucket_cols
        )

    def slots(self) -> DataFrame:
        """Return the union of all levels, with columns `global_depth`, `slot` and the bucket's fields."""
        levels = (
            slots.select(lit(bits).alias("global_depth"), "slot", "bucket.*")
            for bits, slots in self.levels.items()
        )
        return reduce(DataFrame.union, levels)


def build_directory(sizes: DataFrame, capacity: int) -> Directory:
    """Build a directory from `sizes` (`key`, `n_bytes`), splitting each bucket until it fits or has only one key."""
    if capacity < 1:
        raise ValueError("A bucket must hold at least one byte")
    levels, min_depths, max_bucket_bytes = {}, [], 0
    for bits in range(DOUBLINGS_PER_LEVEL, KEY_BITS + 1, DOUBLINGS_PER_LEVEL):
        sizes = sizes.withColumn("slot", _key_prefix(bits))
        slots, metrics = materialize_with_metrics(
            _assign_min_depth_buckets(sizes, bits, capacity),
            depth="max(bucket.depth)",
            shallowest="coalesce(min(bucket.depth), 0)",
            largest="max(bucket.n_bytes)",
            overfull="count(*) - count(bucket)",
        )
        if metrics["depth"] is not None or not metrics["overfull"]:
            depth = metrics["depth"] or 0
            assigned = slots.where("bucket IS NOT NULL").withColumn(
                "slot", shiftrightunsigned("slot", bits - depth)
            )
            levels[depth] = materialize(assigned.distinct())
            min_depths.append(metrics["shallowest"])
            max_bucket_bytes = max(max_bucket_bytes, metrics["largest"] or 0)
        if not metrics["overfull"]:
            break
        sizes = lookup_join(
            sizes, slots.where("bucket IS NULL").select("slot"), ["slot"], "inner"
        )
    return Directory(levels, min(min_depths), max_bucket_bytes)


def _key_prefix(bits: int) -> Column:
    """Return the leading `bits` bits of `key`."""
    return (
        shiftrightunsigned("key", KEY_BITS - bits) if bits else col("key").bitwiseAND(0)
    )


def _assign_min_depth_buckets(sizes: DataFrame, bits: int, capacity: int) -> DataFrame:
    """Assign each slot the minimum-depth bucket that needs no split, or null if more bits are required."""
    slots = sizes.groupBy("slot").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    prefixes = slots.withColumn(
        "depth", expr(f"explode(sequence({bits - DOUBLINGS_PER_LEVEL}, {bits}))")
    )
    # A prefix spans at most 2 ** DOUBLINGS_PER_LEVEL slots, which bounds the window partition size.
    prefix_window = Window.partitionBy("depth", "prefix")
    buckets = prefixes.withColumn(
        "prefix", expr(f"shiftrightunsigned(slot, {bits} - depth)")
    ).select(
        "slot",
        struct(
            "depth", "prefix", F.sum("n_bytes").over(prefix_window).alias("n_bytes")
        ).alias("bucket"),
        (F.min("low").over(prefix_window) == F.max("high").over(prefix_window)).alias(
            "one_key"
        ),
    )
    return buckets.groupBy("slot").agg(
        expr(
            f"min(bucket) FILTER (WHERE bucket.n_bytes <= {capacity} OR one_key) AS bucket"
        )
    )

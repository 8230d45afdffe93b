"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from hazeline.runtime.scratch import materialize, materialize_with_metrics
from hazeline.runtime.sizing import fits_broadcast, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Keys with no more than this many sampled rows are too small to be worth salting.
MIN_SAMPLED_ROWS = 10
# Hot keys are split into salt buckets this many times smaller than an average partition, so they distribute evenly.
PIECES_PER_PARTITION = 32


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup_table` with few rows per key, keeping (`left`) or dropping (`inner`) unmatched rows.

    A table within the session's broadcast threshold is broadcast. A larger one is shuffled, and every key
    larger than an average partition, including null, is salted. Hot keys are detected by sampling `probe`,
    which defaults to `rows` and may be any cheaper table with the same key distribution. Sampling affects
    only the partitioning, never the result. If `probe` already has row counts per key, pass the name of the
    count column as `weight` to skip sampling.
    """
    if fits_broadcast(lookup_table):
        return equi_join(rows, broadcast(lookup_table), on, how, null_safe=null_safe)
    bucket_counts = hot_key_pieces(rows if probe is None else probe, on, weight)
    if not bucket_counts:
        return equi_join(rows, lookup_table, on, how, null_safe=null_safe)
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({"_hash": [*bucket_counts], "_pieces": [*bucket_counts.values()]})
        )
    )
    # The hash distributes distinct rows and the partition id distributes duplicates. The salt must be deterministic
    # across task retries, which rules out random numbers and also floating-point sums.
    integer_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    hash_expr = (
        f"bigint(hash({', '.join([*on, *integer_columns])})) + spark_partition_id()"
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(hot_keys, xxhash64(*on) == col("_hash"), "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop("_hash", "_pieces")

    salted_rows = with_salt(rows, f"int(pmod({hash_expr}, coalesce(_pieces, 1)))")
    replicated_lookup = with_salt(
        lookup_table, "explode(sequence(0, int(coalesce(_pieces, 1)) - 1))"
    )
    return equi_join(
        salted_rows, replicated_lookup, [*on, "_salt"], how, null_safe=null_safe
    ).drop("_salt")


def hot_key_pieces(
    rows: DataFrame, on: Sequence[str], weight: str | None = None
) -> dict[int, int]:
    """Map the hash of each key larger than an average shuffle partition to its number of salt buckets.

    There are fewer such keys than shuffle partitions, which bounds the data collected and broadcast.
    """
    sample_weight = col(weight) * SAMPLE_FRACTION if weight else lit(1)
    keys = rows.select(xxhash64(*on).alias("key_hash"), sample_weight.alias("sampled"))
    sample = keys if weight else keys.sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy("key_hash").agg(F.sum("sampled").alias("count"))
    avg_partition_size = counts.agg(
        F.sum("count") / get_shuffle_partitions(rows)
    ).scalar()
    hot_keys = counts.withColumn("average", avg_partition_size).where(
        f"count > greatest(average, {MIN_SAMPLED_ROWS})"
    )
    return dict(
        hot_keys.selectExpr(
            "key_hash", f"ceil({PIECES_PER_PARTITION} * count / average)"
        ).collect()
    )


def filter_history_by_keys(
    history: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return `keys`, which must be unique by `on`, and the matching rows of a large `history` table.

    The history is filtered on the min/max of each key column to enable Parquet data skipping. A micro-batch has few
    keys, so they are broadcast and the remaining history is scanned but never shuffled.
    """
    bound_exprs = {
        f"{agg}_{name}": f"{agg}({name})" for name in on for agg in ("min", "max")
    }
    keys, bounds = materialize_with_metrics(keys, **bound_exprs)
    for name in on:
        history = history.where(
            col(name).between(lit(bounds[f"min_{name}"]), lit(bounds[f"max_{name}"]))
        )
    return keys, materialize(history.join(keys.select(*on), list(on), "left_semi"))


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Join on same-named columns, keeping the left side's join keys. If `null_safe`, null matches null."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )

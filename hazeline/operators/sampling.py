"""Limit a table to its first complete batches or to a uniform sample of each group."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, xxhash64

from hazeline.operators.joins import lookup_join
from hazeline.operators.numbering import running_total
from hazeline.runtime.scratch import materialize


class BatchCutoff(NamedTuple):
    """The last batch to include, if any, and the cumulative row count through that batch."""

    last_batch: int | None
    n_rows: int


def find_batch_cutoff(
    df: DataFrame, target_rows: int, initial_count: int = 0
) -> BatchCutoff:
    """Find the cutoff when including batches in `batch_id` order until the row count reaches `target_rows`.

    Batches are never split, so the total may exceed the target. `initial_count` is the number of rows already included.
    """
    batch_sizes_df = df.groupBy("batch_id").agg(expr("count(*) AS n_rows"))
    totals_df = running_total(
        batch_sizes_df, ["batch_id"], "n_rows", "rows_before", start=initial_count
    ).rows
    included_df = totals_df.where(col("rows_before") < target_rows)
    return BatchCutoff(
        *included_df.selectExpr(
            "max(batch_id)", f"{initial_count} + coalesce(sum(n_rows), 0)"
        ).first()
    )


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, count_col: str, seed: int = 0
) -> DataFrame:
    """Sample exactly `sample_size` distinct rows per group, or all of them if the group has fewer.

    `count_col` holds the group's distinct row count before sampling.

    The rows with the lowest hashes are selected, so the sample is uniform and independent of partitioning.
    Rows are pre-filtered by a hash threshold to limit the input to the window. The threshold has a margin of
    ten standard deviations, so the probability of keeping too few rows is below 1e-21.
    """
    distinct_df = materialize(df.distinct())
    counts_df = materialize(
        distinct_df.groupBy(group_col).agg(expr(f"count(*) AS {count_col}"))
    )
    normalized_hash = xxhash64(*df.columns, lit(seed)) / 2.0**64 + 0.5
    oversample_size = sample_size + 10 * sample_size**0.5 + 100
    group_window = Window.partitionBy(group_col).orderBy("_draw", *df.columns)
    return (
        lookup_join(
            distinct_df.withColumn("_draw", normalized_hash),
            counts_df,
            [group_col],
            null_safe=True,
        )
        .where(col("_draw") <= oversample_size / col(count_col))
        .withColumn("_place", row_number().over(group_window))
        .where(col("_place") <= sample_size)
        .drop("_draw", "_place")
    )

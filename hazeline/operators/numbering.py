"""Consecutive row numbers and running totals over a whole table, without a single-partition window.

The table is range-partitioned by the sort order. Each range is numbered independently and materialized, so that
recomputation cannot change the boundaries. Each range is then offset by the total of the preceding ranges. Only
those totals, one per partition or file split, are collected to the driver.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize, materialize_with_metrics
from hazeline.runtime.sizing import choose_partition_count

# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_PLACE_IN_PARTITION = f"(monotonically_increasing_id() & {(1 << 33) - 1}) + 1"
# Up to this many offsets are inlined as literals, avoiding a join for small tables. Beyond that, a lookup table is used.
MAX_INLINE_OFFSETS = 32


class NumberedRows(NamedTuple):
    """Numbered rows and the final value of the counter."""

    rows: DataFrame
    last: int


def number_rows(ordered: DataFrame, name: str, after: int = 0) -> NumberedRows:
    """Number the rows of a sorted DataFrame `after` + 1, `after` + 2, ... in a new column `name`."""
    ranges = ordered.selectExpr(
        "*", "spark_partition_id() AS _range", f"{_PLACE_IN_PARTITION} AS {name}"
    )
    return _apply_range_offsets(ranges, name, "count(*)", after)


def number_file_rows(rows: DataFrame, key: str, name: str) -> NumberedRows:
    """Number rows from 1 in order of a unique `key`, optimized for files that are already sorted by it.

    If no two file splits overlap in `key`, the splits serve as the ranges and no shuffle is needed. Otherwise
    this falls back to a global sort.
    """
    split_expr = "xxhash64(spark_partition_id(), input_file_name(), input_file_block_start()) AS _split"
    numbered = materialize(
        rows.selectExpr("*", split_expr)
        .sortWithinPartitions(key)
        .selectExpr("*", f"{_PLACE_IN_PARTITION} AS {name}")
    )
    split_stats = numbered.groupBy("_split").agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.min(name).alias("first"),
        count("*").alias("size"),
    )
    splits = sorted(split_stats.collect(), key=lambda split: split.low)
    if any(previous.high >= current.low for previous, current in pairwise(splits)):
        return number_rows(numbered.drop("_split", name).orderBy(key), name)
    *starts, next_number = accumulate((split.size for split in splits), initial=1)
    offsets = {
        "_split": pa.array([split["_split"] for split in splits], pa.int64()),
        "_shift": pa.array(
            [start - split.first for start, split in zip(starts, splits, strict=True)],
            pa.int64(),
        ),
    }
    with_offsets = lookup_join(
        numbered, rows.sparkSession.createDataFrame(pa.table(offsets)), ["_split"]
    )
    return NumberedRows(
        with_offsets.withColumn(name, expr(f"{name} + _shift")).drop(
            "_split", "_shift"
        ),
        next_number - 1,
    )


def running_total(
    rows: DataFrame, order: list[str], weight: str, name: str, start: int = 0
) -> NumberedRows:
    """Add column `name`: `start` plus the sum of the integer `weight` over all earlier rows. `order` must be a unique key."""
    range_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_ranges = choose_partition_count(rows)
    ranges = (
        rows.repartitionByRange(n_ranges, *order)
        .withColumn("_range", spark_partition_id())
        # The window would otherwise hash-partition the range ids, putting several ranges in one task and none in others.
        .repartitionById(n_ranges, "_range")
        .withColumn(name, F.sum(weight).over(range_window) - col(weight))
    )
    return _apply_range_offsets(ranges, name, f"sum({weight})", start)


def _apply_range_offsets(
    ranges: DataFrame, name: str, size: str, start: int
) -> NumberedRows:
    ranges, metrics = materialize_with_metrics(
        ranges, total=f"coalesce({size}, 0)", several="max(_range) > 0"
    )
    sizes = (
        dict(ranges.groupBy("_range").agg(expr(size)).collect())
        if metrics["several"]
        else {0: metrics["total"]}
    )
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=-1) + 1)),
            initial=start,
        )
    )
    if len(offsets) <= MAX_INLINE_OFFSETS:
        offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    else:
        offset_table = pa.table(
            {"_range": pa.array(range(len(offsets)), pa.int32()), "_shift": offsets}
        )
        ranges = lookup_join(
            ranges, ranges.sparkSession.createDataFrame(offset_table), ["_range"]
        )
        offset_expr = "_shift"
    return NumberedRows(
        ranges.withColumn(name, expr(f"{name} + {offset_expr}")).drop(
            "_range", "_shift"
        ),
        offsets[-1],
    )

"""Mix sources to target weights that change over the course of training.

Each source has a piecewise linear weight schedule. Its integral determines the source's share of the token budget,
and the integral up to a given time is the cumulative demand for those tokens. A source's documents are queued in a
deterministic pseudo-random order that repeats each epoch. Inverting the cumulative demand at a document's offset in
that queue gives its training position, and a range sort by position interleaves the sources.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    sqrt,
    transform,
    when,
    xxhash64,
)

from hazeline.llm.rows import (
    column,
    content_hash,
    pack_rows,
    salt_skewed_keys,
    text_or_empty,
    unpack_rows,
)
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize
from hazeline.runtime.sizing import get_shuffle_partitions

# Split each source into at least this many hash ranges (`stretch`) per shuffle partition, to avoid skew on large sources.
RANGES_PER_PARTITION = 4
# Ids with more rows than this are salted, so their rows are no longer adjacent in the queue.
MAX_ROWS_PER_KEY = 1000


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_curriculum(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return every row of `docs` with its `size`, its source's `source_size` and `target`, and its training `positions`.

    `schedule` has one row per knot: `source`, `time` and a non-negative `weight`. Knots with the same source and time
    are averaged, and a source has zero weight outside its knots. The total budget is `budget_share` of the corpus size.
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed by weight.

    A document gets a position, in schedule time, for each epoch in which its midpoint offset is below the target, so
    a source misses its target by at most half a document. The plan depends on `seed` but not on partitioning.

    A null source is treated like any other. Sources without a schedule and documents of null or zero size get no
    positions. Long documents are never split. Duplicate rows and rows with a null id each count as a document. The
    four output columns replace input columns of the same name; all others pass through. Empty input returns no rows.
    """
    rows = pack_rows(
        docs,
        source=_source_key(column(source)),
        size=greatest(size.cast("bigint"), lit(0)),
        key=xxhash64(lit(seed), column(key), lit("curriculum")),
        content=content_hash(docs),
    )
    rows = salt_skewed_keys(
        rows, rows.groupBy("key").count().where(col("count") > MAX_ROWS_PER_KEY)
    )
    range_bits = (RANGES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length()
    rows = rows.withColumn("stretch", shiftright("key", 64 - range_bits))

    range_sizes = materialize(
        rows.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )
    source_sizes = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_integrate_schedule(schedule), "source", "left").fillna(
            {"area": 0.0}
        )
    )
    range_offsets = range_sizes.select(
        "source",
        "stretch",
        _exclusive_running_sum(["source"], ["stretch"]).alias("stretch_start"),
    )
    range_offsets = materialize(
        range_offsets.join(
            _allocate_token_targets(sources, budget_share, max_epochs), "source"
        )
    )

    with_midpoints = lookup_join(rows, range_offsets, ["source", "stretch"]).withColumn(
        "middle",
        col("stretch_start")
        + _exclusive_running_sum(["source", "stretch"], ["key", "content"])
        + col("size") / 2,
    )
    epoch_offsets = expr(
        f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + middle)"
    )
    selected_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected_offsets,
        lambda offset: _invert_cumulative_area(offset / col("target") * col("area")),
    )
    return unpack_rows(
        with_midpoints.withColumn("positions", positions),
        "size",
        "source_size",
        "target",
        "positions",
    )


def build_training_order(plan: DataFrame, *, source: str = "source") -> DataFrame:
    """Explode the plan into one row per document and `epoch`, range-sorted by `position`.

    Ties can only occur between different sources, and are broken by source name.
    """
    exploded = pack_rows(plan, source=column(source)).select(
        "*", posexplode("row.positions").alias("epoch", "position")
    )
    return unpack_rows(
        exploded.orderBy("position", "source"), "epoch", "position"
    ).drop("positions")


def mix(
    docs: DataFrame,
    schedule: DataFrame,
    size: Column,
    *,
    key: str = "doc_id",
    source: str = "source",
    **options,
) -> DataFrame:
    """Return the rows selected by `plan_curriculum` in training order, once per planned epoch, with columns unchanged."""
    rows = pack_rows(docs, doc_id=column(key), source=column(source), size=size)
    return unpack_rows(
        build_training_order(plan_curriculum(rows, schedule, col("size"), **options))
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key, so that joins and windows share one partitioning. The null source gets its own key."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _exclusive_running_sum(
    partition_by: list[str], order_by: list[str], value_column: str = "size"
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_column).over(preceding_rows), lit(0))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return the `area` under each source's schedule and its `segments` with positive area, ordered by time."""
    weight = expr(
        "IF(weight < 0, raise_error('A weight must not be negative'), double(weight))"
    )
    knots = (
        schedule.dropna(subset=["time", "weight"])
        .groupBy(
            _source_key(col("source")).alias("source"),
            col("time").cast("double").alias("time"),
        )
        .agg(avg(weight).alias("weight"))
    )
    time_window = Window.partitionBy("source").orderBy("time")
    duration, weight_delta = (
        lead(name).over(time_window) - col(name) for name in ("time", "weight")
    )
    segments = knots.withColumns(
        {
            "slope": weight_delta / duration,
            "area": (col("weight") + weight_delta / 2) * duration,
        }
    )
    cumulative = segments.where("area > 0").withColumn(
        "before", _exclusive_running_sum(["source"], ["time"], "area")
    )
    return cumulative.groupBy("source").agg(
        expr("max(before + area) AS area"),
        expr(
            "sort_array(collect_list(struct(time, before, weight, slope))) AS segments"
        ),
    )


def _allocate_token_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: increase the tokens per unit area until no more sources reach their cap."""
    token_cap = col("source_size") * max_epochs
    tokens_per_area, n_capped = 0.0, -1
    while True:
        is_capped = (col("area") > 0) & (col("area") * tokens_per_area >= token_cap)
        totals = sources.agg(
            F.sum("source_size").alias("size"),
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, token_cap).otherwise(0)).alias("settled"),
            # Sum as decimal so that the total does not depend on row order.
            F.sum(when(~is_capped, col("area").cast("decimal(38, 18)"))).alias(
                "open_area"
            ),
        ).first()
        if totals.n_full <= n_capped or not totals.open_area:
            return sources.withColumn(
                "target", least(col("area") * tokens_per_area, token_cap.cast("double"))
            )
        n_capped = totals.n_full
        tokens_per_area = max(
            tokens_per_area,
            (budget_share * totals.size - totals.settled) / float(totals.open_area),
        )


def _invert_cumulative_area(area: Column) -> Column:
    """Return the time at which the schedule's integral reaches `area`, solving the quadratic in a form valid for zero slope."""
    segment = element_at(
        F.filter("segments", lambda segment: segment.before < area), -1
    )
    remaining_area = area - segment.before
    final_weight = sqrt(
        greatest(
            segment.weight * segment.weight + 2 * segment.slope * remaining_area,
            lit(0.0),
        )
    )
    return segment.time + 2 * remaining_area / (segment.weight + final_weight)

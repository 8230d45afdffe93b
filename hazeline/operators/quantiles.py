"""Exact quantiles and box plot statistics for groups of any size.

Spark's `percentile` collects all of a group's values in one task. This module instead counts values in histogram
cells, which gives the rank range of each cell. Only cells containing a target rank are subdivided, repeatedly, until
each holds one distinct value. Only counts are shuffled, but the input is scanned several times, so it should be
materialized.

Quantile q lies at the zero-based rank q * (n - 1) and is linearly interpolated between the two adjacent ranks.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize, materialize_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# A cell with more rows than this is split into equal-width sub-cells before grouping by distinct value.
MAX_ROWS_TO_RANK = 100_000
PARTS_PER_CELL = 4096
# The initial cells are 1.6% wide on a log scale, so they suit any value range and their number is bounded.
_BAND = "coalesce(signum(value) * (rint(64 * ln(abs(value))) + 65536), 0)"
# Distance from a quartile to its outlier fence (1.5 * IQR). The epsilon keeps a value exactly on the fence an inlier.
_REACH = "(1.5D * (q3 - q1) + 1e-9)"


def outlier_side(value: str) -> str:
    """Return SQL that labels an outlier 'below' or 'above' using the `q1` and `q3` columns, and is null for inliers."""
    return f"CASE WHEN q1 - {value} > {_REACH} THEN 'below' WHEN {value} - q3 > {_REACH} THEN 'above' END"


def exact_quantile(rows: DataFrame, value: str, q: float) -> float | None:
    """Return quantile `q` of a column's non-null values, or None if there are none."""
    result_rows = _compute_quantiles(
        _select_non_null_values(rows, [], value), [], {"quantile": q}
    ).collect()
    return result_rows[0]["quantile"] if result_rows else None


def compute_quartiles(rows: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Compute and materialize `n_obs`, `q1`, `median` and `q3` for each group with non-null values."""
    return materialize(
        _compute_quantiles(
            _select_non_null_values(rows, group_cols, value), group_cols, QUARTILES
        )
    )


def box_summary(rows: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Compute each group's quartiles, whiskers (min and max excluding outliers) and outlier count."""
    return (
        lookup_join(
            _select_non_null_values(rows, group_cols, value),
            compute_quartiles(rows, group_cols, value),
            group_cols,
            null_safe=True,
        )
        .selectExpr("*", f"{outlier_side('value')} IS NULL AS ordinary")
        .groupBy(*group_cols, "n_obs", *QUARTILES)
        .agg(
            expr("min(IF(ordinary, value, NULL)) AS whisker_low"),
            expr("max(IF(ordinary, value, NULL)) AS whisker_high"),
            expr("count_if(NOT ordinary) AS n_outliers"),
        )
    )


def _select_non_null_values(
    rows: DataFrame, group_cols: list[str], value: str
) -> DataFrame:
    return rows.select(*group_cols, col(value).alias("value")).where(
        "value IS NOT NULL"
    )


def _compute_quantiles(
    values_df: DataFrame, group_cols: list[str], quantiles: Mapping[str, float]
) -> DataFrame:
    values_df = values_df.selectExpr("*", f"{_BAND} AS band")
    bands_df = _count_cells(
        values_df.selectExpr("*", "0L AS start"), [*group_cols, "band", "start"]
    )
    cells_df = _filter_quantile_cells(
        quantiles.values(),
        bands_df.withColumn(
            "n_obs", F.sum("copies").over(_sibling_cells_window(group_cols))
        ),
        group_cols,
    )
    is_final_pass = False
    while not is_final_pass:
        cells_df, metrics = materialize_with_metrics(
            cells_df, crowd="coalesce(max(IF(low < high, copies, 0)), 0)"
        )
        is_final_pass = metrics["crowd"] <= MAX_ROWS_TO_RANK
        part_expr = (
            "value"
            if is_final_pass
            else f"floor(try_divide(value - low, high - low) * {PARTS_PER_CELL})"
        )
        candidates_df = lookup_join(
            values_df, cells_df, [*group_cols, "band"], "inner", null_safe=True
        ).where("value BETWEEN low AND high")
        parts_df = candidates_df.selectExpr(
            *group_cols,
            "band",
            "n_obs",
            "first_rank AS start",
            f"{part_expr} AS part",
            "value",
        )
        cells_df = _filter_quantile_cells(
            quantiles.values(),
            _count_cells(parts_df, [*group_cols, "band", "n_obs", "start", "part"]),
            group_cols,
        )
    quantile_exprs = []
    for name, q in quantiles.items():
        lower, upper = (
            f"max(IF(first_rank <= {round_fn}({_quantile_rank(q)}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs.append(
            expr(
                f"{lower} + ({upper} - {lower}) * ({_quantile_rank(q)} - floor({_quantile_rank(q)})) AS {name}"
            )
        )
    return cells_df.groupBy(*group_cols, "n_obs").agg(*quantile_exprs)


def _count_cells(values_df: DataFrame, cell_cols: list[str]) -> DataFrame:
    return values_df.groupBy(cell_cols).agg(
        *map(expr, ("count(*) AS copies", "min(value) AS low", "max(value) AS high"))
    )


def _sibling_cells_window(group_cols: list[str]) -> WindowSpec:
    """Return a window over the cells split from the same parent cell, whose ranks begin at `start`."""
    return Window.partitionBy(*group_cols, "start")


def _filter_quantile_cells(
    quantiles: Collection[float], cells_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add `first_rank` and keep the cells that contain the floor or ceiling of any quantile's rank."""
    first_rank = (
        col("start")
        + F.sum("copies").over(_sibling_cells_window(group_cols).orderBy("low"))
        - col("copies")
    )
    conditions = (
        f"first_rank <= ceil({_quantile_rank(q)}) AND first_rank + copies > floor({_quantile_rank(q)})"
        for q in quantiles
    )
    return cells_df.withColumn("first_rank", first_rank).where(" OR ".join(conditions))


def _quantile_rank(q: float) -> str:
    return f"({q}D * (n_obs - 1))"

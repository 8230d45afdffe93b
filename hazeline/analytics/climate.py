"""Queries comparing AOD with weather, for the live dashboard's climate panels."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from hazeline.analytics.overview import STATION_COLUMNS, scatter_pairs
from hazeline.analytics.star import Star, all_not_null
from hazeline.operators.moments import compute_moments
from hazeline.schemas import CLIMATE_MEASURES


def compute_site_climate_means(
    star: Star, measures: Sequence[str] = CLIMATE_MEASURES
) -> DataFrame:
    """Compute `aod_mean` and `climate_mean` per station and measure, both over facts where the measure is non-null."""
    measure_structs = ", ".join(f"""struct(
            '{name}' AS climate_name,
            try_divide(sum(IF({name}_count > 0, aod_value_sum, NULL)),
                       sum(IF({name}_count > 0, aod_value_count, NULL))) AS aod_mean,
            try_divide(sum({name}_sum), sum({name}_count)) AS climate_mean,
            sum({name}_count) AS n_obs)""" for name in measures)
    return (
        star.tallies(STATION_COLUMNS, ["aod_value", *measures])
        .where(all_not_null(STATION_COLUMNS))
        .groupBy(*STATION_COLUMNS)
        .agg(expr(f"array({measure_structs}) AS means"))
        .select(*STATION_COLUMNS, inline("means"))
        .where("n_obs > 0")
    )


def site_climate_long(
    star: Star, measures: Sequence[str] = CLIMATE_MEASURES
) -> DataFrame:
    """Unpivot `compute_site_climate_means` into AOD and measure rows, so a map can plot them as separate markers."""
    return compute_site_climate_means(star, measures).selectExpr(
        *STATION_COLUMNS,
        "climate_name",
        "stack(2, 'AOD', aod_mean, climate_name, climate_mean) AS (metric, mean_value)",
        "n_obs",
    )


def monthly_climate(
    star: Star, measures: Sequence[str] = CLIMATE_MEASURES
) -> DataFrame:
    """Compute the monthly mean of each measure, alongside mean AOD over all facts in that month."""
    return (
        star.means(
            ["year_month"], aod_mean="aod_value", **{name: name for name in measures}
        )
        .unpivot(
            ["year_month", "aod_mean"], list(measures), "climate_name", "climate_mean"
        )
        .select("year_month", "climate_name", "aod_mean", "climate_mean")
    )


def climate_pairs(star: Star, measures: Sequence[str] = CLIMATE_MEASURES) -> DataFrame:
    """Return all scatter points of AOD vs. the Angstrom exponent and, for facts with coordinates, vs. each measure."""
    label_columns = ["particle_group", "site_name", "country"]
    required_columns = {"angstrom_exponent": ()} | dict.fromkeys(
        measures, ("latitude", "longitude")
    )
    return scatter_pairs(star, required_columns, label_columns).select(
        "x_name", "fact_id", "x_value", "aod_value", *label_columns
    )


def correlation_matrix(
    star: Star, measures: Sequence[str] = CLIMATE_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair among AOD and the measures, using only complete rows."""
    columns = ["aod_value", *measures]
    moments = compute_moments(star.rows(*columns), columns)
    matrix_data = {
        "x_name": [name for name in columns for _ in columns],
        "y_name": columns * len(columns),
        "correlation": pa.array(moments.correlation().ravel(), from_pandas=True),
        "n_obs": [moments.n_rows] * len(columns) ** 2,
    }
    return star.facts.sparkSession.createDataFrame(pa.table(matrix_data))

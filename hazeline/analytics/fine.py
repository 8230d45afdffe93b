"""Queries for the fine-particle dashboard panels. Each takes a `Star` filtered by `select_fine`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, unix_date, when

from hazeline.analytics.overview import scatter_pairs
from hazeline.analytics.star import Star, mean, n_obs, subtotal_aggregates
from hazeline.functions.bins import Bins
from hazeline.operators.joins import lookup_join
from hazeline.operators.quantiles import (
    box_summary,
    exact_quantile,
    outlier_side,
    compute_quartiles,
)
from hazeline.runtime.scratch import materialize
from hazeline.schemas import CLIMATE_MEASURES, WEATHER_MEASURES

HIGH_QUANTILE = 0.9
HEATMAP_BINS = 20
HEATMAP_AXES = ("temperature_2m_mean", "relative_humidity_2m_mean")
CONDITIONS = ("precipitable_water", *CLIMATE_MEASURES)

_PROFILE_MEASURES = {"aod_mean": "aod_value"} | {name: name for name in CONDITIONS}
_EPISODE_MEANS = {
    "temperature_mean": "temperature_2m_mean",
    "humidity_mean": "relative_humidity_2m_mean",
    "wind_mean": "wind_speed_10m_max",
}


def build_enriched_view(fine: Star, weather_id_column: str = "id_weather") -> DataFrame:
    """Return one denormalized row per fact, with its date, station and weather attributes."""
    return fine.rows(
        "fact_id",
        *("obs_date", "obs_year", "obs_month", "obs_day"),
        *("site_name", "latitude", "longitude"),
        *("particle_type", "aod_value", "angstrom_exponent", "precipitable_water"),
        weather_id_column,
        *WEATHER_MEASURES,
    )


def compute_high_aod_threshold(
    fine: Star, quantile: float = HIGH_QUANTILE
) -> float | None:
    """Return the inclusive high-AOD threshold as an exact quantile of the selected facts, or None if there are none."""
    return exact_quantile(fine.rows("aod_value"), "aod_value", quantile)


def aod_level(threshold: float | None) -> Column:
    """Return a column that is 'high' when AOD is at or above the threshold and 'low' otherwise."""
    return when(col("aod_value") >= lit(threshold), "high").otherwise("low")


def compute_kpis(fine: Star) -> DataFrame:
    """Return one row with the fact count, distinct station name count, mean AOD and high-AOD threshold."""
    materialized = fine.stored("site_name", "aod_value")
    return materialized.tallies(["site_name"], ["aod_value"]).agg(
        n_obs(),
        expr("count(DISTINCT site_name) AS n_sites"),
        mean("aod_value", "aod_mean"),
        lit(compute_high_aod_threshold(materialized)).cast("double").alias("aod_p90"),
    )


def compute_daily_means(fine: Star) -> DataFrame:
    """Compute daily mean AOD across all stations."""
    return fine.means(["obs_date"], aod_mean="aod_value")


def site_profile(fine: Star) -> DataFrame:
    """Compute the means of AOD, precipitable water and the climate measures for each named station."""
    return fine.means(["site_name", "latitude", "longitude"], **_PROFILE_MEASURES)


def variable_pairs(fine: Star) -> DataFrame:
    """Return all scatter points of AOD vs. the Angstrom exponent and each of `CONDITIONS`, with year and station."""
    return scatter_pairs(
        fine,
        dict.fromkeys(("angstrom_exponent", *CONDITIONS), ()),
        ["obs_year", "site_name"],
    )


def monthly_resample(fine: Star) -> DataFrame:
    """Resample AOD and `CONDITIONS` to monthly means, keyed by `month_end`. Gaps are filled with null means."""
    monthly_means = materialize(
        fine.means(["year_month"], **_PROFILE_MEASURES).selectExpr(
            "to_date(year_month, 'yyyy-MM') AS month", "n_obs", *_PROFILE_MEASURES
        )
    )
    date_spine = monthly_means.selectExpr(
        "explode(sequence(min(month), max(month), INTERVAL 1 MONTH)) AS month"
    )
    return date_spine.join(monthly_means, "month", "left").selectExpr(
        "last_day(month) AS month_end",
        "coalesce(n_obs, 0) AS n_obs",
        *_PROFILE_MEASURES,
    )


def climate_heatmap(
    fine: Star,
    x: str = HEATMAP_AXES[0],
    y: str = HEATMAP_AXES[1],
    n_bins: int = HEATMAP_BINS,
) -> DataFrame:
    """Compute mean AOD on a grid of equal-width bins of two variables, over facts where both are non-null."""
    if x == y:
        raise ValueError(f"A heatmap needs two different variables, not {x} twice")
    facts = fine.stored("aod_value", x, y).facts.dropna(subset=[x, y])
    x_range, y_range = facts.selectExpr(
        *(
            f"array(coalesce(min({name}), 0), coalesce(max({name}), 0))"
            for name in (x, y)
        )
    ).first()
    x_bins = Bins(*x_range, n_bins)
    y_bins = Bins(*y_range, n_bins)
    return (
        facts.groupBy(
            x_bins.number(col(x)).alias("x_bin"), y_bins.number(col(y)).alias("y_bin")
        )
        .agg(expr("count(*) AS n_obs"), expr("avg(aod_value) AS aod_mean"))
        .select(
            "x_bin",
            "y_bin",
            F.round(x_bins.lower_edge(col("x_bin")), 6).alias("x_low"),
            F.round(y_bins.lower_edge(col("y_bin")), 6).alias("y_low"),
            "n_obs",
            "aod_mean",
        )
    )


def unpivot_conditions_by_level(
    fine: Star, threshold: float | None, variables: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Unpivot to one row per fact and non-null variable, labeled with the fact's `aod_level`."""
    return (
        fine.rows("fact_id", "aod_value", *variables)
        .withColumn("aod_level", aod_level(threshold))
        .unpivot(
            ["fact_id", "aod_level"], list(variables), "variable_name", "variable_value"
        )
        .where("variable_value IS NOT NULL")
    )


def compute_level_box_stats(conditions: DataFrame) -> DataFrame:
    """Compute box plot statistics per AOD level and variable from the output of `unpivot_conditions_by_level`."""
    return box_summary(conditions, ["aod_level", "variable_name"], "variable_value")


def compute_high_low_box_stats(
    fine: Star, variables: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute box plot statistics for each variable, split by high and low AOD."""
    materialized = fine.stored("fact_id", "aod_value", *variables)
    return compute_level_box_stats(
        unpivot_conditions_by_level(
            materialized, compute_high_aod_threshold(materialized), variables
        )
    )


def high_low_outliers(fine: Star, variables: Sequence[str] = CONDITIONS) -> DataFrame:
    """Return the outliers beyond the whiskers of `compute_high_low_box_stats`, with the `side` each falls on."""
    materialized = fine.stored("fact_id", "aod_value", *variables)
    conditions = unpivot_conditions_by_level(
        materialized, compute_high_aod_threshold(materialized), variables
    )
    group_keys = ["aod_level", "variable_name"]
    return (
        lookup_join(
            conditions,
            compute_quartiles(conditions, group_keys, "variable_value"),
            group_keys,
        )
        .selectExpr(*conditions.columns, f"{outlier_side('variable_value')} AS side")
        .where("side IS NOT NULL")
    )


def high_aod_episodes(fine: Star) -> DataFrame:
    """Find each station's runs of consecutive days with high-AOD facts, with those facts' peak AOD and mean weather."""
    measures = list(_EPISODE_MEANS.values())
    materialized = fine.stored("site_name", "obs_date", "aod_value", *measures)
    high_aod_days = (
        materialized.tallies(["site_name", "obs_date", "aod_value"], measures)
        .where(aod_level(compute_high_aod_threshold(materialized)) == "high")
        .dropna(subset=["site_name", "obs_date"])
        .groupBy("site_name", "obs_date")
        .agg(expr("max(aod_value) AS peak_aod"), *subtotal_aggregates(measures))
    )
    # Each station now has at most one row per day, which bounds the window partition size.
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_num = row_number().over(Window.partitionBy("site_name").orderBy("obs_date"))
    return (
        high_aod_days.withColumn("run", unix_date("obs_date") - row_num)
        .groupBy("site_name", "run")
        .agg(
            expr("min(obs_date) AS start_date"),
            expr("max(obs_date) AS end_date"),
            expr("count(*) AS n_days"),
            n_obs(),
            expr("max(peak_aod) AS peak_aod"),
            *(mean(measure, alias) for alias, measure in _EPISODE_MEANS.items()),
        )
        .drop("run")
    )

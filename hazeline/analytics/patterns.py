"""Network-wide patterns: dominant particle types, seasonality, trends and hotspots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, try_divide

from hazeline.analytics.star import Star, all_not_null, mean, n_obs, subtotal_aggregates
from hazeline.functions.coordinates import is_valid_position
from hazeline.operators.numbering import number_rows
from hazeline.operators.proximity import find_connected_regions
from hazeline.runtime.scratch import materialize

REGION_LINK_KM = 50.0
# Treat means within this tolerance as equal, since floating-point sums depend on summation order.
MEAN_TOLERANCE = 1e-9


def find_dominant_particle_type(star: Star) -> DataFrame:
    """Count facts by particle group for each station name and continent, and report if Fine or Coarse dominates."""
    group_keys = ["site_name", "continent", "particle_group"]
    return (
        star.tallies(group_keys)
        .groupBy(*group_keys)
        .agg(*subtotal_aggregates([]))
        .selectExpr(
            "*",
            "stack(2, 'site', site_name, 'continent', continent) AS (area_kind, area_name)",
        )
        .where("area_name IS NOT NULL")
        .groupBy("area_kind", "area_name")
        .agg(
            *(
                n_obs(f"n_{group.lower()}", f"particle_group = '{group}'")
                for group in ("Fine", "Coarse", "Other")
            )
        )
        .selectExpr(
            "*",
            "try_divide(n_fine, n_fine + n_coarse) AS fine_share",
            "CASE WHEN n_fine > n_coarse THEN 'Fine' WHEN n_coarse > n_fine THEN 'Coarse' END AS dominant",
        )
    )


def compute_seasonal_cycle(star: Star) -> DataFrame:
    """Compute and rank mean AOD by calendar month per continent and particle group, indexed to the all-month mean."""
    group_keys = ["continent", "particle_group", "year_month"]
    group_window = Window.partitionBy("continent", "particle_group")
    overall_mean = try_divide(
        F.sum("aod_value_sum").over(group_window),
        F.sum("aod_value_count").over(group_window),
    )
    return (
        star.tallies(group_keys, ["aod_value"])
        .where(all_not_null(group_keys))
        .groupBy(
            "continent", "particle_group", expr("int(right(year_month, 2)) AS month_no")
        )
        .agg(
            n_obs(), mean("aod_value", "aod_mean"), *subtotal_aggregates(["aod_value"])
        )
        .select(
            *("continent", "particle_group", "month_no", "n_obs", "aod_mean"),
            try_divide("aod_mean", overall_mean).alias("seasonal_index"),
            row_number()
            .over(group_window.orderBy(F.round("aod_mean", 9).desc(), "month_no"))
            .alias("peak_rank"),
        )
    )


def compute_site_trends(star: Star) -> DataFrame:
    """Compute the least-squares slope of monthly mean AOD, in AOD per year, by station name and particle group."""
    return (
        star.means(["site_name", "particle_group", "year_month"], aod_mean="aod_value")
        .selectExpr(
            "*",
            "int(left(year_month, 4)) + (int(right(year_month, 2)) - 1) / 12 AS years",
        )
        .groupBy("site_name", "particle_group")
        .agg(
            expr("count(*) AS n_months"),
            expr("min(year_month) AS first_month"),
            expr("max(year_month) AS last_month"),
            expr("regr_slope(aod_mean, years) AS slope_per_year"),
        )
        .where("n_months >= 2")
    )


def rank_hotspots(star: Star) -> DataFrame:
    """Rank all station names by the fraction of their reporting months with mean AOD above the network mean."""
    group_keys = ["site_name", "year_month"]
    site_monthly_means = materialize(
        star.tallies(group_keys, ["aod_value"])
        .where(all_not_null(group_keys))
        .groupBy(*group_keys)
        .agg(mean("aod_value", "site_mean"), *subtotal_aggregates(["aod_value"]))
    )
    network_monthly_means = site_monthly_means.groupBy("year_month").agg(
        mean("aod_value", "network_mean")
    )
    site_stats = (
        site_monthly_means.join(broadcast(network_monthly_means), "year_month")
        .groupBy("site_name")
        .agg(
            expr("count(*) AS n_months"),
            expr(f"count_if(site_mean - network_mean > {MEAN_TOLERANCE}) AS n_above"),
            mean("aod_value", "aod_mean"),
        )
        .selectExpr(
            "site_name",
            "n_months",
            "n_above",
            "n_above / n_months AS above_share",
            "aod_mean",
        )
    )
    return number_rows(
        site_stats.orderBy(desc("above_share"), desc("n_months"), "site_name"),
        "hotspot_rank",
    ).rows


def find_hotspot_regions(star: Star, link_km: float = REGION_LINK_KM) -> DataFrame:
    """Group stations with mean AOD above the network mean into connected components, linking those within `link_km`."""
    group_keys = ["id_site", "latitude", "longitude"]
    stations = materialize(
        star.tallies(group_keys, ["aod_value"])
        .groupBy(*group_keys)
        .agg(mean("aod_value", "aod_mean"), *subtotal_aggregates(["aod_value"]))
    )
    network_mean = stations.agg(mean("aod_value", "network_mean")).scalar()
    hotspots = stations.where(
        is_valid_position(col("latitude"), col("longitude"))
    ).where(col("aod_mean") - network_mean > MEAN_TOLERANCE)
    return find_connected_regions(
        hotspots.select(*group_keys, "aod_mean"), "id_site", link_km
    ).drop("latitude", "longitude")

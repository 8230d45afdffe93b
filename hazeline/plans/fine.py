"""Fine-particle dashboard queries over the enriched fine-particle facts from 2015 to 2024."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import fine
from hazeline.analytics.selection import select_fine
from hazeline.jobs.dashboards import refresh_fine_dashboard
from hazeline.plans.inputs import load_fine_star, create_store, load_star
from hazeline.schemas import DIM_DATE, DIM_SITE, DIM_WEATHER
from hazeline.sources.tables import read_table

LOWLAND_MAX_ELEVATION_M = 500


def fine_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all fine-particle dashboard tables and return the panel means."""
    star = load_star(spark, data_dir, DIM_DATE, DIM_SITE, DIM_WEATHER)
    return refresh_fine_dashboard(star, create_store(spark, "fine_dashboard"))


def fine_enriched_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected facts joined to the date, site and weather dimensions."""
    return fine.build_enriched_view(load_fine_star(spark, data_dir))


def fine_selection_pairs(
    spark: SparkSession,
    data_dir: str,
    years: tuple[int, int] = (2017, 2023),
    sites: Sequence[str] | None = None,
) -> DataFrame:
    """Return scatter points of AOD against each variable for the given years and sites (lowland sites by default)."""
    lowland_sites_df = read_table(spark, data_dir, "dim_site").where(
        f"elevation <= {LOWLAND_MAX_ELEVATION_M}"
    )
    return fine.variable_pairs(
        select_fine(
            load_fine_star(spark, data_dir),
            years,
            lowland_sites_df if sites is None else sites,
        )
    )


def fine_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs, including the exact 90th percentile of AOD."""
    return fine.compute_kpis(load_fine_star(spark, data_dir))


def fine_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean AOD across all sites."""
    return fine.compute_daily_means(load_fine_star(spark, data_dir))


def fine_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of AOD, precipitable water and the climate measures per site."""
    return fine.site_profile(load_fine_star(spark, data_dir))


def fine_monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample AOD, precipitable water and the climate measures to monthly means, including months with no data."""
    return fine.monthly_resample(load_fine_star(spark, data_dir))


def climate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD on a 20 by 20 grid of temperature and humidity bins."""
    return fine.climate_heatmap(load_fine_star(spark, data_dir))


def high_low_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of precipitable water and the climate measures per AOD level (high or low)."""
    return fine.compute_high_low_box_stats(load_fine_star(spark, data_dir))


def high_low_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose precipitable water or climate measures are outliers within their AOD level."""
    return fine.high_low_outliers(load_fine_star(spark, data_dir))


def high_aod_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's episodes of consecutive high-AOD days, with the mean weather for each episode."""
    return fine.high_aod_episodes(load_fine_star(spark, data_dir))

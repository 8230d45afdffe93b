"""Analytical queries beyond the dashboards: pattern analysis, approximate aggregates and ML models."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import estimates, models, patterns
from hazeline.operators.cleaning import line_readings
from hazeline.plans.inputs import load_fine_star, load_star
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import DIM_DATE, DIM_SITE, DIM_WAVELENGTH, DIM_WEATHER
from hazeline.sources.tables import read_table


def dominant_particle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether fine or coarse particles dominate at each site and on each continent."""
    return patterns.find_dominant_particle_type(load_star(spark, data_dir, DIM_SITE))


def seasonal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by mean AOD, per continent and particle group."""
    return patterns.compute_seasonal_cycle(
        load_star(spark, data_dir, DIM_DATE, DIM_SITE)
    )


def site_aod_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear AOD trend per site and particle group."""
    return patterns.compute_site_trends(load_star(spark, data_dir, DIM_DATE, DIM_SITE))


def aod_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by the fraction of months in which their mean AOD exceeds the network mean."""
    return patterns.rank_hotspots(load_star(spark, data_dir, DIM_DATE, DIM_SITE))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites with above-average AOD into connected components, linking sites up to 50 km apart."""
    return patterns.find_hotspot_regions(load_star(spark, data_dir, DIM_SITE))


def approx_aod_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of AOD per wavelength and particle group."""
    return estimates.estimate_aod_quantiles(load_star(spark, data_dir, DIM_WAVELENGTH))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of sites and site-days, per year and overall."""
    return estimates.estimate_network_coverage(
        load_star(spark, data_dir, DIM_DATE, DIM_SITE)
    )


def site_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four aerosol and climate regimes."""
    return models.cluster_site_regimes(load_star(spark, data_dir, DIM_WEATHER))


def aod_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of fine-particle AOD on the six weather measures."""
    return models.fit_weather_regression(load_fine_star(spark, data_dir))


def particle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's particle type from its spectrum, including lines with no Angstrom exponent."""
    return models.classify_particles(
        line_readings(repartition_if_small(read_table(spark, data_dir, "observations")))
    )

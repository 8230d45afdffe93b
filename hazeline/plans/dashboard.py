"""Live dashboard queries over the full warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics import climate, facets, overview
from hazeline.analytics.selection import Selection
from hazeline.jobs.dashboards import export_selection, refresh_live_dashboard
from hazeline.plans.inputs import create_store, load_star
from hazeline.runtime.scratch import new_output_path
from hazeline.schemas import DIM_DATE, DIM_SITE, DIM_WAVELENGTH, DIM_WEATHER, DIMENSIONS

STANDARD_EXPORT = Selection(
    first_date=date(2005, 1, 1),
    last_date=date(2024, 12, 31),
    particle_groups=("Fine", "Coarse"),
    wavelengths=(440.0, 500.0, 675.0, 870.0),
    continents=("Askerune", "Orvanth", "Tessuvar", "South Ildrath", "Ébrenoth"),
    aod_range=(0.05, 1.5),
    enriched=True,
)


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all live dashboard tables using the default filters and return the panel means."""
    return refresh_live_dashboard(
        load_star(spark, data_dir, *DIMENSIONS), create_store(spark, "live_dashboard")
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts joined to the attributes of all four dimensions."""
    return load_star(spark, data_dir, *DIMENSIONS).view()


def filtered_export(
    spark: SparkSession, data_dir: str, selection: Selection = STANDARD_EXPORT
) -> DataFrame:
    """Export the selected facts to CSV and return the main columns read back from the export."""
    exported_df = export_selection(
        load_star(spark, data_dir, *DIMENSIONS),
        selection,
        new_output_path(spark, "export"),
    )
    return exported_df.select(
        *("fact_id", "obs_date", "site_name", "country", "continent"),
        *("wavelength_nm", "particle_group", "aod_value", "temperature_2m_mean"),
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for each list filter."""
    return facets.facet_values(
        load_star(spark, data_dir, DIM_DATE, DIM_SITE, DIM_WAVELENGTH)
    )


def facet_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper bounds of the date, year and AOD range filters."""
    return facets.facet_bounds(load_star(spark, data_dir, DIM_DATE))


def aod_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs for all facts and for facts with and without weather enrichment."""
    return overview.compute_kpis_by_enrichment(load_star(spark, data_dir, DIM_SITE))


def aod_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD per particle group by day, month and year."""
    return overview.time_series(load_star(spark, data_dir, DIM_DATE))


def aod_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per particle group in 40 equal-width AOD bins."""
    return overview.histogram(load_star(spark, data_dir))


def aod_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AOD quartiles, whiskers and outlier counts per particle group."""
    return overview.box_stats(load_star(spark, data_dir))


def spectral_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD per wavelength and particle group."""
    return overview.compute_spectral_profile(load_star(spark, data_dir, DIM_WAVELENGTH))


def aod_scatter_pairs(
    spark: SparkSession, data_dir: str, measure: str = "temperature_2m_mean"
) -> DataFrame:
    """Return all scatter points of AOD against the Angstrom exponent and, for geolocated facts, a climate measure."""
    return climate.climate_pairs(
        load_star(spark, data_dir, DIM_SITE, DIM_WEATHER), [measure]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 2,000 points of AOD against the Angstrom exponent per particle group."""
    return overview.scatter_sample(load_star(spark, data_dir))


def site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD and Angstrom exponent per site."""
    return overview.site_means(load_star(spark, data_dir, DIM_SITE))


def country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD per country."""
    return overview.compute_country_means(load_star(spark, data_dir, DIM_SITE))


def continent_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean AOD per continent and particle group."""
    return overview.compute_continent_group_means(load_star(spark, data_dir, DIM_SITE))


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AOD count, mean and standard deviation per particle group and continent, including null continents."""
    return overview.group_summary(load_star(spark, data_dir, DIM_SITE))


def site_climate_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's mean AOD paired with the mean of each climate measure, in long format."""
    return climate.site_climate_long(load_star(spark, data_dir, DIM_SITE, DIM_WEATHER))


def climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of AOD and the six climate measures."""
    return climate.correlation_matrix(load_star(spark, data_dir, DIM_WEATHER))


def monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means of AOD and each climate measure."""
    return climate.monthly_climate(load_star(spark, data_dir, DIM_DATE, DIM_WEATHER))

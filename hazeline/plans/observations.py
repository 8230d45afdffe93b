"""Queries that transform the wide-format observation file into readings, dimensions and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hazeline.jobs.ingest import prepare_file
from hazeline.operators import cleaning, geocoding, keying
from hazeline.operators.batches import fine_extract
from hazeline.plans.inputs import read_observations_and_shapes, load_keyed_observations
from hazeline.runtime.scratch import new_output_path
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import FACT, FINE_EXTRACT
from hazeline.sources.csv_files import read_csv, write_csv
from hazeline.sources.tables import read_table


def observations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into typed values, replace missing-value codes with null, and add the particle type."""
    return cleaning.clean_lines(
        repartition_if_small(_read_observations(spark, data_dir))
    )


def observations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the observations to one row per line and measured wavelength, with wavelength labels."""
    readings = cleaning.line_readings(
        repartition_if_small(_read_observations(spark, data_dir))
    )
    return cleaning.label_wavelengths(cleaning.unpivot_bands(readings)).select(
        *(
            "line_no",
            "wavelength_nm",
            "spectral_band",
            "sensitive_aerosol",
            "aod_value",
        ),
        *(
            "site_name",
            "obs_date",
            "obs_time",
            "precipitable_water",
            "angstrom_exponent",
            "particle_type",
        ),
    )


def observation_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column: unparseable, missing-coded and negative counts, and the range of valid values."""
    return cleaning.profile_columns(
        repartition_if_small(_read_observations(spark, data_dir))
    )


def site_coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each site's reported coordinate pairs with their repair outcome: kept, swapped or dropped."""
    return cleaning.build_position_report(
        cleaning.line_readings(_read_observations(spark, data_dir))
    )


def country_polygon_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode country geometries into individual polygons, with hole counts, point counts and bounding boxes."""
    return geocoding.describe_polygons(
        geocoding.explode_polygons(read_table(spark, data_dir, "country_shapes"))
    )


def site_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each valid position in the file to its country and continent."""
    observations, shapes = read_observations_and_shapes(spark, data_dir)
    positions = (
        cleaning.line_readings(observations)
        .groupBy("latitude", "longitude")
        .count()
        .transform(cleaning.with_valid_position)
        .groupBy("latitude", "longitude")
        .agg(expr("sum(count) AS n_lines"))
    )
    return geocoding.geocode(positions, geocoding.build_border_index(shapes))


def wavelength_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of measured wavelengths, with surrogate keys in arrival order."""
    return keying.new_wavelengths(
        cleaning.build_batched_readings(_read_observations(spark, data_dir))
    ).rows


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of dates that have a measurement, with surrogate keys in arrival order."""
    return keying.new_dates(
        cleaning.build_batched_readings(_read_observations(spark, data_dir))
    ).rows


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site dimension, geocoded at each site's first valid position, with surrogate keys in arrival order."""
    return keying.new_sites(
        *prepare_file(*read_observations_and_shapes(spark, data_dir))
    ).rows


def keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the observation file, with the source line and batch of each fact."""
    return keying.expand_facts(_load_keyed_without_geocoding(spark, data_dir)).select(
        *FACT.names, "line_no", "batch_id"
    )


def batch_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension members that each batch references, flagging those first seen in that batch."""
    return keying.get_batch_members(_load_keyed_without_geocoding(spark, data_dir))


def fine_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the file's denormalized fine-particle facts to CSV and read them back."""
    path = new_output_path(spark, "fine_extract")
    write_csv(
        fine_extract(keying.expand_facts(load_keyed_observations(spark, data_dir))),
        path,
    )
    return read_csv(spark, path, FINE_EXTRACT)


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _load_keyed_without_geocoding(
    spark: SparkSession, data_dir: str
) -> keying.KeyedReadings:
    """Assign surrogate keys without geocoding, for queries that only need the keys. No key depends on the country."""
    return keying.assign_surrogate_keys(
        cleaning.build_batched_readings(_read_observations(spark, data_dir)),
        borders=None,
    )

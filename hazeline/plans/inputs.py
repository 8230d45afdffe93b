"""Shared input and setup helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics.selection import select_fine
from hazeline.analytics.star import Star
from hazeline.jobs.ingest import prepare_file
from hazeline.operators.keying import KeyedReadings, assign_surrogate_keys
from hazeline.runtime.scratch import new_output_path
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import DIM_DATE, DIM_SITE, DIM_WEATHER, FACT_TABLE, Dimension
from hazeline.sources.csv_files import write_csv
from hazeline.sources.store import TableStore
from hazeline.sources.tables import read_table, read_tables, table_path
from hazeline.sources.topics import FolderTopic
from hazeline.sources.weather import WeatherArchive


def load_star(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> Star:
    """Load the fact table and the given dimensions as a star schema."""
    return Star.of(
        read_tables(
            spark, data_dir, FACT_TABLE, *(dimension.name for dimension in dimensions)
        )
    )


def load_fine_star(spark: SparkSession, data_dir: str) -> Star:
    """Load the fine-particle dashboard's default selection, covering all of its years and sites."""
    return select_fine(load_star(spark, data_dir, DIM_DATE, DIM_SITE, DIM_WEATHER))


def read_observations_and_shapes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "observations"), read_table(
        spark, data_dir, "country_shapes"
    )


def load_keyed_observations(spark: SparkSession, data_dir: str) -> KeyedReadings:
    """Load the observations and assign surrogate keys, starting with no existing keys."""
    return assign_surrogate_keys(
        *prepare_file(*read_observations_and_shapes(spark, data_dir))
    )


def archive(spark: SparkSession, data_dir: str) -> WeatherArchive:
    return WeatherArchive(read_table(spark, data_dir, "weather_archive"))


def open_topic(data_dir: str, topic_name: str) -> FolderTopic:
    return FolderTopic(table_path(data_dir, topic_name))


def export_table_as_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export a table unchanged for a job that reads CSV input, and return the output path."""
    path = new_output_path(spark, table_name)
    write_csv(repartition_if_small(read_table(spark, data_dir, table_name)), path)
    return path


def create_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_output_path(spark, label))


def create_topic(spark: SparkSession, label: str) -> FolderTopic:
    return FolderTopic(new_output_path(spark, label))


def copy_warehouse(spark: SparkSession, data_dir: str, *table_names: str) -> TableStore:
    """Create a warehouse seeded with the given tables that can be modified without affecting the originals."""
    warehouse = create_store(spark, "warehouse")
    warehouse.adopt({name: table_path(data_dir, name) for name in table_names})
    return warehouse

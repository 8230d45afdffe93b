"""Load, incrementally update, validate and serve the warehouse."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.analytics.star import Star
from hazeline.jobs import database as database_jobs
from hazeline.jobs import ingest, maintenance
from hazeline.jobs.state import VERDICTS_TABLE, read_star_tables
from hazeline.operators.enrichment import (
    fetch_extract_weather,
    build_static_weather_dimension,
)
from hazeline.operators.integrity import column_census, key_integrity
from hazeline.plans.inputs import (
    archive,
    export_table_as_csv,
    read_observations_and_shapes,
    create_store,
    copy_warehouse,
)
from hazeline.runtime.scratch import materialize
from hazeline.schemas import DIM_STATIC_WEATHER, FACT_TABLE, STAR_TABLES
from hazeline.sources.database import Database, embedded_database
from hazeline.sources.store import TableStore
from hazeline.sources.tables import read_table, read_tables

# Spark config key for the JDBC URL used by queries that need a database.
DATABASE_URL_SETTING = "spark.hazeline.jdbc.url"


def warehouse_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observation file, as CSV, into a new warehouse, and show the facts that passed the gate."""
    return read_loaded_facts(_run_backfill(spark, data_dir))


def backfill_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the observation file and return the pass ratios and quality verdict recorded for each batch."""
    return _run_backfill(spark, data_dir).read(VERDICTS_TABLE).drop("load_name")


def read_loaded_facts(warehouse: TableStore) -> DataFrame:
    """Return the facts that passed the quality gate, with their batch ID and selected dimension attributes."""
    return Star.of(read_star_tables(warehouse)).rows(
        *(
            "fact_id",
            "batch_id",
            "id_date",
            "id_wavelength",
            "id_site",
            "id_weather",
            "is_enriched",
        ),
        *(
            "particle_type",
            "aod_value",
            "obs_date",
            "site_name",
            "country",
            "wavelength_nm",
            "temperature_2m_mean",
        ),
    )


def site_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observation file's sites into `dim_site` and return all sites, flagging the new ones."""
    warehouse = copy_warehouse(spark, data_dir, "dim_site")
    max_existing_id = ingest.merge_sites(
        *read_observations_and_shapes(spark, data_dir), warehouse
    )
    return (
        warehouse.read("dim_site")
        .distinct()
        .withColumn("is_new", col("id_site") > max_existing_id)
    )


def star_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observation file into the star schema and return the new facts joined to their dimensions."""
    warehouse = copy_warehouse(
        spark, data_dir, FACT_TABLE, "dim_date", "dim_site", "dim_wavelength"
    )
    new_ids = ingest.merge_observations(
        *read_observations_and_shapes(spark, data_dir),
        warehouse,
        load_name="observations",
    )
    return (
        Star.of(read_star_tables(warehouse))
        .where("fact_id", col("fact_id") >= new_ids.start)
        .rows(
            *("fact_id", "line_no", "id_date", "id_wavelength", "id_site"),
            *("aod_value", "obs_date", "wavelength_nm", "latitude"),
        )
    )


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the five star schema tables, and return per-table statistics."""
    return maintenance.compact(
        read_tables(spark, data_dir, *STAR_TABLES), create_store(spark, "warehouse")
    )


def warehouse_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the referential integrity of the fact table's foreign keys for each dimension."""
    return key_integrity(read_tables(spark, data_dir, *STAR_TABLES))


def database_star_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append the star schema to a database, read it back, and return row, null and distinct counts per column."""
    with _connect(spark, database) as target:
        database_jobs.append_star(read_tables(spark, data_dir, *STAR_TABLES), target)
        return materialize(column_census(database_jobs.read_star(spark, target)))


def database_fine_query(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Push the enriched fine facts query down to a database and aggregate the result by year and site."""
    with _connect(spark, database) as target:
        tables = read_tables(
            spark, data_dir, "dim_date", "dim_site", "dim_weather", FACT_TABLE
        )
        database_jobs.replace_tables(tables, target)
        fine_view = Star(database_jobs.query_fine_view(spark, target))
        return materialize(
            fine_view.means(
                ["obs_year", "site_name"],
                aod_mean="aod_value",
                temperature_mean="temperature_2m_mean",
            )
        )


def database_static_weather(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite a database's static weather dimension with one built from the fine rows, and read it back."""
    weather = fetch_extract_weather(
        read_table(spark, data_dir, "fine_rows"), archive(spark, data_dir)
    )
    with _connect(spark, database) as target:
        database_jobs.replace_tables(
            {DIM_STATIC_WEATHER.name: build_static_weather_dimension(weather)}, target
        )
        return materialize(
            target.read(spark, DIM_STATIC_WEATHER.name, DIM_STATIC_WEATHER.id)
        )


def _run_backfill(spark: SparkSession, data_dir: str) -> TableStore:
    warehouse = create_store(spark, "warehouse")
    csv_path = export_table_as_csv(spark, data_dir, "observations")
    shapes = read_table(spark, data_dir, "country_shapes")
    ingest.backfill_warehouse(
        csv_path, shapes, archive(spark, data_dir), warehouse, multiline=True
    )
    return warehouse


def _connect(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    """Use the given database, falling back to the session's configured JDBC URL and then to an embedded database."""
    if database is None and (url := spark.conf.get(DATABASE_URL_SETTING, None)):
        database = Database(url)
    return embedded_database(spark) if database is None else nullcontext(database)

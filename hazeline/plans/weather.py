"""Enrich files, topics, extracts and stored facts with weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.analytics.fine import build_enriched_view
from hazeline.analytics.selection import select_fine
from hazeline.analytics.star import Star
from hazeline.jobs import fine_enrichment, maintenance
from hazeline.operators import enrichment
from hazeline.operators.cleaning import line_readings
from hazeline.operators.messages import CLEAN_BATCH, read_batches
from hazeline.operators.updates import backfill_static_key, find_uncached_keys
from hazeline.plans.inputs import (
    archive,
    export_table_as_csv,
    create_store,
    copy_warehouse,
)
from hazeline.runtime.scratch import materialize
from hazeline.schemas import DIM_STATIC_WEATHER, FACT_TABLE, WEATHER_MEASURES
from hazeline.sources.tables import read_table, read_tables
from hazeline.sources.weather import CachedWeather


def weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up weather for each distinct date and location in the observation file, using a persistent cache."""
    keys = enrichment.count_readings_by_weather_key(
        line_readings(read_table(spark, data_dir, "observations"))
    )
    source = CachedWeather(
        archive(spark, data_dir), create_store(spark, "weather_cache")
    )
    return source.fetch(keys).select(
        *enrichment.WEATHER_KEY_COLUMNS, "n_lines", "found", *WEATHER_MEASURES
    )


def weather_uncached_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (date, location) keys of stored facts that have no match in `dim_weather`."""
    return find_uncached_keys(
        read_tables(spark, data_dir, FACT_TABLE, "dim_date", "dim_site", "dim_weather")
    )


def weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather dimension for the clean topic, assigning surrogate keys in order of first use."""
    facts = enrichment.unpack_facts_with_weather_key(
        _read_clean_batches(spark, data_dir)
    )
    lookups = enrichment.look_up_weather(facts, ["fact_pos"], archive(spark, data_dir))
    return lookups.new_weather.withColumnRenamed("first_batch", "first_message")


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched facts and weather lookups for each clean batch."""
    report = enrichment.compute_weather_coverage(
        _read_clean_batches(spark, data_dir), archive(spark, data_dir)
    )
    return report.withColumnRenamed("batch_id", "message_no")


def fine_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the seven weather measures to the fine rows and write the result as Parquet and CSV."""
    extract = read_table(spark, data_dir, "fine_rows").drop("batch_id")
    return fine_enrichment.merge_extract(
        extract, create_store(spark, "staging"), archive(spark, data_dir)
    )


def static_weather_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the static weather dimension for the fine rows."""
    warehouse = create_store(spark, "warehouse")
    fine_enrichment.replace_static_weather(
        _fetch_fine_weather(spark, data_dir), warehouse
    )
    return warehouse.read(DIM_STATIC_WEATHER.name)


def static_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the static weather foreign key on stored fine facts and return each fact's old and new key."""
    warehouse = copy_warehouse(spark, data_dir, FACT_TABLE, "dim_date", "dim_site")
    dimension = enrichment.build_static_weather_dimension(
        _fetch_fine_weather(spark, data_dir)
    )
    facts = maintenance.update_static_keys(warehouse, dimension)
    return facts.select("fact_id", "old_id_estatic", "id_estatic", "updated")


def fine_static_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fine-particle dashboard view using the fine rows' static weather instead of streamed weather."""
    tables = read_tables(spark, data_dir, FACT_TABLE, "dim_date", "dim_site")
    dimension = enrichment.build_static_weather_dimension(
        _fetch_fine_weather(spark, data_dir)
    )
    updated_facts = materialize(backfill_static_key(tables, dimension).where("updated"))
    star = Star.of(
        tables | {FACT_TABLE: updated_facts, DIM_STATIC_WEATHER.name: dimension},
        DIM_STATIC_WEATHER,
    )
    return build_enriched_view(select_fine(star), DIM_STATIC_WEATHER.id)


def weather_retry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry enrichment for stored facts with missing weather and return the outcome for each."""
    warehouse = copy_warehouse(
        spark, data_dir, FACT_TABLE, "dim_date", "dim_site", "dim_weather"
    )
    retried_facts = maintenance.retry_missing_weather(
        warehouse, archive(spark, data_dir)
    )
    star = Star.of(
        {FACT_TABLE: retried_facts, "dim_weather": warehouse.read("dim_weather")}
    )
    return star.rows(
        "fact_id", "outcome", "id_weather", "is_enriched", "temperature_2m_mean"
    )


def fine_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch enrichment on a CSV extract of the fine rows and return each fact's resulting static weather key."""
    warehouse = copy_warehouse(spark, data_dir, FACT_TABLE, "dim_date", "dim_site")
    csv_path = export_table_as_csv(spark, data_dir, "fine_rows")
    staging = create_store(spark, "staging")
    verdict = fine_enrichment.enrich_fine_extract(
        csv_path, staging, warehouse, archive(spark, data_dir), multiline=True
    )
    return warehouse.read(FACT_TABLE).select(
        "fact_id",
        "id_estatic",
        lit(verdict.rules_passed).alias("rules_passed"),
        lit(verdict.approved).alias("loaded"),
    )


def _read_clean_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(
        read_table(spark, data_dir, "clean_messages"),
        CLEAN_BATCH,
        ["fact", "dim_date", "dim_site"],
    )


def _fetch_fine_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.fetch_extract_weather(
        read_table(spark, data_dir, "fine_rows"), archive(spark, data_dir)
    )

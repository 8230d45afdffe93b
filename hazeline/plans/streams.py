"""Run each streaming job over all available input and return its output."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hazeline.analytics.star import Star
from hazeline.jobs.publish import publish_observations
from hazeline.jobs.state import read_star_tables
from hazeline.operators.batches import unpack_facts
from hazeline.operators.messages import (
    CLEAN_BATCH,
    ENRICHED_BATCH,
    FINE_BATCH,
    RAW_BATCH,
    decode,
)
from hazeline.plans.inputs import (
    archive,
    export_table_as_csv,
    create_store,
    create_topic,
    open_topic,
)
from hazeline.plans.warehouse import read_loaded_facts
from hazeline.runtime.concurrency import run_concurrently
from hazeline.schemas import DIM_WEATHER, FACT, FACT_TABLE, FINE_ROW
from hazeline.sources.csv_files import read_csv
from hazeline.sources.tables import empty_table, read_table, read_tables, stream_table
from hazeline.sources.topics import Topic
from hazeline.streaming import aggregates, ingest
from hazeline.streaming.routing import route_topic
from hazeline.streaming.sample import sample_fine_rows, sample_fine_topic

TOPIC_ENVELOPES = {
    "raw_messages": RAW_BATCH,
    "clean_messages": CLEAN_BATCH,
    "enriched_messages": ENRICHED_BATCH,
}


def message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing outcome of every message on the raw, clean and enriched topics."""
    routing_logs = run_concurrently(
        spark,
        {
            name: partial(
                route_topic,
                open_topic(data_dir, name),
                envelope,
                create_store(spark, "routing"),
            )
            for name, envelope in TOPIC_ENVELOPES.items()
        },
    )
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS topic", "*") for name, df in routing_logs.items()),
    )


def transform_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw topic and return the clean topic's facts, flagging those also published to the fine topic."""
    clean, fine = _transform_raw_topic(spark, data_dir)
    fine_fact_ids = decode(fine.read(spark), FINE_BATCH).selectExpr(
        "explode(rows.fact_id) AS fact_id", "true AS sent"
    )
    return (
        unpack_facts(decode(clean.read(spark), CLEAN_BATCH))
        .join(fine_fact_ids, "fact_id", "left")
        .selectExpr(
            "batch_id AS message_no",
            *FACT.names,
            "date(dim_date.obs_date) AS obs_date",
            *("dim_wavelength.wavelength_nm", "dim_site.site_name", "dim_site.country"),
            "sent IS TRUE AS in_fine_batch",
        )
    )


def weather_enrich_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the clean topic and return the output facts, flagging those whose weather row is in the same message."""
    clean = open_topic(data_dir, "clean_messages")
    enriched = create_topic(spark, "enriched_topic")
    ingest.enrich_stream(
        clean, enriched, archive(spark, data_dir), create_store(spark, "enrich")
    )
    batches = decode(enriched.read(spark), ENRICHED_BATCH, ["fact", DIM_WEATHER.name])
    return unpack_facts(batches, [DIM_WEATHER]).selectExpr(
        "batch_id AS message_no",
        *("fact_pos", "fact_id", "id_weather", "is_enriched"),
        "dim_weather IS NOT NULL AS weather_is_new",
    )


def gated_load_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the enriched topic and return the facts that pass the quality gate, with dimension attributes as sent."""
    warehouse = create_store(spark, "warehouse")
    ingest.load_stream(open_topic(data_dir, "enriched_messages"), warehouse)
    facts = Star.of(read_star_tables(warehouse)).rows(
        *("batch_id", "fact_id", "aod_value", "is_enriched"),
        *("sent_date", "site_name", "wavelength_nm", "temperature_2m_mean"),
    )
    return facts.withColumnsRenamed({"batch_id": "message_no", "sent_date": "obs_date"})


def warehouse_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts that the raw topic gets all the way into a new warehouse."""
    warehouse = create_store(spark, "warehouse")
    shapes = read_table(spark, data_dir, "country_shapes")
    ingest.warehouse_stream(
        open_topic(data_dir, "raw_messages"),
        shapes,
        archive(spark, data_dir),
        warehouse,
    )
    return read_loaded_facts(warehouse).withColumnRenamed("batch_id", "message_no")


def chained_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observation file, chain transform, enrich and load through topics, and return the loaded facts."""
    raw, clean, fine, enriched = (
        create_topic(spark, f"{name}_topic")
        for name in ("raw", "clean", "fine", "enriched")
    )
    warehouse = create_store(spark, "warehouse")
    shapes = read_table(spark, data_dir, "country_shapes")
    publish_observations(
        spark, export_table_as_csv(spark, data_dir, "observations"), raw, multiline=True
    )
    ingest.transform_stream(raw, clean, fine, shapes, create_store(spark, "transform"))
    ingest.enrich_stream(
        clean, enriched, archive(spark, data_dir), create_store(spark, "enrich")
    )
    ingest.load_stream(enriched, warehouse)
    return read_loaded_facts(warehouse)


def fine_topic_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the raw topic, sample the resulting fine topic, and return the CSV extract."""
    clean, fine = _transform_raw_topic(spark, data_dir)
    return _read_sample(
        spark, sample_fine_topic(fine, create_store(spark, "fine_sample"))
    )


def fine_sample_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect whole batches of fine rows until the target sample size is reached, and return the CSV extract."""
    fine_rows = stream_table(spark, data_dir, "fine_rows")
    return _read_sample(
        spark, sample_fine_rows(fine_rows, create_store(spark, "fine_sample"))
    )


def stream_monthly_aod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute monthly mean AOD per particle group from a stream of raw observations."""
    return aggregates.track_monthly_aod(
        stream_table(spark, data_dir, "observations"),
        create_store(spark, "monthly_aod"),
    )


def stream_country_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute per-country KPIs from a stream of facts."""
    facts = stream_table(spark, data_dir, FACT_TABLE)
    dimensions = read_tables(spark, data_dir, "dim_date", "dim_site")
    return aggregates.track_country_kpis(
        facts, dimensions, create_store(spark, "country_kpis")
    )


def _transform_raw_topic(spark: SparkSession, data_dir: str) -> tuple[Topic, Topic]:
    clean = create_topic(spark, "clean_topic")
    fine = create_topic(spark, "fine_topic")
    raw = open_topic(data_dir, "raw_messages")
    shapes = read_table(spark, data_dir, "country_shapes")
    ingest.transform_stream(raw, clean, fine, shapes, create_store(spark, "transform"))
    return clean, fine


def _read_sample(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        empty_table(spark, FINE_ROW)
        if path is None
        else read_csv(spark, path, FINE_ROW)
    )

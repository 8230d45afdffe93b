"""Queries that publish, deserialize and serialize topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from hazeline.jobs.publish import publish_observations
from hazeline.operators.batches import (
    deduplicate_records,
    nest_members,
    pack_batches,
    unpack_table,
)
from hazeline.operators.cleaning import parse_message_readings
from hazeline.operators.messages import (
    CLEAN_BATCH,
    ENRICHED_BATCH,
    RAW_BATCH,
    payload,
    read_batches,
)
from hazeline.plans.inputs import export_table_as_csv, create_store, create_topic
from hazeline.runtime.scratch import materialize
from hazeline.sources.store import Changes
from hazeline.sources.tables import read_table


def publish_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the observation file in batches, then read the topic back and summarize each message."""
    topic = create_topic(spark, "raw_topic")
    publish_observations(
        spark,
        export_table_as_csv(spark, data_dir, "observations"),
        topic,
        multiline=True,
    )
    return (
        topic.read(spark)
        .withColumn(
            "body",
            from_json("payload", "type string, rows array<struct<line_no: bigint>>"),
        )
        .selectExpr(
            "message_no AS batch_id",
            "body.type AS message_type",
            "bigint(coalesce(array_size(body.rows), 0)) AS n_rows",
            "try_element_at(body.rows, 1).line_no AS first_line",
            "try_element_at(body.rows, -1).line_no AS last_line",
            "payload",
        )
    )


def raw_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw topic into typed readings, with the number of bands present and non-null in each."""
    return parse_message_readings(
        read_batches(read_table(spark, data_dir, "raw_messages"), RAW_BATCH)
    ).selectExpr(
        "batch_id AS message_no",
        "line_no AS row_pos",
        *(
            "site_name",
            "obs_date",
            "angstrom_exponent",
            "precipitable_water",
            "latitude",
            "longitude",
            "elevation",
        ),
        "n_bands",
        "coalesce(array_size(bands), 0) AS n_measured",
    )


def clean_batch_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each fine-particle batch as one message of facts and their dimension rows, with per-table counts."""
    return pack_batches(nest_members(read_table(spark, data_dir, "fine_rows"))).select(
        "batch_id",
        *(
            expr(f"bigint(array_size({table})) AS n_{table.removeprefix('dim_')}")
            for table in CLEAN_BATCH.tables
        ),
        payload(CLEAN_BATCH),
    )


def message_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the enriched topic's five tables within each batch, store them, and return before and after counts."""
    tables = list(ENRICHED_BATCH.tables)
    batches = read_batches(
        read_table(spark, data_dir, "enriched_messages"), ENRICHED_BATCH
    )
    batches_with_counts = batches.selectExpr(
        "*", *(f"bigint(array_size({table})) AS n_{table}" for table in tables)
    )
    deduplicated = materialize(deduplicate_records(batches_with_counts, tables))
    records_by_table = {
        table: unpack_table(deduplicated, table).drop("record_pos") for table in tables
    }
    create_store(spark, "records").commit(Changes(replace=records_by_table))
    stack_args = ", ".join(
        f"'{table}', n_{table}, bigint(array_size({table}))" for table in tables
    )
    return deduplicated.selectExpr(
        "batch_id AS message_no",
        f"stack({len(tables)}, {stack_args}) AS (table_name, n_records, n_distinct)",
    )

"""Streaming ingestion from raw messages to the warehouse, as three jobs connected by topics or as a single job.

    raw topic -> transform -> clean topic -> enrich -> enriched topic -> load -> warehouse
                           -> fine topic

Surrogate key assignment and the quality gate apply per message. A micro-batch may contain any number of messages
and processes them together.
"""

from functools import partial

from pyspark.sql import DataFrame

from hazeline.jobs import state
from hazeline.jobs.database import mirror_warehouse
from hazeline.jobs.ingest import ingest_readings
from hazeline.operators.batches import (
    fine_extract,
    collect_fine_records,
    pack_batches,
    unpack_facts,
)
from hazeline.operators.cleaning import parse_message_readings
from hazeline.operators.enrichment import enrich_batches
from hazeline.operators.gate import BATCH_THRESHOLD, score_batches
from hazeline.operators.geocoding import build_border_index
from hazeline.operators.keying import expand_facts, assign_surrogate_keys
from hazeline.operators.messages import (
    CLEAN_BATCH,
    ENRICHED_BATCH,
    FINE_BATCH,
    RAW_BATCH,
    decode,
)
from hazeline.runtime.scratch import materialize, scratch_scope
from hazeline.sources.database import Database
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import Topic
from hazeline.sources.weather import WeatherSource
from hazeline.streaming.runner import OUTBOX_TABLE, consume_topic, publish_outbox

FINE_EXTRACT_TABLE = "fine_extract"


def transform_stream(
    raw_topic: Topic,
    clean_topic: Topic,
    fine_topic: Topic,
    shapes_df: DataFrame,
    store: TableStore,
    *,
    follow: bool = False,
) -> None:
    """Clean and geocode raw messages and assign surrogate keys.

    Each message is published as a star schema batch to `clean_topic` and as a fine-particle extract to `fine_topic`.
    """

    def process_micro_batch(messages: DataFrame) -> Changes:
        keyed_readings = assign_surrogate_keys(
            _decode_readings(messages), border_index, state.read_registry(store)
        )
        batches_df = pack_batches(
            expand_facts(keyed_readings), rows=collect_fine_records()
        )
        return state.build_registry_changes(keyed_readings) | Changes(
            replace={OUTBOX_TABLE: batches_df}
        )

    with scratch_scope(store.spark):
        border_index = build_border_index(shapes_df)
        deliver = partial(
            publish_outbox, store, {CLEAN_BATCH: clean_topic, FINE_BATCH: fine_topic}
        )
        consume_topic(
            raw_topic,
            RAW_BATCH,
            store,
            process_micro_batch,
            deliver=deliver,
            follow=follow,
        )


def enrich_stream(
    clean_topic: Topic,
    enriched_topic: Topic,
    weather_source: WeatherSource,
    store: TableStore,
    *,
    retry_failed: bool = False,
    follow: bool = False,
) -> None:
    """Enrich clean batches with weather data.

    Each key is looked up once, and its weather row is published only with the first batch that references it.
    With `retry_failed`, a failed lookup is retried by any later micro-batch that needs the key.
    """

    def process_micro_batch(messages: DataFrame) -> Changes:
        attempted_keys = state.read_attempted_keys(store, retry_failed)
        clean_batches_df = materialize(decode(messages, CLEAN_BATCH))
        batches_df, lookups = enrich_batches(
            clean_batches_df,
            weather_source,
            attempted_keys,
            state.last_weather_id(store),
        )
        return state.build_lookup_changes(lookups) | Changes(
            replace={OUTBOX_TABLE: batches_df}
        )

    deliver = partial(publish_outbox, store, {ENRICHED_BATCH: enriched_topic})
    consume_topic(
        clean_topic,
        CLEAN_BATCH,
        store,
        process_micro_batch,
        deliver=deliver,
        follow=follow,
    )


def load_stream(
    enriched_topic: Topic,
    warehouse: TableStore,
    *,
    threshold: float = BATCH_THRESHOLD,
    mirror: Database | None = None,
    follow: bool = False,
) -> None:
    """Score enriched batches, record each quality gate result, and append approved batches to the warehouse.

    If a `mirror` database is given, it is synced after each micro-batch.
    """

    def process_micro_batch(messages: DataFrame) -> Changes:
        scored_df = materialize(
            score_batches(decode(messages, ENRICHED_BATCH), threshold).drop("results")
        )
        return state.build_gate_changes(scored_df, warehouse, state.STREAM)

    deliver = partial(_update_mirror, warehouse, mirror)
    consume_topic(
        enriched_topic,
        ENRICHED_BATCH,
        warehouse,
        process_micro_batch,
        deliver=deliver,
        follow=follow,
    )


def warehouse_stream(
    raw_topic: Topic,
    shapes_df: DataFrame,
    weather_source: WeatherSource,
    warehouse: TableStore,
    *,
    threshold: float = BATCH_THRESHOLD,
    retry_failed: bool = False,
    mirror: Database | None = None,
    follow: bool = False,
) -> None:
    """Transform, enrich and load in one job, with no intermediate JSON. Also append each batch's fine-particle extract."""

    def process_micro_batch(messages: DataFrame) -> Changes:
        changes, scored_df = ingest_readings(
            _decode_readings(messages),
            border_index,
            weather_source,
            warehouse,
            threshold,
            retry_failed,
        )
        return changes | Changes(
            append={
                FINE_EXTRACT_TABLE: fine_extract(unpack_facts(scored_df), "batch_id")
            }
        )

    with scratch_scope(warehouse.spark):
        border_index = build_border_index(shapes_df)
        deliver = partial(_update_mirror, warehouse, mirror)
        consume_topic(
            raw_topic,
            RAW_BATCH,
            warehouse,
            process_micro_batch,
            deliver=deliver,
            follow=follow,
        )


def _decode_readings(messages: DataFrame) -> DataFrame:
    return materialize(
        parse_message_readings(decode(messages, RAW_BATCH)).drop("n_bands")
    )


def _update_mirror(warehouse: TableStore, mirror: Database | None) -> None:
    if mirror is not None:
        with scratch_scope(warehouse.spark):
            mirror_warehouse(warehouse, mirror)

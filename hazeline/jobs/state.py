"""Ingestion state that persists between runs, and its layout in a `TableStore`.

Ids are assigned before the quality gate, so the dimension members and weather keys *seen* are tracked separately
from those *loaded* into the warehouse tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hazeline.operators.enrichment import WEATHER_KEY_COLUMNS, WeatherLookups
from hazeline.operators.gate import (
    PENDING_WEATHER_TABLE,
    VERDICT_COLUMNS,
    select_rows_to_load,
)
from hazeline.operators.keying import KeyedReadings, KeyRegistry
from hazeline.schemas import (
    DIM_DATE,
    DIMENSIONS,
    ENRICHED_FACT,
    FACT_TABLE,
    LONG,
    READING_DIMENSIONS,
    STAR_TABLES,
    TEXT,
    build_schema,
)
from hazeline.sources.store import Changes, TableStore

VERDICTS_TABLE = "batch_verdicts"
ATTEMPTED_KEYS_TABLE = "tried_weather_keys"
# Metadata keys for the id counters and for whether the store's input stream has ended.
LAST_IDS_KEY = "last_ids"
LAST_WEATHER_ID_KEY = "last_weather_id"
FINISHED_KEY = "finished"
# Batch ids restart between a backfill and the stream that follows it, so rows also have a `load_name`.
BACKFILL, STREAM = "backfill", "stream"

_GATED_TABLES = STAR_TABLES | {
    FACT_TABLE: build_schema(ENRICHED_FACT, batch_id=LONG, load_name=TEXT),
    DIM_DATE.name: build_schema(DIM_DATE.schema, sent_date=TEXT),
}
_SEEN_TABLES = {
    dimension.name: f"seen_{dimension.name}" for dimension in READING_DIMENSIONS
}


def read_star_tables(
    warehouse: TableStore, years: tuple[int, int] | None = None
) -> dict[str, DataFrame]:
    """Read the five star schema tables. Tables that have not been loaded yet are returned empty.

    `years` is an inclusive range used to prune compacted fact partitions. The caller must still apply its own filter.
    """
    partitions = None if years is None else range(years[0], years[1] + 1)
    return {
        name: warehouse.read(name, schema, partitions)
        for name, schema in _GATED_TABLES.items()
    }


def read_registry(store: TableStore) -> KeyRegistry:
    members = {
        name: store.read(table)
        for name, table in _SEEN_TABLES.items()
        if table in store
    }
    return KeyRegistry(members, store.notes.get(LAST_IDS_KEY, {}))


def build_registry_changes(keyed: KeyedReadings) -> Changes:
    return Changes(
        append={
            _SEEN_TABLES[name]: members for name, members in keyed.new_members.items()
        },
        notes={LAST_IDS_KEY: dict(keyed.last_ids)},
    )


def read_attempted_keys(
    store: TableStore, retry_failed: bool = False
) -> DataFrame | None:
    """Return the weather keys that should not be requested again."""
    if ATTEMPTED_KEYS_TABLE not in store:
        return None
    return store.read(ATTEMPTED_KEYS_TABLE).where(
        "id_weather IS NOT NULL" if retry_failed else "true"
    )


def last_weather_id(store: TableStore) -> int:
    return store.notes.get(LAST_WEATHER_ID_KEY, 0)


def build_lookup_changes(lookups: WeatherLookups) -> Changes:
    """Build the changes that record new lookups. Keys are sorted by date so date filters can skip most of each file."""
    sorted_keys = lookups.new_keys.sortWithinPartitions(*WEATHER_KEY_COLUMNS)
    return Changes(
        append={ATTEMPTED_KEYS_TABLE: sorted_keys},
        notes={LAST_WEATHER_ID_KEY: lookups.last_id},
    )


def build_gate_changes(
    scored_batches: DataFrame,
    warehouse: TableStore,
    load_name: str,
    *,
    just_keyed: bool = False,
) -> Changes:
    """Build the changes that load approved batches and record every gate result, from materialized `scored_batches`."""
    table_names = (PENDING_WEATHER_TABLE, *(dimension.name for dimension in DIMENSIONS))
    existing_tables = warehouse.read_existing(
        name for name in table_names if name in warehouse and warehouse.paths(name)
    )
    tables = select_rows_to_load(
        scored_batches, existing_tables, just_keyed=just_keyed
    ) | {VERDICTS_TABLE: scored_batches.select(*VERDICT_COLUMNS)}
    with_load_name = {
        name: tables[name].withColumn("load_name", lit(load_name))
        for name in (FACT_TABLE, VERDICTS_TABLE)
    }
    return Changes(append=tables | with_load_name)

"""Load observation files: through weather and the quality gate into a new warehouse, or into a stored star."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.jobs import state
from hazeline.operators.batches import pack_batches
from hazeline.operators.cleaning import BATCH_SIZE, build_batched_readings
from hazeline.operators.enrichment import (
    attach_weather,
    look_up_weather,
    with_site_weather_key,
)
from hazeline.operators.gate import BATCH_THRESHOLD, score_batches
from hazeline.operators.geocoding import build_border_index
from hazeline.operators.keying import (
    expand_facts,
    assign_surrogate_keys,
    new_sites,
    recover_registry,
)
from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.folders import get_file_fingerprints, get_input_fingerprint
from hazeline.runtime.scratch import materialize, scratch_scope
from hazeline.schemas import (
    DIM_SITE,
    DIMENSIONS,
    ENRICHED_FACT,
    FACT,
    FACT_TABLE,
    READING_DIMENSIONS,
)
from hazeline.sources.csv_files import InvalidCsvError, read_observations
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.weather import WeatherSource

logger = logging.getLogger(__name__)

BACKFILLED_FROM_KEY = "backfilled_from"
MERGED_LOADS_TABLE = "merged_loads"


def prepare_file(
    lines: DataFrame, shapes: DataFrame, batch_size: int = BATCH_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Build the two inputs to key assignment concurrently: the file's batched readings and the border index."""
    results = run_concurrently(
        lines.sparkSession,
        {
            "readings": lambda: build_batched_readings(lines, batch_size),
            "borders": lambda: build_border_index(shapes),
        },
    )
    return results["readings"], results["borders"]


def ingest_readings(
    readings: DataFrame,
    borders: DataFrame,
    weather: WeatherSource,
    warehouse: TableStore,
    threshold: float = BATCH_THRESHOLD,
    retry_failed: bool = False,
    load_name: str = state.STREAM,
) -> tuple[Changes, DataFrame]:
    """Key, enrich and validate materialized readings. Return the changes to commit and all scored batches, approved or not.

    Weather is joined to readings before they are expanded into facts. This still identifies the first fact for each
    weather key, because fact ids are ordered by batch, then band, then line.
    """
    if FACT_TABLE in warehouse and state.LAST_IDS_KEY not in warehouse.notes:
        raise ValueError(
            f"{warehouse.folder} was keyed by another job, so new ids would collide with its own"
        )
    keyed = assign_surrogate_keys(readings, borders, state.read_registry(warehouse))
    with_weather_keys = with_site_weather_key(keyed.readings, col("dim_date.obs_date"))
    attempted_keys = state.read_attempted_keys(warehouse, retry_failed)
    fact_order = ["bands[0].band_pos", "line_no"]
    lookups = look_up_weather(
        with_weather_keys,
        fact_order,
        weather,
        attempted_keys,
        state.last_weather_id(warehouse),
    )
    facts = expand_facts(keyed, attach_weather(with_weather_keys, lookups))
    scored_batches = materialize(
        score_batches(pack_batches(facts, ENRICHED_FACT, DIMENSIONS), threshold).drop(
            "results"
        )
    )
    gate_changes = state.build_gate_changes(
        scored_batches, warehouse, load_name, just_keyed=True
    )
    return (
        state.build_registry_changes(keyed)
        | state.build_lookup_changes(lookups)
        | gate_changes,
        scored_batches,
    )


def backfill_warehouse(
    csv_path: str,
    shapes: DataFrame,
    weather: WeatherSource,
    warehouse: TableStore,
    *,
    batch_size: int = BATCH_SIZE,
    threshold: float = BATCH_THRESHOLD,
    multiline: bool = False,
) -> DataFrame:
    """Load a whole historical file into a new warehouse, in one commit, and return each batch's verdict.

    A run that was stopped has left nothing visible, and one that finished is not repeated. Files are known by name,
    size and time of modification, so an input that has changed since is refused rather than taken for loaded.
    """
    fingerprint = get_input_fingerprint(warehouse.spark, csv_path)
    if warehouse.notes.get(BACKFILLED_FROM_KEY) == fingerprint:
        logger.info(
            "Skipping %s, which %s was backfilled from", csv_path, warehouse.folder
        )
    elif FACT_TABLE in warehouse:
        raise ValueError(
            f"A backfill needs a new warehouse, but {warehouse.folder} already holds facts"
        )
    else:
        with scratch_scope(warehouse.spark):
            lines = read_observations(warehouse.spark, csv_path, multiline=multiline)
            readings, borders = prepare_file(lines, shapes, batch_size)
            changes, _ = ingest_readings(
                readings,
                borders,
                weather,
                warehouse,
                threshold,
                load_name=state.BACKFILL,
            )
            warehouse.commit(
                changes | Changes(notes={BACKFILLED_FROM_KEY: fingerprint})
            )
    return warehouse.read(state.VERDICTS_TABLE)


def merge_sites(lines: DataFrame, shapes: DataFrame, warehouse: TableStore) -> int:
    """Insert sites whose names are not yet in the site dimension. Return the maximum site id before the merge."""
    _require_ungated_warehouse(warehouse)
    with scratch_scope(warehouse.spark):
        registry = recover_registry(
            {DIM_SITE.name: warehouse.read(DIM_SITE.name, if_absent=DIM_SITE.schema)}
        )
        sites_to_insert = new_sites(*prepare_file(lines, shapes), registry).rows
        warehouse.commit(
            Changes(append={DIM_SITE.name: sites_to_insert.select(*DIM_SITE.columns)})
        )
    return registry.last_ids[DIM_SITE.id]


def merge_observations(
    lines: DataFrame, shapes: DataFrame, warehouse: TableStore, load_name: str
) -> range:
    """Append a file's facts and new dimension members to an existing star schema, without enrichment or a quality gate.

    Members and id counters are recovered from the existing tables, whose rows are not modified. Each new fact
    keeps its source `line_no`. Returns the load's range of fact ids; each `load_name` is merged only once.
    """
    if load_name in warehouse.notes.get(MERGED_LOADS_TABLE, {}):
        logger.info(
            "Skipping the load %s, which %s already has", load_name, warehouse.folder
        )
    else:
        _merge_into_star(lines, shapes, warehouse, [load_name])
    return range(*warehouse.notes[MERGED_LOADS_TABLE][load_name])


def merge_files(
    path: str, shapes: DataFrame, warehouse: TableStore, *, multiline: bool = False
) -> list[str]:
    """Merge the new or modified files at `path`, as in `merge_observations`, and return their names.

    Files are identified by name, size and modification time. A modified file is merged again in full.
    """
    fingerprints = get_file_fingerprints(warehouse.spark, path)
    if not fingerprints:
        raise InvalidCsvError(f"{path} does not exist or has no files")
    merged_loads = warehouse.notes.get(MERGED_LOADS_TABLE, {})
    pending_files = {
        name: fingerprint
        for name, fingerprint in fingerprints.items()
        if fingerprint not in merged_loads
    }
    for name in sorted(fingerprints.keys() - pending_files.keys()):
        logger.info("Skipping %s, which has not changed since it was merged", name)
    if pending_files:
        _merge_into_star(
            read_observations(warehouse.spark, *pending_files, multiline=multiline),
            shapes,
            warehouse,
            pending_files.values(),
        )
    return sorted(pending_files)


def _merge_into_star(
    lines: DataFrame,
    shapes: DataFrame,
    warehouse: TableStore,
    load_names: Iterable[str],
) -> None:
    _require_ungated_warehouse(warehouse)
    with scratch_scope(warehouse.spark):
        registry = recover_registry(state.read_star_tables(warehouse))
        keyed = assign_surrogate_keys(*prepare_file(lines, shapes), registry)
        facts = expand_facts(keyed).selectExpr(
            *FACT.names, "bigint(NULL) AS id_weather", "0 AS is_enriched", "line_no"
        )
        new_members = {
            dimension.name: keyed.new_members[dimension.name].select(*dimension.columns)
            for dimension in READING_DIMENSIONS
        }
        fact_id_range = [
            registry.last_ids["fact_id"] + 1,
            keyed.last_ids["fact_id"] + 1,
        ]
        merged_loads = warehouse.notes.get(MERGED_LOADS_TABLE, {}) | dict.fromkeys(
            load_names, fact_id_range
        )
        warehouse.commit(
            Changes(
                append={FACT_TABLE: facts} | new_members,
                notes={MERGED_LOADS_TABLE: merged_loads},
            )
        )


def _require_ungated_warehouse(warehouse: TableStore) -> None:
    if state.VERDICTS_TABLE in warehouse:
        raise ValueError(
            f"{warehouse.folder} may have ids reserved by rejected batches; add to it through its stream"
        )

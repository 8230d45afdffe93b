"""Enrich a fine-particle extract with weather and, if it passes the quality gate, update the facts' static weather keys."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazeline.jobs.state import read_star_tables
from hazeline.operators.enrichment import (
    WEATHER_KEY_COLUMNS,
    fetch_extract_weather,
    merge_weather,
    build_static_weather_dimension,
)
from hazeline.operators.gate import EXTRACT_THRESHOLD, validate_extract
from hazeline.operators.updates import backfill_static_key
from hazeline.runtime.folders import get_input_fingerprint
from hazeline.runtime.scratch import scratch_scope
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import (
    DIM_STATIC_WEATHER,
    FACT_TABLE,
    FINE_EXTRACT,
    TEXT,
    build_schema,
)
from hazeline.sources.csv_files import read_extract, write_csv
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.weather import WeatherSource

logger = logging.getLogger(__name__)

# Staging table names, and the metadata key for the path of the merged table's CSV export.
EXTRACT = "extract"
WEATHER = "weather"
MERGED = "merged"
RULE_RESULTS = "rule_results"
MERGED_CSV = "merged_csv"
_UNFINISHED = "unfinished_run"


@dataclass(frozen=True)
class GateResult:
    """The number of quality rules the merged extract passed, and whether it is approved for loading."""

    rules_passed: int
    approved: bool


def enrich_fine_extract(
    extract_path: str,
    staging: TableStore,
    warehouse: TableStore,
    weather: WeatherSource,
    threshold: float = EXTRACT_THRESHOLD,
    *,
    multiline: bool = False,
) -> GateResult:
    """Extract, fetch weather, merge, validate and load. Nothing is loaded if every lookup fails or the gate fails.

    Each stage commits its output to `staging` under a new name. After a failure, the next run resumes at the failed
    stage using the staged tables, provided the extract's files are unchanged. If they have changed, or the previous
    run completed, it starts from the beginning. Set `multiline` if values may contain line breaks.
    """

    def run_extract_stage() -> Changes:
        schema = build_schema(FINE_EXTRACT, obs_date=TEXT)
        return Changes(
            replace={
                EXTRACT: read_extract(
                    staging.spark,
                    extract_path,
                    schema,
                    WEATHER_KEY_COLUMNS,
                    multiline=multiline,
                )
            }
        )

    stages = (
        run_extract_stage,
        lambda: run_fetch_stage(staging.read(EXTRACT), weather),
        lambda: run_merge_stage(staging.read(EXTRACT), staging),
        lambda: run_export_stage(staging),
        lambda: run_gate_stage(staging, threshold),
    )
    fingerprint = get_input_fingerprint(staging.spark, extract_path)
    n_completed = staging.notes.get(_UNFINISHED, {}).get(fingerprint, 0)
    for stage_number, stage in enumerate(stages[n_completed:], start=n_completed + 1):
        staging.commit(
            stage() | Changes(notes={_UNFINISHED: {fingerprint: stage_number}})
        )
    gate_result = read_gate_result(staging)
    if gate_result.approved:
        reload_static_weather(staging.read(WEATHER), warehouse)
    else:
        logger.warning(
            "%s was not loaded; it passed %d rules",
            extract_path,
            gate_result.rules_passed,
        )
    staging.commit(Changes(notes={_UNFINISHED: {}}))
    return gate_result


def run_extract_quality_gate(
    extract: DataFrame,
    staging: TableStore,
    warehouse: TableStore,
    weather: WeatherSource,
) -> DataFrame:
    """Merge and validate an extract, loading only its static dimension if approved. Return the rule results."""
    staging.commit(Changes(replace={EXTRACT: extract}))
    staging.commit(run_fetch_stage(staging.read(EXTRACT), weather))
    staging.commit(run_merge_stage(staging.read(EXTRACT), staging))
    staging.commit(run_gate_stage(staging))
    if read_gate_result(staging).approved:
        replace_static_weather(staging.read(WEATHER), warehouse)
    return staging.read(RULE_RESULTS)


def merge_extract(
    extract: DataFrame, staging: TableStore, weather: WeatherSource
) -> DataFrame:
    """Stage an extract's weather, then stage, export and return the merged table."""
    staging.commit(run_fetch_stage(extract, weather))
    staging.commit(run_merge_stage(extract, staging))
    staging.commit(run_export_stage(staging))
    return staging.read(MERGED)


def run_fetch_stage(extract: DataFrame, weather: WeatherSource) -> Changes:
    return Changes(replace={WEATHER: fetch_extract_weather(extract, weather)})


def run_merge_stage(extract: DataFrame, staging: TableStore) -> Changes:
    return Changes(
        replace={
            MERGED: merge_weather(repartition_if_small(extract), staging.read(WEATHER))
        }
    )


def run_export_stage(staging: TableStore) -> Changes:
    """Export the merged table as CSV for analysts, regardless of the quality gate result."""
    csv_path = staging.side_path(MERGED_CSV)
    write_csv(staging.read(MERGED), csv_path)
    return Changes(notes={MERGED_CSV: csv_path})


def run_gate_stage(
    staging: TableStore, threshold: float = EXTRACT_THRESHOLD
) -> Changes:
    return Changes(
        replace={RULE_RESULTS: validate_extract(staging.read(MERGED), threshold)}
    )


def read_gate_result(staging: TableStore) -> GateResult:
    result = staging.read(RULE_RESULTS).first()
    return GateResult(
        result["rules_passed"],
        result["approved"] and not staging.read(WEATHER).isEmpty(),
    )


def replace_static_weather(weather: DataFrame, warehouse: TableStore) -> None:
    """Overwrite the static weather dimension with `weather`, leaving the fact table unchanged."""
    with scratch_scope(warehouse.spark):
        warehouse.commit(
            Changes(
                replace={
                    DIM_STATIC_WEATHER.name: build_static_weather_dimension(weather)
                }
            )
        )


def reload_static_weather(weather: DataFrame, warehouse: TableStore) -> None:
    """Overwrite the static dimension and re-key the facts in one commit. Renumbering invalidates all existing keys."""
    with scratch_scope(warehouse.spark):
        dimension = build_static_weather_dimension(weather)
        facts = backfill_static_key(
            read_star_tables(warehouse), dimension, keep_old=False
        ).drop("old_id_estatic", "updated")
        warehouse.commit(
            Changes(replace={DIM_STATIC_WEATHER.name: dimension, FACT_TABLE: facts})
        )

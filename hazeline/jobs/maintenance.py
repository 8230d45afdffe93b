"""Warehouse maintenance jobs: deduplicate tables and backfill weather that earlier loads missed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from hazeline.jobs import state
from hazeline.operators.joins import lookup_join
from hazeline.operators.keying import get_max_ids
from hazeline.operators.updates import backfill_static_key, retry_weather
from hazeline.schemas import DIM_DATE, DIM_WEATHER, FACT_TABLE
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.weather import WeatherSource


def compact(tables: Mapping[str, DataFrame], target: TableStore) -> DataFrame:
    """Write each table to `target` without duplicate rows, and return deduplication statistics per table.

    `target` may be the store the tables were read from; the original files are left intact either way. Facts are
    partitioned by year to allow partition pruning on date filters.
    """
    observations = {name: Observation() for name in tables}
    deduplicated = {
        name: table.groupBy(*table.columns).agg(expr("count(*) AS _copies"))
        for name, table in tables.items()
    }
    partition_columns = {}
    if FACT_TABLE in tables and DIM_DATE.name in tables:
        facts_with_year = lookup_join(
            deduplicated[FACT_TABLE],
            _years_by_date_id(tables[DIM_DATE.name]),
            [DIM_DATE.id],
            probe=tables[FACT_TABLE],
        )
        deduplicated[FACT_TABLE] = facts_with_year.select(
            *deduplicated[FACT_TABLE].columns, "year"
        ).hint("rebalance", "year")
        partition_columns[FACT_TABLE] = "year"
    metrics = expr("sum(_copies) AS rows_before"), expr("max(_copies) AS max_copies")
    observed_tables = {
        name: df.observe(observations[name], *metrics).drop("_copies")
        for name, df in deduplicated.items()
    }
    target.commit(Changes(replace=observed_tables, split_by=partition_columns))
    reports = (
        target.read(name).selectExpr(
            f"'{name}' AS table_name",
            f"{observations[name].get['rows_before'] or 0}L AS rows_before",
            "count(*) AS rows_after",
            f"count(DISTINCT {table.columns[0]}) AS n_ids",
            f"{observations[name].get['max_copies'] or 0}L AS max_copies",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, reports)


def retry_missing_weather(warehouse: TableStore, weather: WeatherSource) -> DataFrame:
    """Retry the lookup for facts with no weather, commit the results, and return those facts with their `outcome`."""
    ids_assigned_upstream = (
        state.VERDICTS_TABLE in warehouse
        and state.ATTEMPTED_KEYS_TABLE not in warehouse
    )
    if ids_assigned_upstream and not warehouse.notes.get(state.FINISHED_KEY):
        raise ValueError(
            f"{warehouse.folder} still gets weather ids from a topic, which new ones would collide with"
        )
    tables = state.read_star_tables(warehouse)
    facts = tables[FACT_TABLE]
    max_ids = get_max_ids(
        facts.select(DIM_WEATHER.id), tables[DIM_WEATHER.name].select(DIM_WEATHER.id)
    )
    result = retry_weather(
        tables, weather, max(max_ids[DIM_WEATHER.id], state.last_weather_id(warehouse))
    )
    warehouse.commit(
        Changes(
            append={DIM_WEATHER.name: result.new_weather},
            replace={
                FACT_TABLE: facts.where("id_weather IS NOT NULL").unionByName(
                    result.retried.drop("outcome")
                )
            },
            notes={state.LAST_WEATHER_ID_KEY: result.last_id},
        )
    )
    return result.retried


def update_static_keys(warehouse: TableStore, static_weather: DataFrame) -> DataFrame:
    """Update the static weather key of matching fine-particle facts. Return all facts with their old and new keys."""
    facts = backfill_static_key(state.read_star_tables(warehouse), static_weather)
    warehouse.commit(
        Changes(replace={FACT_TABLE: facts.drop("old_id_estatic", "updated")})
    )
    return facts


def _years_by_date_id(dates: DataFrame) -> DataFrame:
    """Map each date id to its `year`. Ids with inconsistent years are omitted, so their facts are never pruned."""
    years = dates.groupBy(DIM_DATE.id).agg(
        expr("min(obs_year) AS year"),
        expr(
            "every(obs_year <=> year(obs_date)) AND min(obs_year) = max(obs_year) AS agreed"
        ),
    )
    return years.where("agreed").drop("agreed")

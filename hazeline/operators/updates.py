"""Backfill weather data for stored facts. Only facts eligible for an update are joined."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit

from hazeline.operators.batches import IS_FINE
from hazeline.operators.enrichment import (
    HAS_WEATHER_KEY,
    WEATHER_KEY_COLUMNS,
    with_weather_key,
)
from hazeline.operators.joins import lookup_join
from hazeline.operators.numbering import number_rows
from hazeline.runtime.scratch import materialize
from hazeline.schemas import DIM_DATE, DIM_SITE, DIM_WEATHER, FACT_TABLE, WEATHER
from hazeline.sources.weather import WeatherSource


@dataclass(frozen=True)
class WeatherRetryResult:
    """The retried facts, with their updated values and `outcome`, and the new weather rows to insert."""

    retried: DataFrame
    new_weather: DataFrame
    last_id: int


def with_stored_key(
    facts_df: DataFrame, tables: Mapping[str, DataFrame], probe: DataFrame | None = None
) -> DataFrame:
    """Add the weather key from the stored date and site dimensions. It is incomplete if either lookup has no match."""
    dates_df = (
        tables[DIM_DATE.name].select("id_date", "obs_date").dropDuplicates(["id_date"])
    )
    sites_df = (
        tables[DIM_SITE.name]
        .select("id_site", "latitude", "longitude")
        .dropDuplicates(["id_site"])
    )
    probe = facts_df if probe is None else probe
    joined_df = lookup_join(
        lookup_join(facts_df, dates_df, ["id_date"], probe=probe),
        sites_df,
        ["id_site"],
        probe=probe,
    )
    return with_weather_key(joined_df, col("obs_date"))


def find_uncached_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the facts' weather keys missing from the weather dimension, with their fact count and first fact ID."""
    facts_df = tables[FACT_TABLE]
    site_days_df = facts_df.groupBy("id_date", "id_site").agg(
        expr("count(*) AS n_facts"), expr("min(fact_id) AS fact_id")
    )
    keys_df = (
        with_stored_key(site_days_df, tables, probe=facts_df)
        .where(HAS_WEATHER_KEY)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr("sum(n_facts) AS n_facts"), expr("min(fact_id) AS first_fact_id"))
    )
    return keys_df.join(
        tables[DIM_WEATHER.name].select(*WEATHER_KEY_COLUMNS).distinct(),
        WEATHER_KEY_COLUMNS,
        "left_anti",
    )


def backfill_static_key(
    tables: Mapping[str, DataFrame],
    static_weather_df: DataFrame,
    *,
    keep_old: bool = True,
) -> DataFrame:
    """Return all facts, setting `id_estatic` on fine-particle facts that match the static weather dimension.

    Other facts keep their existing value if `keep_old` is true and get null otherwise. The column is added if
    missing. `old_id_estatic` holds the previous value and `updated` flags the matched rows.
    """
    facts_df = tables[FACT_TABLE]
    if "id_estatic" not in facts_df.columns:
        facts_df = facts_df.withColumn("id_estatic", lit(None).cast("bigint"))
    original_df = facts_df.withColumnRenamed("id_estatic", "old_id_estatic")
    joined_df = lookup_join(
        with_stored_key(original_df.where(IS_FINE), tables),
        static_weather_df.select(*WEATHER_KEY_COLUMNS, "id_estatic"),
        WEATHER_KEY_COLUMNS,
    )
    return (
        joined_df.drop(*WEATHER_KEY_COLUMNS)
        .unionByName(
            original_df.where(f"({IS_FINE}) IS NOT TRUE"), allowMissingColumns=True
        )
        .withColumn("updated", isnotnull("id_estatic"))
        .withColumn(
            "id_estatic",
            coalesce("id_estatic", "old_id_estatic") if keep_old else col("id_estatic"),
        )
        .select(*facts_df.columns, "old_id_estatic", "updated")
    )


def retry_weather(
    tables: Mapping[str, DataFrame], source: WeatherSource, last_id: int
) -> WeatherRetryResult:
    """Retry the weather lookup for facts with a null `id_weather`.

    The outcome is 'reused' if the dimension has the key, 'fetched' if the source returns it, 'failed' if neither
    does, and 'no_key' if the key is incomplete. Fetched rows get IDs after `last_id`, ordered by first fact ID.
    """
    facts_df = tables[FACT_TABLE]
    pending_df = materialize(
        with_stored_key(facts_df.where("id_weather IS NULL").drop("id_weather"), tables)
    )
    keys_df = (
        pending_df.where(HAS_WEATHER_KEY)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr("min(fact_id) AS first_fact_id"))
    )
    existing_keys_df = (
        tables[DIM_WEATHER.name]
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr("min(id_weather) AS id_weather"))
    )
    keys_df = materialize(keys_df.join(existing_keys_df, WEATHER_KEY_COLUMNS, "left"))
    responses_df = materialize(
        source.fetch(keys_df.where("id_weather IS NULL").drop("id_weather")).where(
            "found"
        )
    )
    fetched_df, last_id = number_rows(
        responses_df.orderBy("first_fact_id", *WEATHER_KEY_COLUMNS).select(
            *WEATHER.names
        ),
        "id_weather",
        last_id,
    )
    reused_df = keys_df.where("id_weather IS NOT NULL").selectExpr(
        *WEATHER_KEY_COLUMNS, "id_weather", "'reused' AS outcome"
    )
    resolved_df = reused_df.union(
        fetched_df.selectExpr(
            *WEATHER_KEY_COLUMNS, "id_weather", "'fetched' AS outcome"
        )
    )
    retried_df = lookup_join(pending_df, resolved_df, WEATHER_KEY_COLUMNS).withColumns(
        {
            "is_enriched": expr("int(id_weather IS NOT NULL)"),
            "outcome": expr(
                f"coalesce(outcome, IF({HAS_WEATHER_KEY}, 'failed', 'no_key'))"
            ),
        }
    )
    return WeatherRetryResult(
        retried=materialize(retried_df.select(*facts_df.columns, "outcome")),
        new_weather=fetched_df.select(*DIM_WEATHER.columns),
        last_id=last_id,
    )

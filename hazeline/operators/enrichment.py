"""Enrich facts with daily weather.

Weather is joined on a *key*: a date and a position rounded to six decimals. Many facts share a key, so keys
are deduplicated, and previously attempted ones are excluded, before the source is queried.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hazeline.functions.coordinates import key_coordinate
from hazeline.functions.parsing import iso_day
from hazeline.operators.batches import pack_batches, unpack_facts
from hazeline.operators.cleaning import with_valid_position
from hazeline.operators.joins import lookup_join, filter_history_by_keys
from hazeline.operators.numbering import number_rows
from hazeline.runtime.scratch import materialize
from hazeline.schemas import (
    DIM_DATE,
    DIM_SITE,
    DIM_STATIC_WEATHER,
    DIM_WEATHER,
    ENRICHED_FACT,
    WEATHER,
    WEATHER_KEY,
    WEATHER_MEASURES,
)
from hazeline.sources.weather import WeatherSource

WEATHER_KEY_COLUMNS = WEATHER_KEY.names
HAS_WEATHER_KEY = " AND ".join(f"{name} IS NOT NULL" for name in WEATHER_KEY_COLUMNS)


@dataclass(frozen=True)
class WeatherLookups:
    """The results of looking up weather for a set of rows.

    `new_keys` has each requested key, with its `first_batch` and an `id_weather` that is null if the lookup
    failed. `new_weather` has the dimension rows of the successful lookups, with their `first_batch`.
    `known_keys` has the previously attempted keys, or is None without a history. `uses` has every key's `n_rows`.
    """

    new_keys: DataFrame
    new_weather: DataFrame
    known_keys: DataFrame | None
    uses: DataFrame
    last_id: int


def with_weather_key(
    df: DataFrame,
    obs_date: Column,
    latitude: str = "latitude",
    longitude: str = "longitude",
) -> DataFrame:
    """Set the three weather key columns from a date and the named coordinate columns."""
    return df.withColumns(
        {
            "obs_date": obs_date,
            "latitude": key_coordinate(col(latitude)),
            "longitude": key_coordinate(col(longitude)),
        }
    )


def with_site_weather_key(df: DataFrame, obs_date: Column) -> DataFrame:
    """Set the weather key columns from a date and the coordinates in the `dim_site` struct."""
    return with_weather_key(df, obs_date, "dim_site.latitude", "dim_site.longitude")


def with_extract_weather_key(extract: DataFrame) -> DataFrame:
    """Normalize the date and coordinates of a fine-particle extract, whether its dates are strings or typed."""
    return with_weather_key(extract, iso_day(col("obs_date").cast("string")))


def distinct_weather_keys(df: DataFrame) -> DataFrame:
    return df.where(HAS_WEATHER_KEY).select(*WEATHER_KEY_COLUMNS).distinct()


def count_readings_by_weather_key(readings: DataFrame) -> DataFrame:
    """Count the readings per weather key as `n_lines`, using each reading's own repaired position."""
    keyed = with_weather_key(with_valid_position(readings), col("obs_date"))
    return (
        keyed.where(HAS_WEATHER_KEY)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr("count(*) AS n_lines"))
    )


def look_up_weather(
    df: DataFrame,
    order_by: list[str],
    source: WeatherSource,
    attempted_keys: DataFrame | None = None,
    last_id: int = 0,
) -> WeatherLookups:
    """Fetch each new key once. Successful lookups get ids in order of first use: by batch, then by `order_by`."""
    first_use = (
        f"min(struct(batch_id AS first_batch, {', '.join(order_by)})) AS first_use"
    )
    keys = (
        df.where(HAS_WEATHER_KEY)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr(first_use), expr("count(*) AS n_rows"))
    )
    key_counts = known_keys = None
    if attempted_keys is not None:
        key_counts, known_keys = filter_history_by_keys(
            attempted_keys.select(*WEATHER_KEY_COLUMNS, "id_weather"),
            keys,
            WEATHER_KEY_COLUMNS,
        )
        keys = key_counts.join(known_keys, WEATHER_KEY_COLUMNS, "left_anti")
    responses = materialize(source.fetch(keys)).selectExpr("*", "first_use.first_batch")
    found = (
        responses.where("found")
        .orderBy("first_use")
        .select(*WEATHER.names, "first_batch")
    )
    weather, last_id = number_rows(found, "id_weather", after=last_id)
    failed = responses.where("NOT found").selectExpr(
        *WEATHER_KEY_COLUMNS, "first_batch", "CAST(NULL AS bigint) AS id_weather"
    )
    return WeatherLookups(
        new_keys=weather.select(*failed.columns).union(failed),
        new_weather=weather.select(*DIM_WEATHER.columns, "first_batch"),
        known_keys=known_keys,
        uses=responses if key_counts is None else key_counts,
        last_id=last_id,
    )


def attach_weather(df: DataFrame, lookups: WeatherLookups) -> DataFrame:
    """Replace the key columns with `id_weather`, `is_enriched` and a `dim_weather` struct.

    The struct is set only in the first batch that uses it, since each weather row is sent downstream only once.
    """
    lookup_table = lookups.new_weather.selectExpr(
        *WEATHER_KEY_COLUMNS,
        "id_weather",
        "first_batch",
        f"struct({', '.join(DIM_WEATHER.columns)}) AS dim_weather",
    )
    if lookups.known_keys is not None:
        lookup_table = lookup_table.unionByName(
            lookups.known_keys.where("id_weather IS NOT NULL"), allowMissingColumns=True
        )
    return (
        lookup_join(
            df, lookup_table, WEATHER_KEY_COLUMNS, probe=lookups.uses, weight="n_rows"
        )
        .withColumns(
            {
                "is_enriched": expr("int(id_weather IS NOT NULL)"),
                "dim_weather": expr("IF(first_batch = batch_id, dim_weather, NULL)"),
            }
        )
        .drop(*WEATHER_KEY_COLUMNS, "first_batch")
    )


def unpack_facts_with_weather_key(batches: DataFrame) -> DataFrame:
    """Explode decoded clean batches into facts, deriving each weather key from the same batch's dimension members."""
    facts = unpack_facts(batches, [DIM_DATE, DIM_SITE])
    return with_site_weather_key(facts, iso_day(col("dim_date.obs_date"))).drop(
        DIM_DATE.name, DIM_SITE.name
    )


def enrich_batches(
    batches: DataFrame,
    source: WeatherSource,
    attempted_keys: DataFrame | None = None,
    last_id: int = 0,
) -> tuple[DataFrame, WeatherLookups]:
    """Enrich materialized clean batches with each fact's weather id and the new weather dimension rows."""
    facts = unpack_facts_with_weather_key(batches)
    lookups = look_up_weather(facts, ["fact_pos"], source, attempted_keys, last_id)
    enriched = pack_batches(
        attach_weather(facts, lookups), ENRICHED_FACT, [DIM_WEATHER], order="fact_pos"
    )
    return batches.drop("fact").join(enriched, "batch_id"), lookups


def compute_weather_coverage(batches: DataFrame, source: WeatherSource) -> DataFrame:
    """Count the facts, enriched facts, distinct keys, first-time lookups and successful lookups per clean batch."""
    key_counts = materialize(
        unpack_facts_with_weather_key(batches)
        .groupBy("batch_id", *WEATHER_KEY_COLUMNS)
        .agg(expr("count(*) AS n_facts"))
    )
    keys = (
        key_counts.where(HAS_WEATHER_KEY)
        .groupBy(*WEATHER_KEY_COLUMNS)
        .agg(expr("min(batch_id) AS first_batch"))
    )
    responses = materialize(
        source.fetch(keys).select(*WEATHER_KEY_COLUMNS, "first_batch", "found")
    )
    return (
        lookup_join(key_counts, responses, WEATHER_KEY_COLUMNS)
        .groupBy("batch_id")
        .agg(
            expr("sum(n_facts) AS n_facts"),
            expr("sum(IF(found, n_facts, 0)) AS n_enriched"),
            expr("count(first_batch) AS n_keys"),
            expr("count_if(first_batch = batch_id) AS n_lookups"),
            expr("count_if(first_batch = batch_id AND found) AS n_new_weather"),
        )
    )


def fetch_extract_weather(extract: DataFrame, source: WeatherSource) -> DataFrame:
    """Fetch the weather for a fine-particle extract, returning one row per key found in the source."""
    return (
        source.fetch(distinct_weather_keys(with_extract_weather_key(extract)))
        .where("found")
        .select(*WEATHER.names)
    )


def merge_weather(extract: DataFrame, weather: DataFrame) -> DataFrame:
    """Normalize a fine-particle extract's key and left join the seven weather measures, which are null if unmatched."""
    return lookup_join(
        with_extract_weather_key(extract), weather, WEATHER_KEY_COLUMNS
    ).select(*extract.columns, *WEATHER_MEASURES)


def build_static_weather_dimension(weather: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1, ordered by date and position, to weather that has one row per key."""
    return number_rows(
        weather.orderBy(*WEATHER_KEY_COLUMNS), DIM_STATIC_WEATHER.id
    ).rows.select(*DIM_STATIC_WEATHER.columns)

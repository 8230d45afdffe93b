"""DuckDB SQL reference queries for `weather`."""

from hazeline.plans.inputs_sql import (
    ARCHIVE,
    CLEAN_TOPIC,
    FILE_LINES,
    WEATHER_MEASURE_COLUMNS,
    POSITIONS,
    iso_day,
    round_coordinate,
)
from hazeline.plans.quality_sql import EXTRACT_VERDICT, merged_extract_cte

_KEY_COLUMNS = "obs_date, latitude, longitude"
_HAS_KEY = "obs_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
_ROUNDED_COORDINATES = f"{round_coordinate('latitude')} AS latitude, {round_coordinate('longitude')} AS longitude"

# CTEs over the clean topic: facts with their weather join key (`keyed_facts`), each key's first occurrence
# (`first_uses`), and the weather rows with surrogate keys (`weather`).
TOPIC_WEATHER = f"""{CLEAN_TOPIC}, {ARCHIVE},
keyed_facts AS (
    SELECT message_no, sent_fact.pos, fact_id, {iso_day("obs_date")} AS obs_date, {_ROUNDED_COORDINATES}
    FROM sent_fact
    LEFT JOIN (SELECT DISTINCT ON (message_no, id_date) * FROM sent_dim_date ORDER BY pos) USING (message_no, id_date)
    LEFT JOIN (SELECT DISTINCT ON (message_no, id_site) * FROM sent_dim_site ORDER BY pos) USING (message_no, id_site)),
first_uses AS (
    SELECT DISTINCT ON ({_KEY_COLUMNS}) {_KEY_COLUMNS}, message_no AS first_message, pos AS first_pos
    FROM keyed_facts WHERE {_HAS_KEY} ORDER BY message_no, pos),
weather AS (
    SELECT row_number() OVER (ORDER BY first_message, first_pos) AS id_weather, {_KEY_COLUMNS}, {WEATHER_MEASURE_COLUMNS}, first_message
    FROM first_uses JOIN archive USING ({_KEY_COLUMNS}))"""

_STORED_KEYS = f"""
stored AS (
    SELECT fact_aod.*, obs_date, obs_year, obs_month, obs_day, {_ROUNDED_COORDINATES}
    FROM fact_aod
    LEFT JOIN (SELECT DISTINCT * FROM dim_date) USING (id_date)
    LEFT JOIN (SELECT DISTINCT * FROM dim_site) USING (id_site))"""

_STATIC_WEATHER = f"""{ARCHIVE}, {merged_extract_cte("fine_rows")},
static_weather AS (
    SELECT row_number() OVER (ORDER BY {_KEY_COLUMNS}) AS id_estatic, * FROM archive SEMI JOIN keyed_extract USING ({_KEY_COLUMNS}))"""

_STATIC_MATCHES = f"""{_STATIC_WEATHER}, {_STORED_KEYS},
matches AS (
    SELECT stored.* RENAME id_estatic AS old_id,
           CASE WHEN particle_type = 'fine' THEN static_weather.id_estatic END AS new_id
    FROM stored LEFT JOIN static_weather USING ({_KEY_COLUMNS}))"""

WEATHER_LOOKUP = f"""
WITH {FILE_LINES}, {POSITIONS}, {ARCHIVE},
asked AS (
    SELECT obs_date, {round_coordinate("lat")} AS latitude, {round_coordinate("lon")} AS longitude, count(*) AS n_lines
    FROM positioned WHERE valid AND obs_date IS NOT NULL GROUP BY ALL)
SELECT asked.*, archive.obs_date IS NOT NULL AS found, {WEATHER_MEASURE_COLUMNS} FROM asked LEFT JOIN archive USING ({_KEY_COLUMNS})"""

WEATHER_UNCACHED_KEYS = f"""
WITH {_STORED_KEYS}
SELECT {_KEY_COLUMNS}, count(*) AS n_facts, min(fact_id) AS first_fact_id
FROM stored ANTI JOIN dim_weather USING ({_KEY_COLUMNS}) WHERE {_HAS_KEY} GROUP BY ALL"""

WEATHER_DIMENSION = f"WITH {TOPIC_WEATHER} SELECT * FROM weather"

ENRICHMENT_COVERAGE = f"""
WITH {TOPIC_WEATHER}
SELECT message_no, count(*) AS n_facts, count(id_weather) AS n_enriched,
       count(DISTINCT ({_KEY_COLUMNS})) FILTER ({_HAS_KEY}) AS n_keys,
       count(*) FILTER (first_uses.first_message = message_no AND first_pos = pos) AS n_lookups,
       count(DISTINCT id_weather) FILTER (weather.first_message = message_no) AS n_new_weather
FROM keyed_facts LEFT JOIN first_uses USING ({_KEY_COLUMNS}) LEFT JOIN weather USING ({_KEY_COLUMNS})
GROUP BY message_no"""

FINE_WEATHER_MERGE = f"WITH {ARCHIVE}, {merged_extract_cte('fine_rows')} SELECT * EXCLUDE batch_id FROM merged"

STATIC_WEATHER_DIMENSION = f"WITH {_STATIC_WEATHER} SELECT * FROM static_weather"

STATIC_KEY_BACKFILL = f"""
WITH {_STATIC_MATCHES}
SELECT fact_id, old_id AS old_id_estatic, coalesce(new_id, old_id) AS id_estatic, new_id IS NOT NULL AS updated
FROM matches"""

FINE_STATIC_VIEW = f"""
WITH {_STATIC_MATCHES}
SELECT fact_id, matches.obs_date, obs_year, obs_month, obs_day, site_name, s.latitude, s.longitude,
       particle_type, aod_value, angstrom_exponent, precipitable_water, id_estatic, {WEATHER_MEASURE_COLUMNS}
FROM matches JOIN (SELECT DISTINCT * FROM dim_site) s USING (id_site)
JOIN static_weather ON id_estatic = new_id
WHERE obs_year BETWEEN 2015 AND 2024"""

FINE_ENRICHMENT_JOB = f"""
WITH {_STATIC_MATCHES}, {EXTRACT_VERDICT}
SELECT fact_id, CASE WHEN loaded THEN new_id ELSE old_id END AS id_estatic, rules_passed, loaded
FROM (SELECT *, (SELECT max(rules_passed) FROM verdict) AS rules_passed,
             (SELECT bool_and(approved) FROM verdict) AND EXISTS (FROM static_weather) AS loaded
      FROM matches)"""

WEATHER_RETRY_UPSERT = f"""
WITH {ARCHIVE}, {_STORED_KEYS},
pending AS (SELECT fact_id, {_KEY_COLUMNS} FROM stored WHERE id_weather IS NULL),
resolved AS (
    (SELECT DISTINCT ON ({_KEY_COLUMNS}) {_KEY_COLUMNS}, 'reused' AS outcome, id_weather, temperature_2m_mean
     FROM dim_weather ORDER BY id_weather)
    UNION ALL
    SELECT {_KEY_COLUMNS}, 'fetched',
           (SELECT coalesce(max(id_weather), 0)
            FROM (SELECT id_weather FROM dim_weather UNION SELECT id_weather FROM fact_aod))
           + row_number() OVER (ORDER BY first_fact, {_KEY_COLUMNS}), temperature_2m_mean
    FROM (SELECT {_KEY_COLUMNS}, min(fact_id) AS first_fact FROM pending ANTI JOIN dim_weather USING ({_KEY_COLUMNS}) GROUP BY ALL)
    JOIN archive USING ({_KEY_COLUMNS}))
SELECT fact_id, coalesce(outcome, CASE WHEN {_HAS_KEY} THEN 'failed' ELSE 'no_key' END) AS outcome, id_weather,
       (id_weather IS NOT NULL)::INT AS is_enriched, temperature_2m_mean
FROM pending LEFT JOIN resolved USING ({_KEY_COLUMNS})"""

"""DuckDB SQL reference queries for `streams`, evaluated in batch over the full input."""

from hazeline.plans.inputs_sql import (
    ENRICHED_TOPIC,
    FILE_LINES,
    KEYED_STAR,
    ROUTED_CLEAN,
    ROUTED_ENRICHED,
    ROUTED_RAW,
    STORED_STAR,
    TOPIC_LINES,
)
from hazeline.plans.quality_sql import BATCH_SCORES
from hazeline.plans.warehouse_sql import GATED_FACTS
from hazeline.plans.weather_sql import TOPIC_WEATHER

MESSAGE_ROUTING = f"""
WITH {ROUTED_RAW}, {ROUTED_CLEAN}, {ROUTED_ENRICHED},
topics AS (
    SELECT 'raw_messages' AS topic, *, json_array_length(body, '$.rows') AS listed FROM raw_messages_routed
    UNION ALL SELECT 'clean_messages', *, json_array_length(body, '$.fact') FROM clean_messages_routed
    UNION ALL SELECT 'enriched_messages', *, json_array_length(body, '$.fact') FROM enriched_messages_routed)
SELECT topic, message_no, message_type,
       CASE WHEN message_no > end_no THEN 'after_end' WHEN message_no = end_no THEN 'end'
            WHEN body IS NULL THEN 'unreadable' WHEN NOT is_batch THEN 'ignored'
            WHEN listed > 0 OR topic = 'enriched_messages' THEN 'processed' ELSE 'empty' END AS outcome,
       CASE WHEN outcome = 'processed' THEN coalesce(listed, 0)::BIGINT END AS n_records
FROM topics"""

TRANSFORM_STREAM_JOB = f"""
WITH {TOPIC_LINES}, {KEYED_STAR}
SELECT batch_id AS message_no, facts.* EXCLUDE (line_no, batch_id), obs_date, wavelength_nm, site_name, country,
       coalesce(particle_type = 'fine', false) AS in_fine_batch
FROM facts JOIN dates USING (id_date) JOIN wavelengths USING (id_wavelength) LEFT JOIN sites USING (id_site)"""

WEATHER_ENRICH_STREAM_JOB = f"""
WITH {TOPIC_WEATHER}
SELECT message_no, pos::INT AS fact_pos, fact_id, id_weather, (id_weather IS NOT NULL)::INT AS is_enriched,
       coalesce(first_message = message_no, false) AS weather_is_new
FROM keyed_facts LEFT JOIN weather USING (obs_date, latitude, longitude)"""


def _first_approved_records(table: str, id_column: str, attribute: str) -> str:
    return f"""(SELECT DISTINCT ON ({id_column}) {id_column}, {attribute}
                FROM sent_{table} JOIN scores USING (message_no) WHERE approved ORDER BY message_no, pos)"""


GATED_LOAD_STREAM_JOB = f"""
WITH {ENRICHED_TOPIC}, {BATCH_SCORES},
loaded AS (SELECT DISTINCT sent_fact.* EXCLUDE pos FROM sent_fact JOIN scores USING (message_no) WHERE approved),
weather AS (
    SELECT id_weather, temperature_2m_mean
    FROM (SELECT DISTINCT ON (id_weather) * FROM sent_dim_weather JOIN scores USING (message_no)
          ORDER BY message_no, pos) w
    WHERE approved OR EXISTS (FROM loaded f WHERE f.id_weather = w.id_weather AND f.message_no > w.message_no))
SELECT message_no, fact_id, aod_value, is_enriched::INT AS is_enriched, obs_date, site_name, wavelength_nm,
       temperature_2m_mean
FROM loaded
LEFT JOIN {_first_approved_records("dim_date", "id_date", "obs_date")} USING (id_date)
LEFT JOIN {_first_approved_records("dim_site", "id_site", "site_name")} USING (id_site)
LEFT JOIN {_first_approved_records("dim_wavelength", "id_wavelength", "wavelength_nm")} USING (id_wavelength)
LEFT JOIN weather USING (id_weather)"""

WAREHOUSE_STREAM_JOB = f"WITH {TOPIC_LINES}, {GATED_FACTS} SELECT * RENAME batch_id AS message_no FROM loaded"

CHAINED_STREAMS_JOB = f"WITH {FILE_LINES}, {GATED_FACTS} SELECT * FROM loaded"

FINE_TOPIC_SAMPLE_JOB = f"""
WITH {TOPIC_LINES}, {KEYED_STAR}
SELECT fine_extract.* REPLACE (obs_date::VARCHAR AS obs_date), batch_id
FROM fine_extract JOIN facts USING (fact_id) QUALIFY rank() OVER (ORDER BY batch_id) <= 5000"""

FINE_SAMPLE_STREAM_JOB = (
    "SELECT * FROM fine_rows QUALIFY rank() OVER (ORDER BY batch_id) <= 5000"
)

STREAM_MONTHLY_AOD = f"""
WITH {FILE_LINES}
SELECT strftime(obs_date, '%Y-%m') AS year_month,
       CASE WHEN angstrom_exponent >= 1.5 THEN 'Fine' WHEN angstrom_exponent <= 1 THEN 'Coarse'
            ELSE 'Other' END AS particle_group,
       count(*) AS n_obs, avg(aod_value) AS aod_mean
FROM cells JOIN lines USING (line_no) WHERE obs_date IS NOT NULL GROUP BY ALL"""

STREAM_COUNTRY_KPIS = f"""
WITH {STORED_STAR}
SELECT country, count(*) AS n_obs, count(*) FILTER (is_enriched = 1) AS n_enriched,
       count(DISTINCT site_name) AS n_sites,
       avg(aod_value) AS aod_mean, avg(angstrom_exponent) AS angstrom_mean, max(obs_date) AS last_date
FROM star GROUP BY country"""

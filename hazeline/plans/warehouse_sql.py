"""DuckDB SQL reference queries for `warehouse`."""

from hazeline.plans.inputs_sql import (
    ARCHIVE,
    FILE_LINES,
    KEYED_STAR,
    STORED_STAR,
    round_coordinate,
)
from hazeline.plans.quality_sql import BATCH_SCORES
from hazeline.plans.weather_sql import STATIC_WEATHER_DIMENSION
from hazeline.schemas import DIMENSIONS, STAR_TABLES

# CTEs that enrich the `KEYED_STAR` facts with weather and apply the quality gate; `loaded` holds those that pass.
GATED_FACTS = f"""{KEYED_STAR}, {ARCHIVE},
wide AS (
    SELECT facts.*, obs_date, site_name, country, wavelength_nm,
           {round_coordinate("latitude")} AS latitude, {round_coordinate("longitude")} AS longitude
    FROM facts JOIN dates USING (id_date) JOIN wavelengths USING (id_wavelength) LEFT JOIN sites USING (id_site)),
sent_dim_weather AS (
    SELECT row_number() OVER (ORDER BY first_fact) AS id_weather, *
    FROM (SELECT obs_date, latitude, longitude, min(fact_id) AS first_fact, min(batch_id) AS message_no
          FROM wide GROUP BY ALL)
    JOIN archive USING (obs_date, latitude, longitude)),
sent_fact AS (
    SELECT batch_id AS message_no, wide.*, id_weather, (id_weather IS NOT NULL)::INT AS is_enriched, temperature_2m_mean
    FROM wide LEFT JOIN sent_dim_weather USING (obs_date, latitude, longitude)),
sent_dim_date AS (SELECT DISTINCT message_no, dates.* FROM dates JOIN sent_fact USING (id_date)),
sent_dim_site AS (SELECT DISTINCT message_no, sites.* FROM sites JOIN sent_fact USING (id_site)),
sent_dim_wavelength AS (
    SELECT DISTINCT message_no, wavelengths.* FROM wavelengths JOIN sent_fact USING (id_wavelength)),
batches AS (SELECT DISTINCT message_no FROM sent_fact),
{BATCH_SCORES},
loaded AS (
    SELECT fact_id, batch_id, id_date, id_wavelength, id_site, id_weather, is_enriched, particle_type, aod_value,
           obs_date, site_name, country, wavelength_nm, temperature_2m_mean
    FROM sent_fact JOIN scores USING (message_no) WHERE approved)"""

WAREHOUSE_BACKFILL_JOB = f"WITH {FILE_LINES}, {GATED_FACTS} SELECT * FROM loaded"
BACKFILL_BATCH_VERDICTS = f"WITH {FILE_LINES}, {GATED_FACTS} SELECT * RENAME message_no AS batch_id FROM scores"


def _new_members_sql(
    incoming: str, existing: str, id_column: str, natural_key: str, used_ids: str
) -> str:
    """Build SQL selecting dimension members with a new natural key, assigning IDs above the maximum in `used_ids`."""
    return f"""
    SELECT * REPLACE ((SELECT coalesce(max({id_column}), 0) FROM {used_ids})
                      + row_number() OVER (ORDER BY m.{id_column}) AS {id_column})
    FROM {incoming} m ANTI JOIN {existing} s ON s.{natural_key} IS NOT DISTINCT FROM m.{natural_key}"""


def _merged_members_sql(
    incoming: str, existing: str, id_column: str, natural_key: str
) -> str:
    used_ids = (
        f"(SELECT {id_column} FROM {existing} UNION SELECT {id_column} FROM fact_aod)"
    )
    return f"""
    (SELECT DISTINCT ON ({natural_key}) *, 0 AS first_batch FROM {existing} ORDER BY {id_column})
    UNION ALL {_new_members_sql(incoming, existing, id_column, natural_key, used_ids)}"""


SITE_DIMENSION_MERGE = f"""
WITH {FILE_LINES}, {KEYED_STAR}
SELECT DISTINCT *, false AS is_new FROM dim_site
UNION ALL
SELECT * EXCLUDE first_batch, true FROM ({_new_members_sql("sites", "dim_site", "id_site", "site_name", "dim_site")})"""

STAR_INCREMENTAL_MERGE = f"""
WITH {FILE_LINES}, {KEYED_STAR},
d AS ({_merged_members_sql("dates", "dim_date", "id_date", "obs_date")}),
s AS ({_merged_members_sql("sites", "dim_site", "id_site", "site_name")}),
w AS ({_merged_members_sql("wavelengths", "dim_wavelength", "id_wavelength", "wavelength_nm")})
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_aod)
       + row_number() OVER (ORDER BY batch_id, band_pos, line_no) AS fact_id,
       line_no, id_date, id_wavelength, id_site, aod_value, d.obs_date, wavelength_nm, s.latitude
FROM cells JOIN lines USING (batch_id, line_no) JOIN w USING (wavelength_nm)
JOIN d ON d.obs_date IS NOT DISTINCT FROM lines.obs_date
LEFT JOIN s ON s.site_name IS NOT DISTINCT FROM lines.site_name AND s.first_batch <= batch_id"""

WAREHOUSE_COMPACTION = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
           count(DISTINCT {schema.names[0]}) AS n_ids, coalesce(max(copies), 0) AS max_copies
    FROM (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL)"""
    for name, schema in STAR_TABLES.items()
)

WAREHOUSE_KEY_INTEGRITY = " UNION ALL ".join(f"""
    SELECT '{dimension.name}' AS dimension_name,
           count(*) FILTER (fact_id IS NOT NULL AND f.{dimension.id} IS NULL) AS n_null,
           count(f.{dimension.id}) FILTER (id IS NULL) AS n_orphans,
           count(fact_id) FILTER (id IS NOT NULL) AS n_resolved,
           count(DISTINCT f.{dimension.id}) FILTER (id IS NULL) AS n_missing_ids,
           count(id) FILTER (fact_id IS NULL) AS n_unused_ids, count(DISTINCT id) FILTER (copies > 1) AS n_repeated_ids
    FROM fact_aod f
    FULL JOIN (SELECT {dimension.id} AS id, count(*) AS copies FROM {dimension.name} GROUP BY ALL)
      ON id = f.{dimension.id}""" for dimension in DIMENSIONS)

DATABASE_STAR_LOAD = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER ({column} IS NULL) AS n_null, count(DISTINCT {column}) AS n_distinct
    FROM (SELECT {"ALL" if name == "fact_aod" else "DISTINCT"} * FROM {name})"""
    for name, schema in STAR_TABLES.items()
    for column in schema.names
)

DATABASE_FINE_QUERY = f"""
WITH {STORED_STAR}
SELECT obs_year, site_name, count(*) AS n_obs, avg(aod_value) AS aod_mean, avg(temperature_2m_mean) AS temperature_mean
FROM fine WHERE site_name IS NOT NULL GROUP BY ALL"""

DATABASE_STATIC_WEATHER = STATIC_WEATHER_DIMENSION

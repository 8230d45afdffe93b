"""DuckDB reference queries for `observations`."""

from hazeline.plans.inputs_sql import (
    COUNTRIES,
    FILE_LINES,
    KEYED_STAR,
    PARTICLE_TYPE,
    POLYGONS,
    POSITIONS,
    WAVELENGTH_LABELS,
    parse_decimal,
    number,
)

OBSERVATIONS_CLEAN = f"""
WITH {FILE_LINES},
bands AS (SELECT line_no, {number("COLUMNS('^aod_[0-9]+nm$')")} FROM observations)
SELECT line_no, site_name, obs_date, obs_time, bands.* EXCLUDE line_no, precipitable_water, angstrom_exponent,
       latitude, longitude, elevation, {PARTICLE_TYPE} AS particle_type
FROM lines JOIN bands USING (line_no)"""

OBSERVATIONS_LONG = f"""
WITH {FILE_LINES}
SELECT line_no, wavelength_nm, {WAVELENGTH_LABELS}, aod_value, site_name, obs_date, obs_time, precipitable_water,
       angstrom_exponent, {PARTICLE_TYPE} AS particle_type
FROM cells JOIN lines USING (line_no)"""

_NUMERIC_COLUMN = "'^(aod_[0-9]+nm|precipitable_water|angstrom_exponent|latitude|longitude|elevation)$'"
OBSERVATION_COLUMN_PROFILE = f"""
WITH parsed AS (
    SELECT line_no, column_name, {parse_decimal("text")} AS literal, nullif(literal, -999) AS valid
    FROM observations UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS({_NUMERIC_COLUMN}))))
SELECT column_name, count(line_no) - count(literal) AS n_unreadable, count(literal) - count(valid) AS n_coded,
       count(valid) AS n_valid, count(*) FILTER (valid < 0) AS n_negative,
       min(valid) AS min_value, max(valid) AS max_value, avg(valid) AS mean_value
FROM (DESCRIBE observations) LEFT JOIN parsed USING (column_name)
WHERE regexp_matches(column_name, {_NUMERIC_COLUMN}) GROUP BY column_name"""

SITE_COORDINATE_REPAIR = f"""
WITH {FILE_LINES}, {POSITIONS}
SELECT site_name, latitude AS raw_latitude, longitude AS raw_longitude,
       CASE WHEN NOT valid THEN 'dropped' WHEN swapped THEN 'swapped' ELSE 'kept' END AS outcome,
       CASE WHEN valid THEN lat END AS latitude, CASE WHEN valid THEN lon END AS longitude, count(*) AS n_lines
FROM positioned GROUP BY ALL"""

COUNTRY_POLYGON_PARTS = f"""
WITH {POLYGONS}
SELECT shape_id, polygon_no::INT AS polygon_no, country, continent, (len(rings) - 1)::INT AS n_holes,
       len(flatten(rings))::INT AS n_points,
       list_min([p[1] FOR p IN rings[1]]) AS min_longitude, list_max([p[1] FOR p IN rings[1]]) AS max_longitude,
       list_min([p[2] FOR p IN rings[1]]) AS min_latitude, list_max([p[2] FOR p IN rings[1]]) AS max_latitude
FROM polygons"""

SITE_GEOCODE = f"""
WITH {FILE_LINES}, {COUNTRIES}
SELECT lat AS latitude, lon AS longitude, count(*) AS n_lines, coalesce(match_kind, 'none') AS match_kind,
       country, continent
FROM positioned LEFT JOIN countries USING (lat, lon) WHERE valid GROUP BY ALL"""

WAVELENGTH_DIMENSION = f"WITH {FILE_LINES}, {KEYED_STAR} SELECT * FROM wavelengths"
DATE_DIMENSION = f"WITH {FILE_LINES}, {KEYED_STAR} SELECT * FROM dates"
SITE_DIMENSION = f"WITH {FILE_LINES}, {KEYED_STAR} SELECT * FROM sites"
KEYED_FACTS = f"WITH {FILE_LINES}, {KEYED_STAR} SELECT * FROM facts"
FINE_EXTRACT_EXPORT = f"WITH {FILE_LINES}, {KEYED_STAR} SELECT * FROM fine_extract"

BATCH_DIMENSION_MEMBERS = f"""
WITH {FILE_LINES}, {KEYED_STAR},
uses AS (
    UNPIVOT (SELECT batch_id, id_date AS dim_date, id_site AS dim_site, id_wavelength AS dim_wavelength FROM facts)
    ON dim_date, dim_site, dim_wavelength INTO NAME dimension_name VALUE member_id)
SELECT batch_id, dimension_name, member_id, count(*) AS n_facts,
       batch_id = min(batch_id) OVER (PARTITION BY dimension_name, member_id) AS is_new
FROM uses GROUP BY batch_id, dimension_name, member_id"""

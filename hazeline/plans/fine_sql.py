"""DuckDB SQL reference queries for `fine`."""

from hazeline.plans.dashboard_sql import bin_number, box_stats_sql, fenced
from hazeline.plans.inputs_sql import WEATHER_MEASURE_COLUMNS, STORED_STAR
from hazeline.schemas import CLIMATE_MEASURES

_CONDITION_COLUMNS = ("precipitable_water", *CLIMATE_MEASURES)
_PROFILE_AGGREGATES = (
    "count(aod_value) AS n_obs, avg(aod_value) AS aod_mean, "
    + ", ".join(f"avg({name}) AS {name}" for name in _CONDITION_COLUMNS)
)
_AOD_LEVELS = f"""{STORED_STAR},
levels AS (
    SELECT *, CASE WHEN aod_value >= aod_p90 THEN 'high' ELSE 'low' END AS aod_level
    FROM (SELECT *, (SELECT quantile_cont(aod_value, 0.9) FROM fine) AS aod_p90 FROM fine))"""
_CONDITIONS_WITH_FENCES = f"""{_AOD_LEVELS},
conditions AS (UNPIVOT levels ON {", ".join(_CONDITION_COLUMNS)} INTO NAME variable_name VALUE variable_value),
{fenced("conditions", "aod_level, variable_name", "variable_value")}"""

FINE_DASHBOARD_JOB = f"""
WITH {_AOD_LEVELS},
cells AS (
    SELECT unnest(['total', 'day', 'month', 'site', 'level']) AS panel,
           unnest(['all', obs_date::VARCHAR, strftime(obs_date, '%Y-%m'), site_name, aod_level]) AS label, *
    FROM levels)
SELECT panel, label, count(*) AS n_obs, count(DISTINCT site_name) AS n_sites, avg(aod_value) AS aod_mean,
       avg(temperature_2m_mean) AS temperature_mean, avg(precipitable_water) AS water_mean, aod_p90
FROM cells WHERE label IS NOT NULL GROUP BY ALL"""

FINE_ENRICHED_VIEW = f"""
WITH {STORED_STAR}
SELECT fact_id, obs_date, obs_year, obs_month, obs_day, site_name, latitude, longitude, particle_type, aod_value,
       angstrom_exponent, precipitable_water, id_weather, {WEATHER_MEASURE_COLUMNS}
FROM fine"""

FINE_SELECTION_PAIRS = f"""
WITH {STORED_STAR}
SELECT fact_id, x_name, x_value, aod_value, obs_year, site_name
FROM (UNPIVOT fine ON angstrom_exponent, {", ".join(_CONDITION_COLUMNS)} INTO NAME x_name VALUE x_value)
WHERE obs_year BETWEEN 2017 AND 2023 AND site_name IN (SELECT site_name FROM dim_site WHERE elevation <= 500)"""

FINE_KPIS = f"""
WITH {STORED_STAR}
SELECT count(*) AS n_obs, count(DISTINCT site_name) AS n_sites, avg(aod_value) AS aod_mean,
       quantile_cont(aod_value, 0.9) AS aod_p90
FROM fine"""

FINE_DAILY_MEANS = f"""
WITH {STORED_STAR}
SELECT obs_date, count(*) AS n_obs, avg(aod_value) AS aod_mean FROM fine WHERE obs_date IS NOT NULL GROUP BY ALL"""

FINE_SITE_PROFILE = f"""
WITH {STORED_STAR}
SELECT site_name, latitude, longitude, {_PROFILE_AGGREGATES} FROM fine WHERE site_name IS NOT NULL GROUP BY ALL"""

FINE_MONTHLY_RESAMPLE = f"""
WITH {STORED_STAR},
days AS (SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS day FROM fine)
SELECT month_end, {_PROFILE_AGGREGATES}
FROM (SELECT DISTINCT last_day(day) AS month_end FROM days) LEFT JOIN fine ON last_day(obs_date) = month_end
GROUP BY month_end"""

CLIMATE_HEATMAP = f"""
WITH {STORED_STAR},
points AS (
    SELECT *, min(x) OVER () AS x_lo, max(x) OVER () AS x_hi, min(y) OVER () AS y_lo, max(y) OVER () AS y_hi
    FROM (SELECT temperature_2m_mean AS x, relative_humidity_2m_mean AS y, aod_value FROM fine)
    WHERE x IS NOT NULL AND y IS NOT NULL),
binned AS (
    SELECT *, {bin_number("x", "x_lo", "x_hi", 20)} AS x_bin, {bin_number("y", "y_lo", "y_hi", 20)} AS y_bin
    FROM points)
SELECT x_bin, y_bin, round(x_lo + (x_bin - 1) * (x_hi - x_lo) / 20, 6) AS x_low,
       round(y_lo + (y_bin - 1) * (y_hi - y_lo) / 20, 6) AS y_low, count(*) AS n_obs, avg(aod_value) AS aod_mean
FROM binned GROUP BY ALL"""

HIGH_LOW_BOX_STATS = f"WITH {_CONDITIONS_WITH_FENCES} {box_stats_sql('aod_level, variable_name', 'variable_value')}"

HIGH_LOW_OUTLIERS = f"""
WITH {_CONDITIONS_WITH_FENCES}
SELECT fact_id, aod_level, variable_name, variable_value, side FROM fenced WHERE side IS NOT NULL"""

HIGH_AOD_EPISODES = f"""
WITH {_AOD_LEVELS},
runs AS (
    SELECT *, obs_date - (dense_rank() OVER (PARTITION BY site_name ORDER BY obs_date))::INT AS run
    FROM levels WHERE aod_level = 'high' AND site_name IS NOT NULL AND obs_date IS NOT NULL)
SELECT site_name, min(obs_date) AS start_date, max(obs_date) AS end_date, count(DISTINCT obs_date) AS n_days,
       count(*) AS n_obs, max(aod_value) AS peak_aod, avg(temperature_2m_mean) AS temperature_mean,
       avg(relative_humidity_2m_mean) AS humidity_mean, avg(wind_speed_10m_max) AS wind_mean
FROM runs GROUP BY site_name, run"""

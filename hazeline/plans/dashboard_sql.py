"""DuckDB SQL reference queries for `dashboard`."""

from hazeline.plans.inputs_sql import STORED_STAR
from hazeline.schemas import CLIMATE_MEASURES

_CLIMATE_COLUMNS = ", ".join(CLIMATE_MEASURES)
_STATION_COLUMNS = "site_name, latitude, longitude, country, continent"
_HAS_STATION = "site_name IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL"
_COUNT_AND_MEAN = "count(*) AS n_obs, avg(aod_value) AS aod_mean"


def fenced(table: str, group_cols: str, value: str) -> str:
    """Build the `fenced` CTE, which adds the group's quartiles to each row and sets `side` for outliers."""
    return f"""
fenced AS (
    SELECT *, CASE WHEN {value} < q1 - (1.5 * (q3 - q1) + 1e-9) THEN 'below'
                   WHEN {value} > q3 + (1.5 * (q3 - q1) + 1e-9) THEN 'above' END AS side
    FROM {table} JOIN (SELECT {group_cols}, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
                             quantile_cont({value}, 0.75) AS q3 FROM {table} GROUP BY ALL) USING ({group_cols}))"""


def box_stats_sql(group_cols: str, value: str) -> str:
    return f"""
SELECT {group_cols}, count(*) AS n_obs, q1, median, q3, min({value}) FILTER (side IS NULL) AS whisker_low,
       max({value}) FILTER (side IS NULL) AS whisker_high, count(side) AS n_outliers
FROM fenced GROUP BY ALL"""


def bin_number(value: str, low: str, high: str, n_bins: int) -> str:
    return f"""CASE WHEN {high} = {low} THEN 1
                    ELSE least(1 + floor({n_bins} * ({value} - {low}) / ({high} - {low})), {n_bins})::INT END"""


_LIVE_PANELS = (
    ("month", "strftime(obs_date, '%Y-%m')", "particle_group"),
    ("wavelength", "floor(wavelength_nm)::BIGINT::VARCHAR", "particle_group"),
    ("continent", "continent", "particle_group"),
    ("country", "country", "'All'"),
    ("site", "site_name", "'All'"),
    ("total", "'all'", "'All'"),
)
_LIVE_CELLS = " UNION ALL ".join(
    f"SELECT '{panel}' AS panel, {label} AS label, * REPLACE ({group} AS particle_group) FROM selected"
    for panel, label, group in _LIVE_PANELS
)
LIVE_DASHBOARD_JOB = f"""
WITH {STORED_STAR},
selected AS (FROM star WHERE COLUMNS(['obs_date', 'wavelength_nm', 'country', 'continent']) IS NOT NULL)
SELECT panel, label, particle_group, {_COUNT_AND_MEAN}, avg(angstrom_exponent) AS angstrom_mean,
       avg(temperature_2m_mean) AS temperature_mean
FROM ({_LIVE_CELLS}) WHERE label IS NOT NULL GROUP BY ALL"""

STAR_VIEW = f"WITH {STORED_STAR} SELECT * EXCLUDE resolves FROM star"

FILTERED_EXPORT = f"""
WITH {STORED_STAR}
SELECT fact_id, obs_date, site_name, country, continent, wavelength_nm, particle_group, aod_value, temperature_2m_mean
FROM star
WHERE obs_date BETWEEN '2005-01-01' AND '2024-12-31' AND particle_group IN ('Fine', 'Coarse')
  AND wavelength_nm IN (440, 500, 675, 870) AND aod_value BETWEEN 0.05 AND 1.5 AND is_enriched = 1
  AND continent IN ('Askerune', 'Orvanth', 'Tessuvar', 'South Ildrath', 'Ébrenoth')"""

FACET_VALUES = f"""
WITH {STORED_STAR},
choices AS (
    FROM (UNPIVOT (SELECT particle_group, country, continent, site_name FROM star)
          ON COLUMNS(*) INTO NAME facet VALUE text_value)
    UNION BY NAME
    FROM (UNPIVOT (SELECT obs_year::DOUBLE AS obs_year, wavelength_nm FROM star)
          ON COLUMNS(*) INTO NAME facet VALUE number_value))
SELECT facet, row_number() OVER (PARTITION BY facet ORDER BY text_value, number_value) AS sort_pos,
       text_value, number_value
FROM choices"""

FACET_BOUNDS = f"""
WITH {STORED_STAR}
SELECT min(obs_date) AS min_date, max(obs_date) AS max_date, min(obs_year) AS min_year, max(obs_year) AS max_year,
       min(aod_value) AS min_aod, max(aod_value) AS max_aod,
       floor(min_aod * 100) / 100 AS slider_min, ceil(max_aod * 100) / 100 AS slider_max
FROM star"""

AOD_KPIS = f"WITH {STORED_STAR}" + " UNION ALL ".join(
    f"""
    SELECT '{selection}' AS selection, {_COUNT_AND_MEAN}, avg(angstrom_exponent) AS angstrom_mean,
           count(DISTINCT site_name) AS n_sites
    FROM star WHERE {condition}"""
    for selection, condition in (
        ("all", "true"),
        ("enriched", "is_enriched = 1"),
        ("not_enriched", "is_enriched = 0"),
    )
)

AOD_TIME_SERIES = f"""
WITH {STORED_STAR},
periods AS (
    SELECT unnest(['day', 'month', 'year']) AS grain, left(obs_date::VARCHAR, unnest([10, 7, 4])) AS time_key, *
    FROM star WHERE obs_date IS NOT NULL)
SELECT grain, time_key, particle_group, {_COUNT_AND_MEAN},
       row_number() OVER (PARTITION BY grain, particle_group ORDER BY time_key) AS sort_pos
FROM periods GROUP BY grain, time_key, particle_group"""

AOD_HISTOGRAM = f"""
WITH {STORED_STAR},
binned AS (
    SELECT *, {bin_number("aod_value", "lo", "hi", 40)} AS bin_no
    FROM (SELECT particle_group, aod_value, min(aod_value) OVER () AS lo, max(aod_value) OVER () AS hi FROM star))
SELECT particle_group, bin_no, lo + (bin_no - 1) * (hi - lo) / 40 AS bin_low, lo + bin_no * (hi - lo) / 40 AS bin_high,
       count(*) AS n_obs
FROM binned GROUP BY ALL"""

AOD_BOX_STATS = f"""
WITH {STORED_STAR}, {fenced("star", "particle_group", "aod_value")} {box_stats_sql("particle_group", "aod_value")}"""

SPECTRAL_PROFILE = f"""
WITH {STORED_STAR}
SELECT wavelength_nm, particle_group, {_COUNT_AND_MEAN} FROM star WHERE wavelength_nm IS NOT NULL GROUP BY ALL"""

AOD_SCATTER_PAIRS = f"""
WITH {STORED_STAR}
SELECT x_name, fact_id, x_value, aod_value, particle_group, site_name, country
FROM (UNPIVOT star ON angstrom_exponent, temperature_2m_mean INTO NAME x_name VALUE x_value)
WHERE x_name = 'angstrom_exponent' OR (latitude IS NOT NULL AND longitude IS NOT NULL)"""

SITE_MEANS = f"""
WITH {STORED_STAR}
SELECT {_STATION_COLUMNS}, {_COUNT_AND_MEAN}, avg(angstrom_exponent) AS angstrom_mean
FROM star WHERE {_HAS_STATION} GROUP BY ALL"""

COUNTRY_MEANS = f"WITH {STORED_STAR} SELECT country, {_COUNT_AND_MEAN} FROM star WHERE country IS NOT NULL GROUP BY ALL"

CONTINENT_GROUP_MEANS = f"""
WITH {STORED_STAR}
SELECT continent, particle_group, {_COUNT_AND_MEAN} FROM star WHERE continent IS NOT NULL GROUP BY ALL"""

GROUP_SUMMARY = f"""
WITH {STORED_STAR}
SELECT particle_group, continent, {_COUNT_AND_MEAN}, stddev_samp(aod_value) AS aod_std FROM star GROUP BY ALL"""

SITE_CLIMATE_LONG = f"""
WITH {STORED_STAR},
means AS (
    SELECT {_STATION_COLUMNS}, climate_name, {_COUNT_AND_MEAN}, avg(climate_value) AS climate_mean
    FROM (UNPIVOT star ON {_CLIMATE_COLUMNS} INTO NAME climate_name VALUE climate_value) WHERE {_HAS_STATION} GROUP BY ALL)
SELECT {_STATION_COLUMNS}, climate_name, unnest(['AOD', climate_name]) AS metric,
       unnest([aod_mean, climate_mean]) AS mean_value, n_obs
FROM means"""

_CORRELATION_VARIABLES = ("aod_value", *CLIMATE_MEASURES)
CLIMATE_CORRELATION = (
    f"WITH {STORED_STAR}, complete AS (FROM star WHERE COLUMNS({list(_CORRELATION_VARIABLES)}) IS NOT NULL)"
    + (
        " UNION ALL ".join(
            f"""
        SELECT '{x}' AS x_name, '{y}' AS y_name,
               CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END AS correlation,
               count(*) AS n_obs
        FROM complete""" for x in _CORRELATION_VARIABLES for y in _CORRELATION_VARIABLES
        )
    )
)

MONTHLY_CLIMATE = f"""
WITH {STORED_STAR}
SELECT strftime(obs_date, '%Y-%m') AS year_month, climate_name, avg(aod_value) AS aod_mean,
       avg(climate_value) AS climate_mean
FROM star UNPIVOT INCLUDE NULLS (climate_value FOR climate_name IN ({_CLIMATE_COLUMNS}))
WHERE obs_date IS NOT NULL GROUP BY ALL"""

"""DuckDB reference queries for `insights`. Estimates and models are tested against their error bounds instead."""

from hazeline.plans.inputs_sql import STORED_STAR

_DATED_FACTS = f"""{STORED_STAR},
dated AS (SELECT *, strftime(obs_date, '%Y-%m') AS year_month FROM star WHERE obs_date IS NOT NULL)"""

DOMINANT_PARTICLE_TYPE = f"""
WITH {STORED_STAR}
SELECT area_kind, area_name, count(*) FILTER (particle_group = 'Fine') AS n_fine,
       count(*) FILTER (particle_group = 'Coarse') AS n_coarse, count(*) FILTER (particle_group = 'Other') AS n_other,
       n_fine / nullif(n_fine + n_coarse, 0) AS fine_share,
       CASE sign(n_fine - n_coarse) WHEN 1 THEN 'Fine' WHEN -1 THEN 'Coarse' END AS dominant
FROM (UNPIVOT (SELECT site_name AS site, continent, particle_group FROM star)
      ON site, continent INTO NAME area_kind VALUE area_name)
GROUP BY area_kind, area_name"""

SEASONAL_CYCLE = f"""
WITH {_DATED_FACTS},
months AS (
    SELECT continent, particle_group, month(obs_date)::INT AS month_no, count(*) AS n_obs, avg(aod_value) AS aod_mean
    FROM dated GROUP BY ALL)
SELECT months.*, aod_mean / nullif(overall, 0) AS seasonal_index,
       (row_number() OVER (PARTITION BY continent, particle_group
                           ORDER BY round(aod_mean, 9) DESC, month_no))::INT AS peak_rank
FROM months
JOIN (SELECT continent, particle_group, avg(aod_value) AS overall FROM dated GROUP BY ALL)
  USING (continent, particle_group)"""

SITE_AOD_TREND = f"""
WITH {_DATED_FACTS},
months AS (
    SELECT site_name, particle_group, year_month, year(obs_date) + (month(obs_date) - 1) / 12 AS t,
           avg(aod_value) AS aod
    FROM dated WHERE site_name IS NOT NULL GROUP BY ALL)
SELECT site_name, particle_group, count(*) AS n_months, min(year_month) AS first_month, max(year_month) AS last_month,
       covar_pop(aod, t) / var_pop(t) AS slope_per_year
FROM months GROUP BY ALL HAVING count(*) >= 2"""

AOD_HOTSPOTS = f"""
WITH {_DATED_FACTS},
named AS (SELECT *, avg(aod_value) OVER (PARTITION BY year_month) AS network FROM dated WHERE site_name IS NOT NULL),
months AS (SELECT site_name, year_month, avg(aod_value) > max(network) + 1e-9 AS above FROM named GROUP BY ALL),
stations AS (
    SELECT site_name, count(*) AS n_months, count(*) FILTER (above) AS n_above, n_above / n_months AS above_share
    FROM months GROUP BY site_name)
SELECT *, row_number() OVER (ORDER BY above_share DESC, n_months DESC, site_name) AS hotspot_rank
FROM stations JOIN (SELECT site_name, avg(aod_value) AS aod_mean FROM named GROUP BY ALL) USING (site_name)"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE {STORED_STAR},
hot AS (
    SELECT id_site, radians(latitude) AS phi, radians(longitude) AS lam, avg(aod_value) AS aod_mean
    FROM star WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL HAVING avg(aod_value) > (SELECT avg(aod_value) FROM fact_aod) + 1e-9),
links AS (
    SELECT a.id_site AS here, b.id_site AS there
    FROM hot a JOIN hot b ON b.phi BETWEEN a.phi - 0.01 AND a.phi + 0.01
    WHERE 2 * 6371 * asin(least(sqrt(sin((a.phi - b.phi) / 2) ** 2
                                     + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ** 2), 1)) <= 50),
reached (id_site, here) AS (
    SELECT id_site, id_site FROM hot UNION SELECT id_site, there FROM reached JOIN links USING (here))
SELECT id_site, aod_mean, min(here) AS region_id, count(*) AS region_size
FROM hot JOIN reached USING (id_site) GROUP BY ALL"""

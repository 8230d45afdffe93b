"""DuckDB reference queries for `quality`. The rules are duplicated here to verify the suites independently."""

from hazeline.plans.inputs_sql import (
    ARCHIVE,
    ENRICHED_TOPIC,
    FILE_LINES,
    KEYED_STAR,
    WEATHER_MEASURE_COLUMNS,
    iso_day,
    round_coordinate,
)
from hazeline.schemas import WEATHER_MEASURES

# (column, rule name, SQL predicate for a valid row, minimum fraction of checked rows that must satisfy it)
Check = tuple[str, str, str, float]


def _not_null_checks(*columns: str, share: float = 1) -> list[Check]:
    return [(column, "not_null", f"{column} IS NOT NULL", share) for column in columns]


def _unique_check(column: str) -> Check:
    return column, "unique", f"count(*) OVER (PARTITION BY message_no, {column}) = 1", 1


def _range_check(
    column: str,
    min_value: float,
    max_value: float | str = "'infinity'::DOUBLE",
    share: float = 1,
) -> Check:
    return column, "between", f"{column} BETWEEN {min_value} AND {max_value}", share


def _not_blank_check(column: str, share: float = 1) -> Check:
    return column, "not_blank", rf"regexp_matches({column}, '[^\s\v\x85\pZ]')", share


_CALENDAR_CHECKS = [
    _range_check("obs_year", 1993, 2025),
    _range_check("obs_month", 1, 12),
    _range_check("obs_day", 1, 31),
    _range_check("day_of_year", 1, 366),
]
_CHECKS = {
    "dim_date": [
        *_not_null_checks(
            "id_date", "obs_date", "obs_year", "obs_month", "obs_day", "day_of_year"
        ),
        _unique_check("id_date"),
        *_CALENDAR_CHECKS,
        (
            "obs_date",
            "matches",
            r"regexp_full_match(obs_date::VARCHAR, '\d{4}-\d\d-\d\d')",
            1,
        ),
    ],
    "dim_site": [
        *_not_null_checks("id_site", "site_name", "latitude", "longitude", "elevation"),
        *_not_null_checks("country", "continent", share=0.85),
        _unique_check("id_site"),
        _range_check("latitude", -90, 90),
        _range_check("longitude", -180, 180),
        _range_check("elevation", -400, 9000),
        _not_blank_check("site_name"),
        _not_blank_check("country", 0.85),
        _not_blank_check("continent", 0.85),
    ],
    "dim_wavelength": [
        *_not_null_checks(
            "id_wavelength", "wavelength_nm", "spectral_band", "sensitive_aerosol"
        ),
        _unique_check("id_wavelength"),
        _range_check("wavelength_nm", 300, 2000),
        ("spectral_band", "in_set", "spectral_band IN ('UV', 'VIS', 'NIR')", 1),
        (
            "sensitive_aerosol",
            "in_set",
            "sensitive_aerosol IN ('fine-sensitive', 'balanced', 'coarse-sensitive')",
            1,
        ),
    ],
    "dim_weather": [
        *_not_null_checks(
            "id_weather", "obs_date", "latitude", "longitude", *WEATHER_MEASURES
        ),
        *(_range_check(measure, -500, 200000) for measure in WEATHER_MEASURES),
    ],
    "fact": [
        *_not_null_checks(
            "fact_id", "id_date", "id_wavelength", "id_site", "id_weather"
        ),
        *_not_null_checks("precipitable_water", share=0.99),
        _unique_check("fact_id"),
        _range_check("aod_value", 0),
        _range_check("precipitable_water", 0, share=0.99),
        _range_check("angstrom_exponent", 0),
        ("particle_type", "in_set", "particle_type IN ('fine', 'coarse')", 1),
        ("is_enriched", "in_set", "is_enriched IN (0, 1)", 1),
    ],
}
_EXTRACT_CHECKS = [
    *_not_null_checks(
        "fact_id",
        "id_date",
        "id_wavelength",
        "id_site",
        "obs_date",
        "aod_value",
        "precipitable_water",
    ),
    *_not_null_checks(
        "angstrom_exponent",
        "latitude",
        "longitude",
        "elevation",
        "wavelength_nm",
        *WEATHER_MEASURES,
    ),
    *_not_null_checks(
        "particle_type",
        "site_name",
        "country",
        "continent",
        "spectral_band",
        "sensitive_aerosol",
    ),
    _unique_check("fact_id"),
    *_CALENDAR_CHECKS,
]


def _check_results_sql(
    relation: str, table: str, checks: list[Check], per_batch: bool
) -> str:
    """Build a query over `relation` that returns one row per check, or per check and `message_no` if `per_batch`."""
    source = relation if per_batch else f"(SELECT 0 AS message_no, * FROM {relation})"
    return " UNION ALL ".join(
        f"""
        SELECT {"message_no," if per_batch else ""} '{table}' AS table_name, '{column}' AS column_name,
               '{rule}' AS rule_name, count(conforms) AS n_checked, count(*) FILTER (NOT conforms) AS n_unexpected,
               count(*) FILTER (conforms) >= {share} * count(conforms) AS success
        FROM (SELECT message_no, CASE WHEN {rule == "not_null"} OR {column} IS NOT NULL THEN {condition} END AS conforms
              FROM {source})
        {"GROUP BY message_no" if per_batch else ""}"""
        for column, rule, condition, share in checks
    )


def _suite_sql(table: str) -> str:
    results_sql = _check_results_sql(
        f"sent_{table}", table, _CHECKS[table], per_batch=True
    )
    return f"WITH {ENRICHED_TOPIC} SELECT * EXCLUDE table_name FROM ({results_sql})"


def merged_extract_cte(extract_table: str) -> str:
    """Build the `merged` CTE: the extract left-joined to the weather archive on its normalized join key."""
    return f"""
keyed_extract AS (
    SELECT * REPLACE ({iso_day("obs_date::VARCHAR")} AS obs_date, {round_coordinate("latitude")} AS latitude,
                      {round_coordinate("longitude")} AS longitude)
    FROM {extract_table}),
merged AS (SELECT keyed_extract.*, {WEATHER_MEASURE_COLUMNS}
           FROM keyed_extract LEFT JOIN archive USING (obs_date, latitude, longitude))"""


_PASS_RATIOS = ", ".join(
    f"coalesce(avg(success::INT) FILTER (table_name = '{table}'), 1) AS {table.removeprefix('dim_')}_ratio"
    for table in _CHECKS
)

# Computes per-rule `results` and per-batch `scores`. Requires the `batches` and `sent_<table>` CTEs.
BATCH_SCORES = f"""
results AS ({" UNION ALL ".join(_check_results_sql(f"sent_{table}", table, checks, True) for table, checks in _CHECKS.items())}),
scores AS (
    SELECT *, (date_ratio + site_ratio + wavelength_ratio + weather_ratio + fact_ratio) / 5 AS score,
           round(score, 9) >= 0.85 AS approved
    FROM (SELECT message_no, {_PASS_RATIOS} FROM batches LEFT JOIN results USING (message_no) GROUP BY message_no))"""

# Computes the rule results for the `merged` extract, with the quality gate's `approved` flag.
EXTRACT_VERDICT = f"""
verdict AS (
    SELECT * EXCLUDE table_name, (sum(success::INT) OVER ())::INT AS rules_passed, rules_passed >= 27 AS approved
    FROM ({_check_results_sql("merged", "extract", _EXTRACT_CHECKS, per_batch=False)}))"""

QUALITY_SUITE_DATE = _suite_sql("dim_date")
QUALITY_SUITE_SITE = _suite_sql("dim_site")
QUALITY_SUITE_WAVELENGTH = _suite_sql("dim_wavelength")
QUALITY_SUITE_WEATHER = _suite_sql("dim_weather")
QUALITY_SUITE_FACT = _suite_sql("fact")

BATCH_QUALITY_SCORES = f"WITH {ENRICHED_TOPIC}, {BATCH_SCORES} SELECT * FROM scores"

QUALITY_FAILURE_SUMMARY = f"""
WITH {ENRICHED_TOPIC}, {BATCH_SCORES}
SELECT table_name, column_name, rule_name, count(*) AS n_batches, count(*) FILTER (NOT success) AS n_failed,
       count(*) FILTER (NOT success AND NOT approved) AS n_rejected, sum(n_unexpected)::BIGINT AS n_unexpected
FROM results JOIN scores USING (message_no) GROUP BY ALL"""

EXTRACT_QUALITY_GATE = f"WITH {ARCHIVE}, {merged_extract_cte('fine_rows')}, {EXTRACT_VERDICT} SELECT * FROM verdict"

OBSERVATIONS_EXTRACT_GATE = f"""
WITH {FILE_LINES}, {KEYED_STAR}, {ARCHIVE}, {merged_extract_cte("fine_extract")}, {EXTRACT_VERDICT}
SELECT * FROM verdict"""

_WAREHOUSE_CHECKS = {
    "fact_aod" if table == "fact" else table: checks
    for table, checks in _CHECKS.items()
}
WAREHOUSE_QUALITY_AUDIT = " UNION ALL ".join(
    _check_results_sql(table, table, checks, per_batch=False)
    for table, checks in _WAREHOUSE_CHECKS.items()
)

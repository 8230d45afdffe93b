"""Shared DuckDB SQL fragments: common table expressions (CTEs) and column expressions used by several queries."""

from hazeline.schemas import WEATHER_MEASURES

WEATHER_MEASURE_COLUMNS = ", ".join(WEATHER_MEASURES)


def number(expr: str) -> str:
    return f"nullif({parse_decimal(expr)}, -999)"


def parse_decimal(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     THEN TRY_CAST(trim({expr}) AS DOUBLE) END"""


def nullify_missing_codes(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('-999', '-999.0') THEN {expr} END"


def day_month_year(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?:\d\d?:\d{{4}}')
                     THEN try_strptime({expr}, '%d:%m:%Y')::DATE END"""


def iso_day(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def round_coordinate(degrees: str) -> str:
    return f"round_even({degrees} * 1e6, 0) / 1e6"


PARTICLE_TYPE = """CASE WHEN angstrom_exponent >= 1.5 THEN 'fine' WHEN angstrom_exponent <= 1 THEN 'coarse'
                        WHEN angstrom_exponent IS NOT NULL THEN 'mixed' END"""

# Parses the observation file into `lines` (typed rows) and `cells` (one row per line and non-null AOD band).
FILE_LINES = f"""
lines AS (
    SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1) // 100 AS batch_id,
           {nullify_missing_codes("site_name")} AS site_name, {day_month_year("date_dmy")} AS obs_date,
           {nullify_missing_codes("obs_time")} AS obs_time, {number("precipitable_water")} AS precipitable_water,
           {number("angstrom_exponent")} AS angstrom_exponent, {number("latitude")} AS latitude,
           {number("longitude")} AS longitude, {number("elevation")} AS elevation
    FROM observations),
band_texts AS (
    UNPIVOT (SELECT line_no, COLUMNS('^aod_[0-9]+nm$') FROM observations)
    ON COLUMNS(* EXCLUDE line_no) INTO NAME band VALUE text),
cells AS (
    SELECT batch_id, line_no, ordinal_position AS band_pos, band[5:-3]::DOUBLE AS wavelength_nm,
           greatest({number("text")}, 0) AS aod_value
    FROM band_texts JOIN lines USING (line_no)
    JOIN information_schema.columns ON table_name = 'observations' AND column_name = band
    WHERE {number("text")} IS NOT NULL)"""

# Extends `lines` with `lat` and `lon` (corrected if swapped) and a `valid` flag for in-range coordinates.
POSITIONS = """
positioned AS (
    SELECT *, coalesce(abs(latitude) > 90 AND abs(longitude) <= 90, false) AS swapped,
           CASE WHEN swapped THEN longitude ELSE latitude END AS lat,
           CASE WHEN swapped THEN latitude ELSE longitude END AS lon,
           coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS valid
    FROM lines)"""

POLYGONS = """
geometries AS (
    SELECT shape_id, country, continent,
           CASE geojson ->> 'type' WHEN 'Polygon' THEN [TRY_CAST(geojson -> 'coordinates' AS DOUBLE[][][])]
                                   WHEN 'MultiPolygon' THEN TRY_CAST(geojson -> 'coordinates' AS DOUBLE[][][][])
           END AS parts
    FROM (SELECT * REPLACE (TRY_CAST(geojson AS JSON) AS geojson) FROM country_shapes)),
polygons AS (
    SELECT * FROM (SELECT shape_id, generate_subscripts(parts, 1) - 1 AS polygon_no, country, continent,
                          unnest(parts) AS rings FROM geometries)
    WHERE len(rings[1]) > 0)"""

# Reverse geocodes each valid position to a country by ray casting against every polygon edge at its latitude.
COUNTRIES = f"""{POSITIONS}, {POLYGONS},
rings AS (SELECT * EXCLUDE rings, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons),
edges AS (
    SELECT * EXCLUDE (p, q), p[1] AS px, p[2] AS py, q[1] AS qx, q[2] AS qy
    FROM (SELECT * EXCLUDE ring, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)),
ring_tests AS (
    SELECT lat, lon, shape_id, polygon_no, country, continent, ring_no,
           count(*) FILTER ((py > lat) <> (qy > lat)
                            AND lon < px + (lat - py) * (qx - px) / (qy - py)) % 2 = 1 AS inside,
           bool_or((qx - px) * (lat - py) = (qy - py) * (lon - px)
                   AND lon BETWEEN least(px, qx) AND greatest(px, qx)) AS on_ring
    FROM (SELECT DISTINCT lat, lon FROM positioned WHERE valid)
    JOIN edges ON lat BETWEEN least(py, qy) AND greatest(py, qy)
    GROUP BY ALL),
polygon_tests AS (
    SELECT lat, lon, shape_id, polygon_no, country, continent,
           CASE WHEN bool_or(on_ring) THEN 'boundary'
                WHEN list(ring_no) FILTER (inside) = [1] THEN 'interior' END AS match_kind
    FROM ring_tests GROUP BY ALL),
countries AS (
    SELECT lat, lon, match_kind, country, continent FROM polygon_tests WHERE match_kind IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY match_kind DESC, country, shape_id) = 1)"""

WAVELENGTH_LABELS = """
    CASE WHEN wavelength_nm < 400 THEN 'UV' WHEN wavelength_nm > 700 THEN 'NIR' ELSE 'VIS' END AS spectral_band,
    CASE WHEN wavelength_nm <= 500 THEN 'fine-sensitive' WHEN wavelength_nm >= 800 THEN 'coarse-sensitive'
         ELSE 'balanced' END AS sensitive_aerosol"""

# Builds the wavelength, date and site dimensions and `facts`. Requires the `lines` and `cells` CTEs.
KEYED_STAR = f"""{COUNTRIES},
measured AS (SELECT * FROM positioned SEMI JOIN cells USING (batch_id, line_no)),
wavelengths AS (
    SELECT row_number() OVER (ORDER BY min(batch_id), wavelength_nm) AS id_wavelength, wavelength_nm,
           {WAVELENGTH_LABELS}, min(batch_id) AS first_batch
    FROM cells GROUP BY wavelength_nm),
dates AS (
    SELECT row_number() OVER (ORDER BY min(batch_id), obs_date NULLS LAST) AS id_date, obs_date,
           year(obs_date)::INT AS obs_year, month(obs_date)::INT AS obs_month, day(obs_date)::INT AS obs_day,
           dayofyear(obs_date)::INT AS day_of_year, min(batch_id) AS first_batch
    FROM measured GROUP BY obs_date),
sites AS (
    SELECT row_number() OVER (ORDER BY batch_id, site_name NULLS LAST) AS id_site, site_name,
           lat AS latitude, lon AS longitude, elevation, country, continent, batch_id AS first_batch
    FROM (SELECT * FROM measured WHERE valid
          QUALIFY row_number() OVER (PARTITION BY site_name ORDER BY batch_id, line_no) = 1)
    LEFT JOIN countries USING (lat, lon)),
facts AS (
    SELECT row_number() OVER (ORDER BY batch_id, band_pos, line_no) AS fact_id, id_date, id_wavelength,
           CASE WHEN sites.first_batch <= batch_id THEN id_site END AS id_site, obs_time,
           {PARTICLE_TYPE} AS particle_type, aod_value, precipitable_water, angstrom_exponent, line_no, batch_id
    FROM cells JOIN lines USING (batch_id, line_no) JOIN wavelengths USING (wavelength_nm)
    JOIN dates ON dates.obs_date IS NOT DISTINCT FROM lines.obs_date
    LEFT JOIN sites ON sites.site_name IS NOT DISTINCT FROM lines.site_name),
fine_extract AS (
    SELECT facts.* EXCLUDE (line_no, batch_id), dates.* EXCLUDE (id_date, first_batch),
           sites.* EXCLUDE (id_site, first_batch), wavelengths.* EXCLUDE (id_wavelength, first_batch)
    FROM facts JOIN dates ON dates.id_date = facts.id_date LEFT JOIN sites ON sites.id_site = facts.id_site
    JOIN wavelengths ON wavelengths.id_wavelength = facts.id_wavelength
    WHERE particle_type = 'fine')"""

ARCHIVE = f"""
archive AS (
    SELECT DISTINCT obs_date, latitude, longitude,
           {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in WEATHER_MEASURES)}
    FROM weather_archive)"""

# Denormalizes the stored star schema into `star`. `fine` is the subset used by the fine-particle dashboard.
STORED_STAR = f"""
star AS (
    SELECT f.* EXCLUDE id_estatic, d.* EXCLUDE id_date, s.* EXCLUDE id_site, l.* EXCLUDE id_wavelength,
           w.obs_date AS weather_date, w.latitude AS weather_latitude, w.longitude AS weather_longitude, {WEATHER_MEASURE_COLUMNS},
           CASE WHEN regexp_full_match(obs_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
                THEN d.obs_date + TRY_CAST(obs_time AS TIME) END AS measured_at,
           CASE WHEN particle_type ILIKE '%fine%' THEN 'Fine' WHEN particle_type ILIKE '%coarse%' THEN 'Coarse'
                ELSE 'Other' END AS particle_group,
           s.id_site IS NOT NULL AND w.id_weather IS NOT NULL AS resolves
    FROM fact_aod f
    LEFT JOIN (SELECT DISTINCT * FROM dim_date) d ON d.id_date = f.id_date
    LEFT JOIN (SELECT DISTINCT * FROM dim_site) s ON s.id_site = f.id_site
    LEFT JOIN (SELECT DISTINCT * FROM dim_wavelength) l ON l.id_wavelength = f.id_wavelength
    LEFT JOIN (SELECT DISTINCT * FROM dim_weather) w ON w.id_weather = f.id_weather),
fine AS (SELECT * FROM star WHERE particle_type = 'fine' AND resolves AND obs_year BETWEEN 2015 AND 2024)"""


def routed_messages_cte(
    topic: str, batch_type: str, end_markers: str = "'sentinel'"
) -> str:
    """Build the `<topic>_routed` CTE: each message with its parsed `body` and an `is_batch` flag for those to process."""
    return f"""
{topic}_routed AS (
    SELECT *, coalesce(message_type = '{batch_type}' AND (end_no IS NULL OR message_no < end_no), false) AS is_batch
    FROM (SELECT *, min(message_no) FILTER (message_type IN ({end_markers})) OVER () AS end_no
          FROM (SELECT message_no, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body,
                       parsed ->> 'type' AS message_type
                FROM (SELECT message_no, TRY_CAST(payload AS JSON) AS parsed FROM {topic}))))"""


def json_field(name: str) -> str:
    """Build an expression that extracts a field of the JSON `record` as text. An unquoted NaN becomes null."""
    return (
        f"(CASE WHEN (record -> {name})::VARCHAR <> 'NaN' THEN record ->> {name} END)"
    )


def json_records(topic: str, table: str) -> str:
    """Build a subquery that unnests one table of a topic's batches into `record` rows with a zero-based `pos`."""
    return f"""(SELECT message_no, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS record
                FROM (SELECT message_no, json_extract(body, '$.{table}[*]') AS items
                      FROM {topic}_routed WHERE is_batch))"""


_MESSAGE_FIELDS = {
    "fact": {
        "BIGINT": (
            "fact_id",
            "id_date",
            "id_wavelength",
            "id_site",
            "id_weather",
            "is_enriched",
        ),
        "VARCHAR": ("obs_time", "particle_type"),
        "DOUBLE": ("aod_value", "precipitable_water", "angstrom_exponent"),
    },
    "dim_date": {
        "BIGINT": ("id_date", "obs_year", "obs_month", "obs_day", "day_of_year"),
        "VARCHAR": ("obs_date",),
    },
    "dim_site": {
        "BIGINT": ("id_site",),
        "VARCHAR": ("site_name", "country", "continent"),
        "DOUBLE": ("latitude", "longitude", "elevation"),
    },
    "dim_wavelength": {
        "BIGINT": ("id_wavelength",),
        "VARCHAR": ("spectral_band", "sensitive_aerosol"),
        "DOUBLE": ("wavelength_nm",),
    },
    "dim_weather": {
        "BIGINT": ("id_weather",),
        "VARCHAR": ("obs_date",),
        "DOUBLE": ("latitude", "longitude", *WEATHER_MEASURES),
    },
}
MESSAGE_TABLES = tuple(_MESSAGE_FIELDS)


def _message_table_ctes(topic: str) -> str:
    """Build the `batches` CTE and a `sent_<table>` CTE of typed records for each of the five tables."""
    ctes = []
    for table, fields_by_type in _MESSAGE_FIELDS.items():
        columns = ", ".join(
            f"{json_field(repr(name))}::{sql_type} AS {name}"
            for sql_type, names in fields_by_type.items()
            for name in names
        )
        ctes.append(
            f"sent_{table} AS (SELECT message_no, pos, {columns} FROM {json_records(topic, table)})"
        )
    return ",\n".join(
        [f"batches AS (SELECT message_no FROM {topic}_routed WHERE is_batch)", *ctes]
    )


ROUTED_RAW = routed_messages_cte("raw_messages", "data")
ROUTED_CLEAN = routed_messages_cte("clean_messages", "clean_batch")
ROUTED_ENRICHED = routed_messages_cte(
    "enriched_messages", "enriched_batch", "'sentinel', 'end', 'end_of_stream'"
)
CLEAN_TOPIC = f"{ROUTED_CLEAN}, {_message_table_ctes('clean_messages')}"
ENRICHED_TOPIC = f"{ROUTED_ENRICHED}, {_message_table_ctes('enriched_messages')}"

# Parses the raw topic into `lines` (typed rows) and `cells` (one row per line and non-null AOD band).
TOPIC_LINES = f"""{ROUTED_RAW},
lines AS (
    SELECT message_no AS batch_id, pos AS line_no, record, {nullify_missing_codes(json_field("'site_name'"))} AS site_name,
           CASE WHEN list_contains(json_keys(record), 'date_dmy') THEN {day_month_year(json_field("'date_dmy'"))}
                ELSE {iso_day(json_field("'obs_date'"))} END AS obs_date,
           {nullify_missing_codes(json_field("'obs_time'"))} AS obs_time, {number(json_field("'angstrom_exponent'"))} AS angstrom_exponent,
           {number(json_field("'precipitable_water'"))} AS precipitable_water, {number(json_field("'latitude'"))} AS latitude,
           {number(json_field("'longitude'"))} AS longitude, {number(json_field("'elevation'"))} AS elevation
    FROM {json_records("raw_messages", "rows")}),
band_texts AS (
    SELECT batch_id, line_no, band_pos, band, {json_field("band")} AS text
    FROM (SELECT *, generate_subscripts(json_keys(record), 1) AS band_pos, unnest(json_keys(record)) AS band FROM lines)
    WHERE regexp_full_match(band, 'aod_[0-9]+nm')),
cells AS (
    SELECT batch_id, line_no, band_pos, band[5:-3]::DOUBLE AS wavelength_nm, greatest({number("text")}, 0) AS aod_value
    FROM band_texts WHERE {number("text")} IS NOT NULL)"""

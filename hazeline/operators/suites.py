"""Data quality rule suites for each table, with their valid ranges and pass thresholds."""

from hazeline.operators.rules import (
    between,
    in_set,
    matches,
    not_blank,
    not_null,
    unique,
)
from hazeline.schemas import (
    DIM_DATE,
    DIM_SITE,
    DIM_WAVELENGTH,
    DIM_WEATHER,
    WEATHER_MEASURES,
)

CALENDAR_RANGES = (
    between("obs_year", 1993, 2025),
    between("obs_month", 1, 12),
    between("obs_day", 1, 31),
    between("day_of_year", 1, 366),
)

DATE_RULES = (
    *map(not_null, DIM_DATE.columns),
    unique("id_date"),
    *CALENDAR_RANGES,
    matches("obs_date", r"\d{4}-\d{2}-\d{2}"),
)

# Offshore sites have no country, so the country and continent rules tolerate 15% invalid rows.
SITE_RULES = (
    *map(not_null, ("id_site", "site_name", "latitude", "longitude", "elevation")),
    not_null("country", required_percent=85),
    not_null("continent", required_percent=85),
    unique("id_site"),
    between("latitude", -90, 90),
    between("longitude", -180, 180),
    between("elevation", -400, 9000),
    not_blank("site_name"),
    not_blank("country", required_percent=85),
    not_blank("continent", required_percent=85),
)

WAVELENGTH_RULES = (
    *map(not_null, DIM_WAVELENGTH.columns),
    unique("id_wavelength"),
    between("wavelength_nm", 300, 2000),
    in_set("spectral_band", ("UV", "VIS", "NIR")),
    in_set("sensitive_aerosol", ("fine-sensitive", "balanced", "coarse-sensitive")),
)

WEATHER_RULES = (
    *map(not_null, DIM_WEATHER.columns),
    *(between(measure, -500, 200_000) for measure in WEATHER_MEASURES),
)

# The 'mixed' particle type is not in the allowed set. It fails one rule, which alone never rejects a batch.
FACT_RULES = (
    *map(not_null, ("fact_id", "id_date", "id_wavelength", "id_site", "id_weather")),
    not_null("precipitable_water", required_percent=99),
    unique("fact_id"),
    between("aod_value", 0),
    between("precipitable_water", 0, required_percent=99),
    between("angstrom_exponent", 0),
    in_set("particle_type", ("fine", "coarse")),
    in_set("is_enriched", (0, 1)),
)

BATCH_SUITES = {
    DIM_DATE.name: DATE_RULES,
    DIM_SITE.name: SITE_RULES,
    DIM_WAVELENGTH.name: WAVELENGTH_RULES,
    DIM_WEATHER.name: WEATHER_RULES,
    "fact": FACT_RULES,
}

# Applied to the fine-particle extract after weather data has been merged into it.
EXTRACT_RULES = (
    *map(not_null, ("fact_id", "id_date", "id_wavelength", "id_site", "obs_date")),
    *map(
        not_null,
        ("particle_type", "aod_value", "precipitable_water", "angstrom_exponent"),
    ),
    *map(
        not_null, (*DIM_SITE.attributes, *DIM_WAVELENGTH.attributes, *WEATHER_MEASURES)
    ),
    unique("fact_id"),
    *CALENDAR_RANGES,
)

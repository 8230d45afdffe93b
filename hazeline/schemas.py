"""Schema definitions for the star schema and its supporting tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate schemas and named columns. A duplicate column keeps its first position and its last type."""
    types = {field.name: field.dataType for part in parts for field in part} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Daily weather measures, named as in the weather API.
WEATHER_MEASURES = (
    "temperature_2m_mean",
    "shortwave_radiation_sum",
    "relative_humidity_2m_mean",
    "wind_speed_10m_max",
    "wind_direction_10m_dominant",
    "et0_fao_evapotranspiration",
    "sunshine_duration",
)
# Wind direction has no meaningful arithmetic mean, so climate analyses exclude it.
CLIMATE_MEASURES = tuple(
    name for name in WEATHER_MEASURES if name != "wind_direction_10m_dominant"
)

WEATHER_KEY = build_schema(obs_date=DATE, latitude=DOUBLE, longitude=DOUBLE)
WEATHER = build_schema(WEATHER_KEY, **dict.fromkeys(WEATHER_MEASURES, DOUBLE))
WEATHER_REPLY = build_schema(WEATHER, found=BOOLEAN)

FACT_TABLE = "fact_aod"
FACT = build_schema(
    fact_id=LONG,
    id_date=LONG,
    id_wavelength=LONG,
    id_site=LONG,
    obs_time=TEXT,
    particle_type=TEXT,
    aod_value=DOUBLE,
    precipitable_water=DOUBLE,
    angstrom_exponent=DOUBLE,
)
ENRICHED_FACT = build_schema(FACT, id_weather=LONG, is_enriched=INT)
STORED_FACT = build_schema(ENRICHED_FACT, id_estatic=LONG)


@dataclass(frozen=True)
class Dimension:
    """A dimension table. Its first column is the surrogate key referenced by the fact table."""

    name: str
    schema: StructType

    @property
    def id(self) -> str:
        return self.schema.names[0]

    @property
    def attributes(self) -> list[str]:
        return self.schema.names[1:]

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)


DIM_DATE = Dimension(
    "dim_date",
    build_schema(
        id_date=LONG,
        obs_date=DATE,
        obs_year=INT,
        obs_month=INT,
        obs_day=INT,
        day_of_year=INT,
    ),
)
DIM_SITE = Dimension(
    "dim_site",
    build_schema(
        id_site=LONG,
        site_name=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        elevation=DOUBLE,
        country=TEXT,
        continent=TEXT,
    ),
)
DIM_WAVELENGTH = Dimension(
    "dim_wavelength",
    build_schema(
        id_wavelength=LONG,
        wavelength_nm=DOUBLE,
        spectral_band=TEXT,
        sensitive_aerosol=TEXT,
    ),
)
DIM_WEATHER = Dimension(
    "dim_weather", build_schema(build_schema(id_weather=LONG), WEATHER)
)
DIM_STATIC_WEATHER = Dimension(
    "dim_estatic", build_schema(build_schema(id_estatic=LONG), WEATHER)
)

# Dimensions derived directly from the readings; weather is added later, during enrichment.
READING_DIMENSIONS = (DIM_DATE, DIM_SITE, DIM_WAVELENGTH)
DIMENSIONS = (*READING_DIMENSIONS, DIM_WEATHER)
STAR_TABLES = {FACT_TABLE: STORED_FACT} | {
    dimension.name: dimension.schema for dimension in DIMENSIONS
}

FINE_EXTRACT = build_schema(
    FACT, *(dimension.schema for dimension in READING_DIMENSIONS)
)
# A flattened row of the fine-particle topic: dates are still strings, and `batch_id` identifies the source message.
FINE_ROW = build_schema(FINE_EXTRACT, obs_date=TEXT, batch_id=LONG)

MESSAGE = build_schema(message_no=LONG, payload=TEXT)
COUNTRY_SHAPE = build_schema(shape_id=LONG, country=TEXT, continent=TEXT, geojson=TEXT)

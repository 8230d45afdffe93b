"""Parse raw lines into typed readings.

A *reading* is one station's measurement for one day. Readings from files and from messages have the same
columns, with the optical depths collected in a `bands` array that has one entry per measured wavelength.
This gives downstream steps a fixed schema, regardless of which bands an instrument has.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_contains_key,
    map_values,
    sequence,
    struct,
    when,
    zip_with,
)

from hazeline.functions.coordinates import is_swapped, repair_position
from hazeline.functions.labels import (
    clip_aod,
    particle_type,
    sensitive_aerosol,
    spectral_band,
)
from hazeline.functions.parsing import (
    MISSING_SENTINEL,
    day_month_year,
    parse_decimal,
    is_valid_measurement,
    iso_day,
    number,
    text_or_null,
)
from hazeline.operators.numbering import number_file_rows, number_rows
from hazeline.runtime.sizing import underutilizes_cores

BATCH_SIZE = 100
BAND_NAME_PATTERN = r"aod_([0-9]+)nm"
NUMERIC_FIELDS = (
    "precipitable_water",
    "angstrom_exponent",
    "latitude",
    "longitude",
    "elevation",
)


def find_band_columns(lines: DataFrame) -> dict[str, float]:
    """Map each optical depth column to its wavelength in nanometres, in header order."""
    matches = (re.fullmatch(BAND_NAME_PATTERN, name) for name in lines.columns)
    return {match[0]: float(match[1]) for match in matches if match}


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse every line into typed columns and drop the unused ones, keeping one column per band."""
    fields = _parse_line_fields(lines)
    leading_columns = {
        name: fields.pop(name) for name in ("site_name", "obs_date", "obs_time")
    }
    bands = {name: number(col(name)) for name in find_band_columns(lines)}
    typed_columns = leading_columns | bands | fields
    return lines.withColumns(typed_columns).select("line_no", *typed_columns)


def line_readings(lines: DataFrame) -> DataFrame:
    """Parse each line of a wide-format file into a reading, keeping its `line_no`."""
    bands = find_band_columns(lines)
    wavelengths = expr(
        f"CAST(array({', '.join(map(str, bands.values()))}) AS array<double>)"
    )
    raw_values = expr(
        f"CAST(array({', '.join(f'string({name})' for name in bands)}) AS array<string>)"
    )
    typed_columns = _parse_line_fields(lines) | {
        "bands": _parse_valid_bands(wavelengths, raw_values)
    }
    return lines.withColumns(typed_columns).select("line_no", *typed_columns)


def build_batched_readings(lines: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Parse a file into readings and split them into consecutive batches in `line_no` order."""
    return assign_batch_ids(lines, batch_size, line_readings)[0]


def assign_batch_ids(
    lines: DataFrame,
    batch_size: int,
    parse: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> tuple[DataFrame, int]:
    """Assign a zero-based `batch_id` to every `batch_size` consecutive lines. Return the rows and the batch count.

    The result is materialized. `parse` is a projection applied before materialization.
    """
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one row, not {batch_size}")
    if underutilizes_cores(lines):
        # Sorting a small file is cheap, and spreads the parsing over more tasks than the file has splits.
        rows, n_rows = number_rows(parse(lines.orderBy("line_no")), "batch_id")
    else:
        rows, n_rows = number_file_rows(parse(lines), "line_no", "batch_id")
    return rows.withColumn("batch_id", expr(f"(batch_id - 1) DIV {batch_size}")), -(
        -n_rows // batch_size
    )


def parse_message_readings(batches: DataFrame) -> DataFrame:
    """Parse each record of decoded raw messages into a reading. `line_no` is its zero-based index in the message.

    Bands can vary by record; `n_bands` counts a record's band fields, including those without a valid measurement.
    """
    record = col("record")
    obs_date = when(
        map_contains_key(record, "date_dmy"), day_month_year(record["date_dmy"])
    ).otherwise(iso_day(record["obs_date"]))
    wavelength_if_band = (
        rf"double(get(regexp_extract_all(name, r'^{BAND_NAME_PATTERN}\z'), 0))"
    )
    typed_columns = _parse_typed_fields(record.getItem, obs_date) | {
        "bands": _parse_valid_bands(col("wavelengths"), map_values(record)),
        "n_bands": expr("coalesce(array_size(array_compact(wavelengths)), 0)"),
    }
    return (
        batches.selectExpr("batch_id", "posexplode(rows) AS (line_no, record)")
        .selectExpr(
            "*",
            f"transform(map_keys(record), name -> {wavelength_if_band}) AS wavelengths",
        )
        .withColumns(typed_columns)
        .select("batch_id", "line_no", *typed_columns)
    )


def unpivot_bands(readings: DataFrame) -> DataFrame:
    """Explode readings to one row per measured band, with `band_pos`, `wavelength_nm` and a non-negative `aod_value`."""
    # With a non-outer generator, the optimizer would infer a filter that parses the bands two more times.
    exploded = readings.selectExpr("* EXCEPT (bands)", "inline_outer(bands)").where(
        "band_pos IS NOT NULL"
    )
    return exploded.withColumn("aod_value", clip_aod(col("aod_value")))


def label_wavelengths(rows: DataFrame) -> DataFrame:
    """Add the `spectral_band` and `sensitive_aerosol` labels derived from `wavelength_nm`."""
    wavelength = col("wavelength_nm")
    return rows.withColumns(
        {
            "spectral_band": spectral_band(wavelength),
            "sensitive_aerosol": sensitive_aerosol(wavelength),
        }
    )


def with_valid_position(rows: DataFrame) -> DataFrame:
    """Repair swapped latitude and longitude, and drop rows whose coordinates are still invalid."""
    latitude, longitude = repair_position(
        col("given_latitude"), col("given_longitude")
    ).values()
    position = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    # Use a generator: a filter would be pushed down to the scan, duplicating the parsing for each comparison.
    return (
        rows.withColumnsRenamed(
            {"latitude": "given_latitude", "longitude": "given_longitude"}
        )
        .select("*", inline(when(latitude.isNotNull(), array(position))))
        .drop("given_latitude", "given_longitude")
    )


def build_position_report(readings: DataFrame) -> DataFrame:
    """Report each station's distinct positions, with their line counts and outcome (kept, swapped or dropped)."""
    latitude = col("raw_latitude")
    longitude = col("raw_longitude")
    outcome = (
        when(isnull("latitude"), "dropped")
        .when(is_swapped(latitude, longitude), "swapped")
        .otherwise("kept")
    )
    return (
        readings.selectExpr(
            "site_name", "latitude AS raw_latitude", "longitude AS raw_longitude"
        )
        .groupBy("site_name", "raw_latitude", "raw_longitude")
        .agg(expr("count(*) AS n_lines"))
        .withColumns(repair_position(latitude, longitude))
        .select(
            "site_name",
            latitude,
            longitude,
            outcome.alias("outcome"),
            "latitude",
            "longitude",
            "n_lines",
        )
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile each numeric column of a raw file: counts by parse outcome, and summary statistics of valid values."""
    columns = [
        *find_band_columns(lines),
        *(name for name in NUMERIC_FIELDS if name in lines.columns),
    ]
    parsed_value = col("literal")
    profile = (
        lines.unpivot([], columns, "column_name", "text")
        .withColumn("literal", parse_decimal(col("text")))
        .withColumn("value", when(is_valid_measurement(parsed_value), parsed_value))
        .groupBy("column_name")
        .agg(
            expr(
                f"count_if(value IS NULL AND NOT literal <=> {MISSING_SENTINEL}) AS n_unreadable"
            ),
            expr(f"count_if(literal = {MISSING_SENTINEL}) AS n_coded"),
            expr("count(value) AS n_valid"),
            expr("count_if(value < 0) AS n_negative"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
        )
    )
    # Left join from the column names so that every column gets a row, even if the file is empty.
    column_names_df = lines.sparkSession.range(1).select(
        explode(lit(columns)).alias("column_name")
    )
    count_columns = [name for name in profile.columns if name.startswith("n_")]
    return column_names_df.join(profile, "column_name", "left").fillna(
        0, subset=count_columns
    )


def _parse_line_fields(lines: DataFrame) -> dict[str, Column]:
    header = set(lines.columns)

    def get_raw_field(name: str) -> Column:
        return expr(f"CAST({name if name in header else 'NULL'} AS string)")

    obs_date = (
        day_month_year(get_raw_field("date_dmy"))
        if "date_dmy" in header
        else iso_day(get_raw_field("obs_date"))
    )
    return _parse_typed_fields(get_raw_field, obs_date)


def _parse_typed_fields(
    get_raw_field: Callable[[str], Column], obs_date: Column
) -> dict[str, Column]:
    numeric_columns = {name: number(get_raw_field(name)) for name in NUMERIC_FIELDS}
    return {
        "site_name": text_or_null(get_raw_field("site_name")),
        "obs_date": obs_date,
        "obs_time": text_or_null(get_raw_field("obs_time")),
        **numeric_columns,
        "particle_type": particle_type(numeric_columns["angstrom_exponent"]),
    }


def _parse_valid_bands(wavelengths: Column, raw_values: Column) -> Column:
    """Zip two parallel arrays into band structs, keeping the fields with a wavelength and a valid measurement."""
    values = zip_with(
        wavelengths,
        raw_values,
        lambda nm, text: when(nm.isNotNull(), parse_decimal(text)),
    )
    fields = arrays_zip(
        sequence(lit(1), array_size(wavelengths)).alias("band_pos"),
        wavelengths.alias("wavelength_nm"),
        values.alias("aod_value"),
    )
    return F.filter(fields, lambda field: is_valid_measurement(field["aod_value"]))

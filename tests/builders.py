"""Builders for small test inputs. All stations, countries and readings are synthetic."""

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schemas import (
    COUNTRY_SHAPE,
    FINE_EXTRACT,
    MESSAGE,
    STAR_TABLES,
    WEATHER,
    WEATHER_MEASURES,
)
from hazeline.sources.weather import WeatherArchive

END = {"type": "sentinel"}
JUNE_FIRST = date(2020, 6, 1)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    collected = map(tuple, (rows.selectExpr(*columns) if columns else rows).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def values(rows: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(rows, column)]


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_reading(
    site: str | None = "Alpha", day: str = "01:06:2020", **overrides: str | None
) -> dict[str, str | None]:
    """Build a raw fine-particle reading whose defaults pass every quality rule, then apply `overrides`."""
    return {
        "site_name": site,
        "date_dmy": day,
        "obs_time": "12:00:00",
        "aod_870nm": "0.1",
        "aod_440nm": "0.3",
        "precipitable_water": "1.5",
        "angstrom_exponent": "1.6",
        "latitude": "5",
        "longitude": "5",
        "elevation": "100",
    } | overrides


def make_invalid_readings(
    site: str = "Spoiled", day: str = "01:06:2020"
) -> list[dict[str, str | None]]:
    """Build two readings that together violate enough quality rules for their batch to be rejected."""
    invalid_fields = {
        "precipitable_water": "-1",
        "angstrom_exponent": "-0.5",
        "elevation": "99999",
    }
    return [
        make_reading(site, day, **invalid_fields),
        make_reading(site, "31:02:2020", angstrom_exponent="1.2"),
    ]


def lines(
    spark: SparkSession, readings: Sequence[Mapping[str, str | None]]
) -> DataFrame:
    """Build raw lines with non-consecutive line numbers, reversed so that ordering must rely on `line_no`."""
    schema = ", ".join(["line_no bigint", *(f"{name} string" for name in readings[0])])
    return make_df(
        spark,
        schema,
        [{"line_no": 10 * i, **fields} for i, fields in enumerate(readings)][::-1],
    )


def make_extract_row(fact_id: int = 1, **overrides: object) -> dict:
    """Build a complete fine-particle extract row, also usable as a fact row or any of its three dimension rows."""
    fact = (fact_id, 1, 1, 1, "12:00:00", "fine", 0.3, 1.5, 1.6)
    dimensions = (
        JUNE_FIRST,
        2020,
        6,
        1,
        153,
        "Alpha",
        5.0,
        5.0,
        100.0,
        "Aland",
        "Terra",
        440.0,
        "VIS",
        "fine-sensitive",
    )
    return dict(zip(FINE_EXTRACT.names, fact + dimensions, strict=True)) | overrides


def make_square(west: float, south: float, side: float) -> list[list[float]]:
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def shapes(spark: SparkSession, **countries: list) -> DataFrame:
    """Build one polygon per country. Defaults to a single country, Aland, which contains the default reading."""
    polygons = countries or {"Aland": [make_square(0, 0, 10)]}
    return make_df(
        spark,
        COUNTRY_SHAPE,
        [
            (
                shape_id,
                country,
                "Terra",
                json.dumps({"type": "Polygon", "coordinates": rings}),
            )
            for shape_id, (country, rings) in enumerate(polygons.items())
        ],
    )


def make_weather_row(day: date, latitude: float = 5.0, longitude: float = 5.0) -> dict:
    """Build a weather row with every measure set to the day of the month."""
    key = {"obs_date": day, "latitude": latitude, "longitude": longitude}
    return key | dict.fromkeys(WEATHER_MEASURES, float(day.day))


def make_june_archive(
    spark: SparkSession, days: Iterable[int] = range(1, 10)
) -> WeatherArchive:
    """Build a weather archive for the given days of June 2020 at the default reading's coordinates."""
    return WeatherArchive(
        make_df(spark, WEATHER, [make_weather_row(date(2020, 6, day)) for day in days])
    )


def make_star_tables(
    spark: SparkSession, **rows: Sequence[Sequence | Mapping]
) -> dict[str, DataFrame]:
    """Build the five star schema tables. Tables that are not specified are empty."""
    return {
        name: make_df(spark, schema, rows.get(name, []))
        for name, schema in STAR_TABLES.items()
    }


def data(*readings: Mapping) -> dict:
    return {"type": "data", "rows": list(readings)}


def make_message_rows(
    payloads: Iterable[Mapping | str | None], first_message_no: int = 1
) -> list[dict]:
    return [
        {
            "message_no": message_no,
            "payload": json.dumps(payload) if isinstance(payload, Mapping) else payload,
        }
        for message_no, payload in enumerate(payloads, first_message_no)
    ]


def messages(spark: SparkSession, *payloads: Mapping | str | None) -> DataFrame:
    return make_df(spark, MESSAGE, make_message_rows(payloads))


def publish_messages(
    topic_dir: Path, first_message_no: int, *payloads: Mapping | str | None
) -> None:
    """Append one file of messages, numbered from `first_message_no`, to a file-based topic."""
    add_parquet_file(
        topic_dir,
        pa.Table.from_pylist(
            make_message_rows(payloads, first_message_no), to_arrow_schema(MESSAGE)
        ),
    )


def add_parquet_file(folder: Path, rows: pa.Table) -> None:
    """Add a Parquet file with a later mtime than the folder's other files, even with coarse timestamp resolution."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (path.stat().st_mtime + file_index,) * 2)


def add_parquet_slices(folder: Path, rows: pa.Table, n_files: int) -> None:
    """Write consecutive slices of a table as separate Parquet files, in order."""
    rows_per_file = -(-rows.num_rows // n_files)
    for start in range(0, rows.num_rows, rows_per_file):
        add_parquet_file(folder, rows.slice(start, rows_per_file))

"""Calendar attributes, time buckets and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    dayofmonth,
    dayofyear,
    lit,
    month,
    when,
    year,
)

GRAIN_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
TIME_OF_DAY_PATTERN = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attributes, keyed by column name."""
    return {
        "obs_year": year(date_col),
        "obs_month": month(date_col),
        "obs_day": dayofmonth(date_col),
        "day_of_year": dayofyear(date_col),
    }


def time_key(date_col: Column, grain: str) -> Column:
    """Format a date at 'day', 'month' or 'year' grain, as a string that sorts chronologically."""
    return date_format(date_col, GRAIN_FORMATS[grain])


def measured_at(date_col: Column, time_col: Column) -> Column:
    """Combine a date and an hh:mm:ss time into a `timestamp_ntz`; null if either is missing or invalid."""
    return when(
        time_col.rlike(TIME_OF_DAY_PATTERN),
        concat(date_col.cast("string"), lit(" "), time_col).try_cast("timestamp_ntz"),
    )

"""Parse the strings of a raw reading into typed values. Unparseable values become null, never NaN."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import try_to_date, when

# The sentinel that instruments write for a missing value, and its forms in string columns.
MISSING_SENTINEL = -999.0
MISSING_SENTINEL_STRINGS = ("-999", "-999.0")

# Possessive quantifiers prevent backtracking, so a long run of digits in an invalid number fails in linear time.
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}:(?!0000)[0-9]{4}\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal literal, allowing scientific notation and surrounding spaces; null for any other string."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_measurement(value: Column) -> Column:
    """Check that a parsed value is neither the missing-value sentinel nor an overflow to infinity."""
    return ~value.isin(MISSING_SENTINEL, math.inf, -math.inf)


def number(text: Column) -> Column:
    """Parse a measurement as a double; null if it is malformed, infinite or the missing-value sentinel."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & is_valid_measurement(value), value)


def text_or_null(text: Column) -> Column:
    """Replace the missing-value sentinel with null, leaving other strings unchanged."""
    return when(~text.isin(*MISSING_SENTINEL_STRINGS), text)


def day_month_year(text: Column) -> Column:
    """Parse a day:month:year date, with or without zero padding; null if invalid."""
    return when(text.rlike(DAY_MONTH_YEAR_PATTERN), try_to_date(text, "d:M:yyyy"))


def iso_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))

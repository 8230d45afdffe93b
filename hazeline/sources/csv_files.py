"""Read and write UTF-8 CSV with a header. Whitespace, quotes, empty strings and nulls round-trip unchanged."""

import re
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegralType, StructField, StructType

from hazeline.operators.numbering import number_file_rows
from hazeline.runtime.folders import exists
from hazeline.schemas import DOUBLE

# Multiline CSV files are not splittable, so each output file must be small enough for a single task.
ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
# Spark reads a quoted empty string as null unless `nullValue` is overridden, so use a Unicode noncharacter.
_READ_OPTIONS = _DIALECT | {"nullValue": "\uffff", "enforceSchema": False}

# Maps header patterns in the station network's daily download to internal column names.
DOWNLOAD_HEADER_MAPPING = {
    r"[A-Z]+_Site": "site_name",
    r"Date\(dd:mm:yyyy\)": "date_dmy",
    r"Date": "obs_date",
    r"Time\(hh:mm:ss\)": "obs_time",
    r"Day_of_Year": "day_of_year",
    r"AOD_([0-9]+)nm": r"aod_\1nm",
    r"Precipitable_Water\(cm\)": "precipitable_water",
    r"440-870_Angstrom_Exponent": "angstrom_exponent",
    r"Site_Latitude\(Degrees\)": "latitude",
    r"Site_Longitude\(Degrees\)": "longitude",
    r"Site_Elevation\(m\)": "elevation",
}


class InvalidCsvError(ValueError):
    """Raised when a CSV file is missing, is unreadable, or lacks a required column."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header row."""
    df.write.options(
        **_DIALECT,
        dateFormat="yyyy-MM-dd",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_csv`, failing on any header or value that does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )


def read_observations(
    spark: SparkSession, *paths: str, multiline: bool = False
) -> DataFrame:
    """Read wide-format observation files as string columns plus a numeric `line_no`.

    If `line_no` is missing, rows are numbered in file order. Set `multiline` if values may contain line breaks;
    this prevents Spark from splitting a file across tasks.
    """
    raw_df = _read_as_strings(spark, list(paths), multiLine=multiline)
    if "line_no" in raw_df.columns:
        numbered_df = raw_df.withColumn("line_no", raw_df["line_no"].cast("bigint"))
    else:
        position_expr = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS _place"
        numbered_df = number_file_rows(
            raw_df.selectExpr("*", position_expr), "_place", "line_no"
        ).rows.drop("_place")
    return numbered_df.toDF(*map(_normalize_column_name, numbered_df.columns))


def stream_observations(
    spark: SparkSession, directory: str, *, multiline: bool = False
) -> DataFrame:
    """Stream rows from existing and new observation files in a directory. Row order is not guaranteed."""
    schema = _read_as_strings(spark, [directory], multiLine=multiline).schema
    options = _READ_OPTIONS | {
        "multiLine": multiline,
        "enforceSchema": not _has_unique_headers(schema),
    }
    raw_df = spark.readStream.schema(schema).options(**options).csv(directory)
    return raw_df.toDF(*map(_normalize_column_name, raw_df.columns)).withColumn(
        "line_no", lit(None).cast("bigint")
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV from any producer and cast it to `schema` by column name. Missing optional columns are null.

    Line breaks in values are an error unless `multiline` is set, which prevents splitting a file across tasks.
    """
    # Disable column pruning: Spark only detects a row with too few values when it parses every column.
    raw_df = _read_as_strings(
        spark, [path], multiLine=multiline, mode="FAILFAST", columnPruning=False
    )
    columns = set(raw_df.columns)
    if missing := [name for name in required if name not in columns]:
        raise InvalidCsvError(f"{path} lacks the columns {', '.join(missing)}")
    return raw_df.selectExpr(
        *(
            _build_cast_expression(
                field.name if field.name in columns else "NULL", field
            )
            for field in schema
        )
    )


def _read_as_strings(
    spark: SparkSession, paths: list[str], **options: str | bool
) -> DataFrame:
    for path in paths:
        if not exists(spark, path):
            raise InvalidCsvError(f"{path} does not exist")
    try:
        raw_df = spark.read.options(**_READ_OPTIONS, **options).csv(paths)
    except PySparkException as error:
        raise InvalidCsvError(f"{', '.join(paths)} cannot be read as CSV") from error
    if _has_unique_headers(raw_df.schema):
        return raw_df
    return (
        spark.read.schema(raw_df.schema)
        .options(**_READ_OPTIONS, **options)
        .option("enforceSchema", True)
        .csv(paths)
    )


def _has_unique_headers(schema: StructType) -> bool:
    """Return whether all column names in the CSV header are unique and non-empty.

    Spark appends the column index to duplicate or empty names, which breaks per-file header validation.
    """
    base_names = [
        name.removesuffix(str(index)) for index, name in enumerate(schema.names)
    ]
    return len(set(base_names)) == len(base_names) and "_c" not in base_names


def _normalize_column_name(heading: str) -> str:
    for pattern, replacement in DOWNLOAD_HEADER_MAPPING.items():
        if match := re.fullmatch(pattern, heading):
            return match.expand(replacement)
    return heading


def _build_cast_expression(expr: str, field: StructField) -> str:
    """Build a SQL expression that casts `expr` to the field's type.

    Handles producers that store numbers as floats, writing 3.0 for an integer and NaN for a missing value.
    """
    if isinstance(field.dataType, IntegralType):
        expr = f"try_cast({expr} AS decimal(20, 0))"
    elif field.dataType == DOUBLE:
        expr = f"nanvl(try_cast({expr} AS double), NULL)"
    return f"try_cast({expr} AS {field.dataType.simpleString()}) AS {field.name}"

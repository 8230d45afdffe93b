"""Readers for Parquet tables stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.schemas import COUNTRY_SHAPE, FINE_ROW, MESSAGE, STAR_TABLES, WEATHER

# Observations have no fixed schema because their band columns depend on the input files.
TABLE_SCHEMAS = STAR_TABLES | {
    "country_shapes": COUNTRY_SHAPE,
    "weather_archive": WEATHER,
    "raw_messages": MESSAGE,
    "clean_messages": MESSAGE,
    "enriched_messages": MESSAGE,
    "fine_rows": FINE_ROW,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and newly added files."""
    return stream_files(
        spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")

"""Helpers for passing input rows through an operator, supporting arbitrary column names and duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from hazeline.operators.joins import lookup_join
from hazeline.operators.numbering import number_rows
from hazeline.runtime.scratch import materialize, materialize_with_metrics


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return coalesce(column(name).cast("string"), lit(""))


def content_hash(df: DataFrame) -> Column:
    """Hash all values in a row, for use as a deterministic tie-breaker between rows with the same ID."""
    values = [column(name) for name in df.columns]
    return xxhash64(
        *(value.cast("string") for value in values),
        *(value.isNull() for value in values),
    )


def pack_rows(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct alongside the operator's `working_cols`, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `added_cols`, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def salt_skewed_keys(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt the hash `key` of each row whose key is in `skewed_keys`, which must not contain duplicates.

    The rows of a skewed key are numbered across partitions in `content` hash order, and that number is hashed into the
    key as the salt. Only identical rows can swap numbers, so the result is deterministic.
    """
    skewed_keys, metrics = materialize_with_metrics(
        skewed_keys.select("key", lit(True).alias("heavy")), keys="count(*)"
    )
    if not metrics["keys"]:
        return df
    flagged = lookup_join(
        df.withColumn("origin", spark_partition_id()), skewed_keys, ["key"]
    )
    numbered = number_rows(
        flagged.where("heavy").orderBy("key", "content", "origin"), "place"
    ).rows
    key_offsets = materialize(
        numbered.groupBy("key").agg(F.min("place").alias("first_place"))
    )
    salted = lookup_join(numbered, key_offsets, ["key"]).withColumn(
        "key", expr("xxhash64(key, place - first_place)")
    )
    return (
        flagged.where("heavy IS NULL")
        .select(df.columns)
        .union(salted.select(df.columns))
    )

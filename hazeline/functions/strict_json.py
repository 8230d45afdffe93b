"""Strict JSON parsing that accepts only a single, complete JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, flatten, from_json, get, lit, xxhash64
from pyspark.sql.types import ArrayType, StructType

from hazeline.schemas import LONG, build_schema

_SENTINEL_FIELD = "_guard"


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct with the fields of `schema`; null for single quotes, trailing text or a non-object.

    Spark's parser stops after the first value, so the input is wrapped in an array with a sentinel object that must
    parse as the second element. The sentinel holds a hash of the input, so that the input cannot spoof it.
    """
    text_hash = xxhash64(text)
    wrapped_json = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        text_hash.cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        wrapped_json,
        ArrayType(build_schema(schema, **{_SENTINEL_FIELD: LONG})),
        {"allowSingleQuotes": "false"},
    )
    return get(
        flatten(
            F.filter(
                array(parsed), lambda arr: get(arr, 1)[_SENTINEL_FIELD] == text_hash
            )
        ),
        0,
    )

"""Route, decode and encode the JSON messages exchanged between the streaming jobs.

Each message contains a whole batch: a `type` and one list of records per table. It decodes to a single row with
a `batch_id` and one array column per table, so processing within a batch needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructType,
)

from hazeline.functions.strict_json import parse_json_object
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import (
    DATE,
    DIMENSIONS,
    ENRICHED_FACT,
    FACT,
    FINE_EXTRACT,
    READING_DIMENSIONS,
    TEXT,
    build_schema,
)

END_MARKER = "sentinel"

# Matches an unquoted NaN field value, which producers write for a missing value of any type. It cannot match inside
# a string literal, since a quote directly after a letter or digit is always a closing quote.
_BARE_NAN = r'("(?<=\w")\s*+:\s*+)NaN'
# Prefixes of the JSON Unicode escapes for lowercase letters and the underscore.
_LETTER_ESCAPE_PREFIXES = (r"\u005", r"\u006", r"\u007")


@dataclass(frozen=True, eq=False)
class Envelope:
    """A message format: its `type`, the record schema of each table, and the message types that end its topic.

    The first table is the main table. Messages with no records in it are skipped unless `may_be_empty` is set.
    """

    type: str
    tables: Mapping[str, DataType]
    end_markers: Sequence[str] = (END_MARKER,)
    may_be_empty: bool = False

    @property
    def main_table(self) -> str:
        return next(iter(self.tables))


def _to_wire_schema(schema: StructType) -> StructType:
    """Change date fields to strings so that the quality rules can detect malformed dates."""
    return build_schema(
        schema, **{field.name: TEXT for field in schema if field.dataType == DATE}
    )


RAW_BATCH = Envelope("data", {"rows": MapType(TEXT, TEXT)})
CLEAN_BATCH = Envelope(
    "clean_batch",
    {"fact": FACT}
    | {
        dimension.name: _to_wire_schema(dimension.schema)
        for dimension in READING_DIMENSIONS
    },
)
FINE_BATCH = Envelope("fine_batch", {"rows": _to_wire_schema(FINE_EXTRACT)})
ENRICHED_BATCH = Envelope(
    "enriched_batch",
    {"fact": ENRICHED_FACT}
    | {dimension.name: _to_wire_schema(dimension.schema) for dimension in DIMENSIONS},
    end_markers=(END_MARKER, "end", "end_of_stream"),
    may_be_empty=True,
)


def first_end_marker(envelope: Envelope) -> Column:
    """Return an aggregate expression for the lowest `message_no` of an end marker, or null if there is none.

    Only payloads that contain a marker literally, or might contain one in escaped form, are parsed.
    """
    search_terms = (
        *(f'"{marker}"' for marker in envelope.end_markers),
        *_LETTER_ESCAPE_PREFIXES,
    )
    is_candidate = reduce(or_, map(col("payload").contains, search_terms))
    is_marker = parse_json_object(col("payload"), build_schema(type=TEXT))["type"].isin(
        *envelope.end_markers
    )
    return F.min(when(is_candidate, when(is_marker, col("message_no"))))


def filter_before_end_marker(messages: DataFrame, envelope: Envelope) -> DataFrame:
    """Return the messages that precede a topic's first end marker."""
    (end,) = messages.agg(first_end_marker(envelope)).first()
    return messages if end is None else messages.where(col("message_no") < end)


def route_messages(
    messages: DataFrame, envelope: Envelope, end: int | None
) -> DataFrame:
    """Classify each message by `outcome`. `end` is the `message_no` of the topic's first end marker, if any."""
    header = parse_json_object(
        col("payload"),
        build_schema(type=TEXT, **{envelope.main_table: ArrayType(StructType())}),
    )
    end_literal = "NULL" if end is None else end
    outcome_expr = f"""
        CASE WHEN message_no > {end_literal} THEN 'after_end'
             WHEN message_no = {end_literal} THEN 'end'
             WHEN header IS NULL THEN 'unreadable'
             WHEN NOT header.type <=> '{envelope.type}' THEN 'ignored'
             WHEN n_records = 0 AND NOT {envelope.may_be_empty} THEN 'empty'
             ELSE 'processed' END"""
    return (
        repartition_if_small(messages)
        .withColumn("header", header)
        .withColumn(
            "n_records", expr(f"coalesce(array_size(header.{envelope.main_table}), 0)")
        )
        .selectExpr(
            "message_no",
            "header.type AS message_type",
            f"{outcome_expr} AS outcome",
            "n_records",
        )
        .withColumn(
            "n_records",
            expr("IF(outcome = 'processed', CAST(n_records AS bigint), NULL)"),
        )
    )


def decode(
    messages: DataFrame, envelope: Envelope, tables: Sequence[str] | None = None
) -> DataFrame:
    """Decode messages into batches, each with a `batch_id` (its `message_no`) and one array column per table.

    Malformed messages and those of another type are skipped. A missing table decodes to an empty array. Pass
    only the required `tables` to avoid parsing the others.
    """
    array_types = {
        name: ArrayType(envelope.tables[name]) for name in tables or envelope.tables
    }
    lenient_schema = build_schema(
        **{
            name: ArrayType(_to_lenient_type(array_type.elementType))
            for name, array_type in array_types.items()
        }
    )
    payload_col = col("payload")
    nan_as_null = when(
        payload_col.contains("NaN"), regexp_replace(payload_col, _BARE_NAN, "$1null")
    ).otherwise(payload_col)
    body = parse_json_object(payload_col, build_schema(lenient_schema, type=TEXT))
    return (
        repartition_if_small(messages)
        .withColumn("payload", nan_as_null)
        # Parse inside a generator so it runs once per message, however the optimizer rewrites later filters and projections.
        .select(
            "message_no",
            inline(
                F.filter(array(body), lambda parsed: parsed["type"] == envelope.type)
            ),
        )
        .where(
            "true"
            if envelope.may_be_empty
            else f"array_size({envelope.main_table}) > 0"
        )
        .selectExpr(
            "message_no AS batch_id",
            *(
                f"coalesce(try_cast({name} AS {array_type.simpleString()}), array()) AS {name}"
                for name, array_type in array_types.items()
            ),
        )
    )


def read_batches(
    messages: DataFrame, envelope: Envelope, tables: Sequence[str] | None = None
) -> DataFrame:
    """Decode a whole topic up to its first end marker."""
    return decode(filter_before_end_marker(messages, envelope), envelope, tables)


def payload(envelope: Envelope) -> Column:
    """Return a column that serializes a batch to JSON, including null fields."""
    body = struct(lit(envelope.type).alias("type"), *envelope.tables)
    return to_json(body, {"ignoreNullFields": "false"}).alias("payload")


def encode(batches: DataFrame, envelope: Envelope) -> DataFrame:
    """Encode each batch as one message, using its `batch_id` as the `message_no`."""
    return batches.select(col("batch_id").alias("message_no"), payload(envelope))


def end_message(spark: SparkSession, message_no: int) -> DataFrame:
    """Build the end marker message for a topic."""
    return spark.sql(
        f"SELECT {message_no}L AS message_no, to_json(struct('{END_MARKER}' AS type)) AS payload"
    )


def _to_lenient_type(record_type: DataType) -> DataType:
    """Widen integer fields to decimals, which accept both 3 and 3.0 and, unlike doubles, lose no precision."""
    if not isinstance(record_type, StructType):
        return record_type
    integer_fields = [
        field.name for field in record_type if isinstance(field.dataType, IntegralType)
    ]
    return build_schema(
        record_type, **dict.fromkeys(integer_fields, DecimalType(20, 0))
    )

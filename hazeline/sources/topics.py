"""Ordered streams of JSON messages, backed by Kafka or by a directory of Parquet files.

In both cases a message is a row with an ordering key, `message_no`, and a `payload`. Each topic has a single producer.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, raise_error, regexp_extract, when

from hazeline.operators.numbering import NumberedRows, number_rows
from hazeline.runtime.folders import make_folder, write_atomically_if_absent
from hazeline.runtime.parquet import write_parquet
from hazeline.runtime.scratch import scratch_scope
from hazeline.schemas import MESSAGE
from hazeline.sources.tables import stream_files

# Message numbers have gaps, so topics that may reorder or duplicate messages add a contiguous 1-based sequence number.
SEQUENCE_COLUMN = "sequence"
_RECORD_KEY_PATTERN = r"^message_no=(-?[0-9]+);sequence=([0-9]+)\z"


class Topic(Protocol):
    # Approximate maximum number of messages a consumer processes per commit. None means no limit.
    max_messages: int | None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far, without duplicates."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the beginning of the topic."""

    def publish(self, messages: DataFrame, segment: str, cursor: int = 0) -> int:
        """Publish messages and return the `cursor` for the next call.

        Idempotent: after a retry with the same `segment` name and `cursor`, consumers see each message only once.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Each segment is published atomically and only once. By default a micro-batch reads all available segments.
    Set `files_per_trigger` only if file modification order matches message order.
    """

    path: str
    files_per_trigger: int | None = None
    max_messages: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self.path)
        return (
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        make_folder(spark, self.path)
        return stream_files(spark, self.path, MESSAGE, self.files_per_trigger)

    def publish(self, messages: DataFrame, segment: str, cursor: int = 0) -> int:
        write = partial(write_parquet, messages.select(*MESSAGE.names))
        write_atomically_if_absent(
            messages.sparkSession, f"{self.path}/{segment}", write
        )
        return cursor


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read across all partitions. Requires Spark's Kafka connector.

    Parallel tasks may write records out of order or more than once, so each record key holds the message number and
    sequence number, which consumers use to reorder and deduplicate. A topic from an external producer without these
    keys is ordered by offset and must therefore have a single partition.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    max_messages: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        records = (
            spark.read.format("kafka").options(**self.source_options(spark)).load()
        )
        return (
            from_kafka_records(records)
            .dropDuplicates(["message_no", SEQUENCE_COLUMN])
            .drop(SEQUENCE_COLUMN)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        limit_options = (
            {"maxOffsetsPerTrigger": str(self.max_messages)}
            if self.max_messages
            else {}
        )
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.source_options(spark) | limit_options)
            .load()
        )

    def publish(self, messages: DataFrame, segment: str, cursor: int = 0) -> int:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        with scratch_scope(messages.sparkSession):
            records, cursor = to_kafka_records(messages, cursor)
            records.write.format("kafka").options(**options).save()
        return cursor

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return options to read the whole topic on all cores, regardless of its Kafka partition count."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The sequence number is null for records from external producers."""
    key = col("key").cast("string")
    message_no, sequence = (
        regexp_extract(key, _RECORD_KEY_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    ordering_error = raise_error(
        "The topic has several partitions, but its record keys do not give their order"
    )
    offset_fallback = when(col("partition") == 0, col("offset")).otherwise(
        ordering_error
    )
    return records.select(
        coalesce(message_no, offset_fallback).alias("message_no"),
        col("value").cast("string").alias("payload"),
        sequence.alias(SEQUENCE_COLUMN),
    )


def to_kafka_records(messages: DataFrame, n_sent: int = 0) -> NumberedRows:
    """Return keyed Kafka records with sequence numbers starting after `n_sent`, and the updated message count."""
    numbered_df, n_sent = number_rows(
        messages.orderBy("message_no"), SEQUENCE_COLUMN, after=n_sent
    )
    key_expr = f"binary(concat('message_no=', message_no, ';sequence=', {SEQUENCE_COLUMN})) AS key"
    return NumberedRows(
        numbered_df.selectExpr(key_expr, "binary(payload) AS value"), n_sent
    )


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port,host:port/name`, or a `FolderTopic` for any other address."""
    url = urlsplit(address)
    return (
        KafkaTopic(url.netloc, url.path.lstrip("/"))
        if url.scheme == "kafka"
        else FolderTopic(address)
    )

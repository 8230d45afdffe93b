"""Tests for Kafka ordering and exactly-once delivery, using DataFrames of Kafka records instead of a broker."""

import random
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from hazeline.jobs.publish import publish_observations
from hazeline.jobs.state import VERDICTS_TABLE
from hazeline.schemas import INT, LONG, STAR_TABLES, build_schema
from hazeline.sources.csv_files import write_csv
from hazeline.sources.tables import stream_files
from hazeline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from hazeline.streaming import ingest
from hazeline.streaming.ordering import release_in_order
from tests.builders import (
    END,
    add_parquet_file,
    data,
    make_df,
    make_june_archive,
    lines,
    messages,
    make_reading,
    publish_messages,
    shapes,
    make_invalid_readings,
    collect_sorted,
    values,
)

KAFKA_RECORD_SCHEMA = build_schema(
    key=BinaryType(), value=BinaryType(), partition=INT, offset=LONG
)


@dataclass
class OutOfOrderDuplicatingTopic:
    """Fake three-partition topic that delivers records out of order and with duplicates.

    Each publish writes two files: the second half of the records, then all records shuffled.
    """

    folder: Path
    files_per_trigger: int | None = None
    max_messages: int | None = None
    crashes: int = 0
    segments: list[str] = field(default_factory=list)

    def stream(self, spark):
        return from_kafka_records(
            stream_files(
                spark, str(self.folder), KAFKA_RECORD_SCHEMA, self.files_per_trigger
            )
        )

    def publish(self, batch, segment, cursor=0):
        records, cursor = to_kafka_records(batch, cursor)
        records = [
            {"key": key, "value": value, "partition": len(value) % 3}
            for key, value in collect_sorted(records)
        ]
        for file_records in (
            records[len(records) // 2 :],
            random.Random(0).sample(records, len(records)),
        ):
            add_parquet_file(
                self.folder,
                pa.Table.from_pylist(
                    file_records, to_arrow_schema(KAFKA_RECORD_SCHEMA)
                ),
            )
        self.segments.append(segment)
        if len(self.segments) <= self.crashes:
            raise OSError("machine lost")
        return cursor


def test_kafka_url_subscribes_to_all_partitions_with_default_parallelism(spark):
    # The bootstrap servers are placeholders and are never contacted.
    topic = open_topic("kafka://a.invalid:9092,b.invalid:9092/raw")
    assert topic == KafkaTopic("a.invalid:9092,b.invalid:9092", "raw")
    options = topic.source_options(spark)
    assert options["subscribe"] == "raw" and "assign" not in options
    assert int(options["minPartitions"]) == spark.sparkContext.defaultParallelism
    assert open_topic("/topics/raw") == FolderTopic("/topics/raw")


def test_sequence_numbers_and_utf8_payloads_round_trip_across_partitions(spark):
    records_df, n_sent = to_kafka_records(
        messages(spark, "Ébrenoth 観測", None, "c"), n_sent=40
    )
    partitioned_records = [
        (key, value, partition, 0)
        for partition, (key, value) in enumerate(collect_sorted(records_df))
    ]
    received_df = from_kafka_records(
        make_df(spark, KAFKA_RECORD_SCHEMA, partitioned_records)
    )
    assert (collect_sorted(received_df), n_sent) == (
        [(1, "Ébrenoth 観測", 41), (2, None, 42), (3, "c", 43)],
        43,
    )


def test_external_producer_records_are_ordered_by_offset_and_require_single_partition(
    spark,
):
    external_records = [(None, b"a", 0, 7), (b"Alpha", b"b", 0, 9)]
    assert collect_sorted(
        from_kafka_records(make_df(spark, KAFKA_RECORD_SCHEMA, external_records))
    ) == [(7, "a", None), (9, "b", None)]
    with pytest.raises(PySparkException, match="several partitions"):
        from_kafka_records(
            make_df(spark, KAFKA_RECORD_SCHEMA, [*external_records, (None, b"c", 1, 0)])
        ).collect()


def test_buffers_out_of_order_messages_and_drops_duplicates(spark, store):
    def deliver(*sequences):
        messages_df = make_df(
            spark,
            "message_no bigint, payload string, sequence bigint",
            [(10 * n, "", n) for n in sequences],
        )
        released_df, state_changes = release_in_order(messages_df, store("state"))
        store("state").commit(state_changes)
        return values(released_df, "message_no")

    assert [
        deliver(3, 5),
        deliver(1, 1, 5),
        deliver(2, 1),
        deliver(),
        deliver(4, 3),
    ] == [[], [10], [20, 30], [], [40, 50]]


def test_out_of_order_and_redelivered_records_produce_same_warehouse_as_folder_topic(
    spark, tmp_path, store
):
    repeated_payload = data(make_reading(), make_reading("Beta", "02:06:2020"))
    payloads = [
        data(*make_invalid_readings()),
        "{",
        repeated_payload,
        repeated_payload,
        data(make_reading("Gamma", "03:06:2020")),
        END,
    ]
    country_shapes = shapes(spark)
    weather_source = make_june_archive(spark)
    publish_messages(tmp_path / "folder", 1, *payloads)
    ingest.warehouse_stream(
        FolderTopic(str(tmp_path / "folder")),
        country_shapes,
        weather_source,
        store("expected"),
    )

    raw = OutOfOrderDuplicatingTopic(tmp_path / "raw", files_per_trigger=1)
    clean, fine, enriched = (
        OutOfOrderDuplicatingTopic(tmp_path / name)
        for name in ("clean", "fine", "enriched")
    )
    clean.crashes = 1
    raw.publish(messages(spark, *payloads), "all")
    with pytest.raises(StreamingQueryException, match="machine lost"):
        ingest.transform_stream(raw, clean, fine, country_shapes, store("transform"))
    segment_counts = []
    for _ in range(2):
        ingest.transform_stream(raw, clean, fine, country_shapes, store("transform"))
        ingest.enrich_stream(clean, enriched, weather_source, store("enrich"))
        segment_counts.append(
            [len(topic.segments) for topic in (clean, fine, enriched)]
        )
    ingest.load_stream(enriched, store("warehouse"))

    assert segment_counts[0] == segment_counts[1]
    assert values(
        store("warehouse").read(VERDICTS_TABLE).where("approved"), "batch_id"
    ) == [3, 4, 5]
    for name in (*STAR_TABLES, VERDICTS_TABLE):
        expected_df = store("expected").read(name)
        assert collect_sorted(
            store("warehouse").read(name), *expected_df.columns
        ) == collect_sorted(expected_df)


def test_publisher_sends_nothing_after_end_of_stream(spark, tmp_path, store):
    topic = OutOfOrderDuplicatingTopic(tmp_path / "raw")
    for name in ("file", "other"):
        write_csv(lines(spark, [make_reading()] * 3), str(tmp_path / name))
    for _ in range(2):
        assert (
            publish_observations(
                spark, str(tmp_path / "file"), topic, 2, state=store("publish")
            )
            == 2
        )
    assert topic.segments == ["batches", "end"]
    with pytest.raises(ValueError, match="already ended"):
        publish_observations(
            spark, str(tmp_path / "other"), topic, state=store("publish")
        )

"""Run a streaming query that commits each trigger (micro-batch) to a `TableStore` exactly once.

Spark replays any trigger that it has not recorded as complete, so the trigger ID is committed along with
its changes and replayed triggers are skipped. Outgoing messages are written to an outbox in the same commit
and published only afterwards, which keeps them consistent with the stored state. Completed deliveries are
also recorded, and interrupted ones are retried in a way that lets the topic's consumers detect duplicates.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazeline.jobs.state import FINISHED_KEY
from hazeline.operators.messages import Envelope, encode, end_message, first_end_marker
from hazeline.operators.numbering import number_rows
from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.folders import exists
from hazeline.runtime.scratch import scratch_scope
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import Topic
from hazeline.streaming.ordering import release_in_order

logger = logging.getLogger(__name__)

# Store metadata keys: the last committed trigger, the last committed message, and the first end marker.
LAST_TRIGGER_KEY = "last_trigger"
LAST_MESSAGE_KEY = "last_message"
END_MESSAGE_KEY = "end_message"
# The last trigger that committed a non-final chunk, and the store version after the latest chunk.
OPEN_TRIGGER_KEY = "open_trigger"
LAST_CHUNK_KEY = "last_portion"
# The table of outgoing batches from the latest chunk, the last delivered chunk, and each output topic's cursor.
OUTBOX_TABLE = "outbox"
DELIVERED_KEY = "delivered"
CURSORS_KEY = "cursors"

_POLL_SECONDS = 1


class OutOfOrderError(RuntimeError):
    """Raised when a trigger contains input that precedes data committed by an earlier trigger."""


def consume(
    stream: DataFrame,
    store: TableStore,
    process: Callable[[DataFrame], Changes],
    *,
    deliver: Callable[[], None] = lambda: None,
    max_messages: int | None = None,
    state_partitions: int | None = None,
    follow: bool = False,
) -> None:
    """Commit `process(df)` for each trigger, then call `deliver`, which must be idempotent.

    Once a trigger sets `FINISHED_KEY`, the stream stops and nothing more is processed. Streaming aggregations
    must set `state_partitions`; `process` then receives the complete result on every trigger. Message streams
    may set `max_messages` to commit larger triggers in chunks of at most that size, in message order.
    """
    delivered = False

    def commit_chunks(df: DataFrame, trigger_id: int) -> None:
        if (
            store.notes.get(OPEN_TRIGGER_KEY) == trigger_id
            and store.notes[LAST_MESSAGE_KEY] is not None
        ):
            df = df.where(col("message_no") > store.notes[LAST_MESSAGE_KEY])
        for chunk, is_last in _portions(df, max_messages):
            if store.notes.get(OPEN_TRIGGER_KEY) == trigger_id:
                deliver()
            progress = {
                LAST_TRIGGER_KEY if is_last else OPEN_TRIGGER_KEY: trigger_id,
                LAST_CHUNK_KEY: store.version + 1,
            }
            with scratch_scope(store.spark):
                store.commit(process(chunk) | Changes(notes=progress))
            if store.notes.get(FINISHED_KEY):
                return

    def on_trigger(df: DataFrame, trigger_id: int) -> None:
        nonlocal delivered
        delivered = False
        store.refresh()
        if trigger_id > store.notes.get(LAST_TRIGGER_KEY, -1) and not store.notes.get(
            FINISHED_KEY
        ):
            with scratch_scope(store.spark):
                commit_chunks(df, trigger_id)
            logger.info(
                "Committed trigger %d to %s: %s", trigger_id, store.folder, store.notes
            )
        elif state_partitions:
            # Spark only advances its aggregation state if the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
        deliver()
        delivered = True

    store.refresh()
    if store.notes.get(FINISHED_KEY):
        deliver()
        return
    checkpoint = f"{store.folder}/_checkpoint"
    if store.notes.keys() & {LAST_TRIGGER_KEY, OPEN_TRIGGER_KEY} and not exists(
        store.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new triggers would be mistaken for repeated ones"
        )
    writer = stream.writeStream.foreachBatch(on_trigger).option(
        "checkpointLocation", checkpoint
    )
    if not follow:
        writer = writer.trigger(availableNow=True)
    query = (
        _start_aggregation(stream.sparkSession, writer, state_partitions)
        if state_partitions
        else writer.start()
    )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if follow and store.notes.get(FINISHED_KEY) and delivered:
                break
    finally:
        query.stop()


def consume_topic(
    topic: Topic,
    envelope: Envelope,
    store: TableStore,
    process: Callable[[DataFrame], Changes],
    *,
    deliver: Callable[[], None] = lambda: None,
    follow: bool = False,
) -> None:
    """Consume a topic's messages up to its first end marker. See `consume`."""

    def process_before_end(messages: DataFrame, end_message_no: int | None) -> Changes:
        if end_message_no is None:
            return process(messages)
        return process(messages.where(col("message_no") < end_message_no)) | Changes(
            notes={FINISHED_KEY: True}
        )

    consume_in_order(
        topic, envelope, store, process_before_end, deliver=deliver, follow=follow
    )


def consume_in_order(
    topic: Topic,
    envelope: Envelope,
    store: TableStore,
    process: Callable[[DataFrame, int | None], Changes],
    *,
    deliver: Callable[[], None] = lambda: None,
    follow: bool = False,
) -> None:
    """Consume each message exactly once, in order. `process` also receives the first end marker's message number."""

    def process_in_order(incoming: DataFrame) -> Changes:
        messages, buffer_changes = release_in_order(incoming, store)
        progress = _compute_topic_progress(messages, envelope, store)
        return (
            process(messages, progress[END_MESSAGE_KEY])
            | buffer_changes
            | Changes(notes=progress)
        )

    stream = topic.stream(store.spark)
    consume(
        stream,
        store,
        process_in_order,
        deliver=deliver,
        max_messages=topic.max_messages,
        follow=follow,
    )


def follow_commits(
    warehouse: TableStore, refresh: Callable[[], object], *, follow: bool = False
) -> None:
    """Call `refresh` now and, with `follow`, whenever the warehouse has new commits, until its stream has finished."""
    last_version = None
    while True:
        warehouse.refresh()
        if warehouse.version != last_version:
            last_version = warehouse.version
            refresh()
        if not follow or warehouse.notes.get(FINISHED_KEY):
            return
        sleep(_POLL_SECONDS)


def publish_outbox(store: TableStore, outputs: Mapping[Envelope, Topic]) -> None:
    """Publish committed, undelivered batches to each topic they have records for, then the end marker if finished."""
    if store.notes.get(DELIVERED_KEY) != store.notes.get(LAST_CHUNK_KEY):
        tasks = {
            envelope.type: partial(_publish_outbox, store, envelope, topic)
            for envelope, topic in outputs.items()
        }
        store.commit(
            Changes(
                notes={
                    CURSORS_KEY: run_concurrently(store.spark, tasks),
                    DELIVERED_KEY: store.notes[LAST_CHUNK_KEY],
                }
            )
        )


def _publish_outbox(store: TableStore, envelope: Envelope, topic: Topic) -> int:
    batches = store.read(OUTBOX_TABLE).where(f"array_size({envelope.main_table}) > 0")
    cursor = store.notes.get(CURSORS_KEY, {}).get(envelope.type, 0)
    cursor = topic.publish(
        encode(batches, envelope), f"{store.notes[LAST_CHUNK_KEY]:010d}", cursor
    )
    if store.notes.get(FINISHED_KEY):
        cursor = topic.publish(
            end_message(store.spark, store.notes[END_MESSAGE_KEY]), "end", cursor
        )
    return cursor


def _portions(
    df: DataFrame, max_messages: int | None
) -> Iterator[tuple[DataFrame, bool]]:
    """Split a trigger's rows into `(chunk, is_last)` pairs, always yielding at least one."""
    if max_messages is None:
        yield df, True
        return
    if max_messages < 1:
        raise ValueError(f"A portion holds at least one message, not {max_messages}")
    numbered, n_messages = number_rows(df.orderBy("message_no"), "place")
    for start in range(0, max(n_messages, 1), max_messages):
        # The materialized messages are sorted, so filtering on `message_no` reads only this chunk's payloads.
        chunk_rows = numbered.where(
            f"place > {start} AND place <= {start + max_messages}"
        )
        first, last = map(
            lit, chunk_rows.agg(F.min("message_no"), F.max("message_no")).first()
        )
        yield numbered.where(col("message_no").between(first, last)).drop(
            "place"
        ), start + max_messages >= n_messages


def _compute_topic_progress(
    messages: DataFrame, envelope: Envelope, store: TableStore
) -> dict[str, int | None]:
    """Return the store metadata for the last consumed message and the first end marker, updated with `messages`."""
    stored_last = store.notes.get(LAST_MESSAGE_KEY)
    stored_end = store.notes.get(END_MESSAGE_KEY)
    first, last, end = messages.agg(
        F.min("message_no"), F.max("message_no"), first_end_marker(envelope)
    ).first()
    if first is not None and stored_last is not None and first <= stored_last:
        raise OutOfOrderError(f"Message {first} arrived after message {stored_last}")
    return {
        LAST_MESSAGE_KEY: stored_last if last is None else last,
        END_MESSAGE_KEY: end if stored_end is None else stored_end,
    }


def _start_aggregation(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int
) -> StreamingQuery:
    """Start a complete-mode query with `state_partitions` shuffle partitions.

    A query keeps one state store per shuffle partition and copies that setting at startup, so the session's
    value can be restored immediately.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, state_partitions)
    try:
        return writer.outputMode("complete").start()
    finally:
        spark.conf.set(conf_key, original_value)

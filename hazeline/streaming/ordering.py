"""Restore message order for topics that may deliver messages out of order or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazeline.runtime.scratch import materialize
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import SEQUENCE_COLUMN

# The table that buffers out-of-order messages, and the metadata key for the last released sequence number.
EARLY_MESSAGES_TABLE = "early_messages"
LAST_SEQUENCE_KEY = "last_sequence"


def release_in_order(
    messages: DataFrame, store: TableStore
) -> tuple[DataFrame, Changes]:
    """Return the messages that continue the sequence without a gap, and the changes that buffer the rest.

    Previously released messages are dropped. Messages without a sequence number are assumed to arrive in order.
    """
    if SEQUENCE_COLUMN not in messages.columns:
        return messages, Changes()
    last_sequence = store.notes.get(LAST_SEQUENCE_KEY, 0)
    new_messages = messages.where(
        f"{SEQUENCE_COLUMN} IS NULL OR {SEQUENCE_COLUMN} > {last_sequence}"
    )
    pending = new_messages.unionByName(
        store.read(EARLY_MESSAGES_TABLE, if_absent=messages.schema)
    )
    pending = materialize(pending.dropDuplicates(["message_no", SEQUENCE_COLUMN]))
    sequences = pending.select(SEQUENCE_COLUMN).dropna()
    next_sequences = sequences.select(col(SEQUENCE_COLUMN) + 1).union(
        store.spark.range(last_sequence + 1, last_sequence + 2)
    )
    (first_missing,) = (
        next_sequences.toDF(SEQUENCE_COLUMN)
        .join(sequences, SEQUENCE_COLUMN, "left_anti")
        .agg(F.min(SEQUENCE_COLUMN))
        .first()
    )
    is_early = f"{SEQUENCE_COLUMN} > {first_missing}"
    buffer_changes = Changes(
        replace={EARLY_MESSAGES_TABLE: pending.where(is_early)},
        notes={LAST_SEQUENCE_KEY: first_missing - 1},
    )
    return (
        pending.where(f"({is_early}) IS NOT TRUE").drop(SEQUENCE_COLUMN),
        buffer_changes,
    )

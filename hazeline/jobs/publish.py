"""Publish an observation file to the raw topic."""

import logging

from pyspark.sql import SparkSession

from hazeline.operators.batches import collect_sorted_records
from hazeline.operators.cleaning import BATCH_SIZE, assign_batch_ids
from hazeline.operators.messages import RAW_BATCH, encode, end_message
from hazeline.runtime.folders import get_input_fingerprint
from hazeline.runtime.scratch import scratch_scope
from hazeline.sources.csv_files import read_observations
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import Topic

logger = logging.getLogger(__name__)

# Metadata key whose value maps the published input's fingerprint to its batch count.
PUBLISHED_KEY = "published"


def publish_observations(
    spark: SparkSession,
    csv_path: str,
    topic: Topic,
    batch_size: int = BATCH_SIZE,
    *,
    multiline: bool = False,
    state: TableStore | None = None,
) -> int:
    """Publish the file's lines, unchanged and in order, as messages of `batch_size` rows, followed by the end marker.

    Returns the number of batches. Consumers receive each batch once, even if the job is rerun. If `state` is given,
    completion is recorded there: a rerun publishes nothing, and a different input is rejected as the topic has ended.
    """
    fingerprint = get_input_fingerprint(spark, csv_path)
    if state is not None and PUBLISHED_KEY in state.notes:
        if fingerprint not in state.notes[PUBLISHED_KEY]:
            raise ValueError(
                f"The topic has already ended after another input than {csv_path}"
            )
        logger.info("Skipping %s, which has been published", csv_path)
        return state.notes[PUBLISHED_KEY][fingerprint]
    with scratch_scope(spark):
        lines = read_observations(spark, csv_path, multiline=multiline)
        batched_lines, n_batches = assign_batch_ids(lines, batch_size)
        quoted_columns = [
            "`{}`".format(name.replace("`", "``")) for name in lines.columns
        ]
        batches = batched_lines.groupBy("batch_id").agg(
            collect_sorted_records(quoted_columns, "line_no").alias("rows")
        )
        cursor = topic.publish(encode(batches, RAW_BATCH), "batches")
    topic.publish(end_message(spark, n_batches), "end", cursor)
    if state is not None:
        state.commit(Changes(notes={PUBLISHED_KEY: {fingerprint: n_batches}}))
    return n_batches

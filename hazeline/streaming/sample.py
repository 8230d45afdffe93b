"""Collect the first batches of the fine-particle stream as a CSV extract for the batch enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from hazeline.jobs.state import FINISHED_KEY
from hazeline.operators.batches import unpack_table
from hazeline.operators.messages import FINE_BATCH, decode
from hazeline.operators.sampling import find_batch_cutoff
from hazeline.runtime.folders import write_atomically_if_absent
from hazeline.runtime.scratch import materialize
from hazeline.schemas import FINE_ROW
from hazeline.sources.csv_files import write_csv
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.topics import Topic
from hazeline.streaming.runner import OutOfOrderError, consume, consume_topic

TARGET_ROWS = 5000
SAMPLE_TABLE = "sample"
_ROWS_HELD = "rows_held"
_LAST_BATCH = "last_batch"


def sample_fine_rows(
    stream: DataFrame,
    store: TableStore,
    target: int = TARGET_ROWS,
    *,
    follow: bool = False,
) -> str | None:
    """Sample whole batches from a stream of extract rows, in `batch_id` order, until `target` rows are reached.

    A batch may span several triggers, so sampling only stops when the first batch past the cutoff arrives.
    Returns the directory of the CSV extract, or None if no rows arrived, in which case no extract is written.
    """
    consume(
        stream,
        store,
        lambda df: _accumulate_sample(df, store, target, whole_batches=False),
        follow=follow,
    )
    return _export_sample(store)


def sample_fine_topic(
    topic: Topic, store: TableStore, target: int = TARGET_ROWS, *, follow: bool = False
) -> str | None:
    """Sample the fine-particle topic like `sample_fine_rows`, stopping at `target` rows or at the end marker."""

    def process(messages: DataFrame) -> Changes:
        df = materialize(unpack_table(decode(messages, FINE_BATCH), "rows"))
        return _accumulate_sample(df, store, target, whole_batches=True)

    consume_topic(topic, FINE_BATCH, store, process, follow=follow)
    return _export_sample(store)


def _accumulate_sample(
    df: DataFrame, store: TableStore, target: int, whole_batches: bool
) -> Changes:
    n_sampled = store.notes.get(_ROWS_HELD, 0)
    open_batch = store.notes.get(_LAST_BATCH)
    in_open_batch = col("batch_id").eqNullSafe(open_batch)
    first_batch, last_batch, n_open_rows = df.agg(
        F.min("batch_id"), F.max("batch_id"), count_if(in_open_batch)
    ).first()
    if first_batch is None:
        return Changes()
    if open_batch is not None and first_batch < open_batch:
        raise OutOfOrderError(f"Batch {first_batch} arrived after batch {open_batch}")
    cutoff = find_batch_cutoff(
        df.where(~in_open_batch), target, n_sampled + n_open_rows
    )
    last_sampled_batch = open_batch if cutoff.last_batch is None else cutoff.last_batch
    return Changes(
        append={
            SAMPLE_TABLE: df.where(col("batch_id") <= lit(last_sampled_batch)).select(
                *FINE_ROW.names
            )
        },
        notes={
            _ROWS_HELD: cutoff.n_rows,
            _LAST_BATCH: last_sampled_batch,
            FINISHED_KEY: cutoff.n_rows >= target
            and (whole_batches or last_batch != last_sampled_batch),
        },
    )


def _export_sample(store: TableStore) -> str | None:
    n_sampled = store.notes.get(_ROWS_HELD, 0)
    if not n_sampled:
        return None
    path = f"{store.folder}/fine_particles_{n_sampled}"
    write_atomically_if_absent(
        store.spark,
        path,
        lambda staging_path: write_csv(store.read(SAMPLE_TABLE), staging_path),
    )
    return path

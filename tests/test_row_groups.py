"""Tables with one batch per row use small Parquet row groups, so readers decode only a few batches at a time."""

import pyarrow.parquet as pq
import pytest

from hazeline.runtime.scratch import materialize
from hazeline.sources.store import Changes
from hazeline.sources.topics import FolderTopic
from tests.builders import collect_sorted


def get_row_group_sizes(df):
    footers = [pq.read_metadata(path) for path in df.inputFiles()]
    return [
        footer.row_group(group).num_rows
        for footer in footers
        for group in range(footer.num_row_groups)
    ]


def make_single_partition_df(spark, n_rows, *columns):
    return spark.range(n_rows, numPartitions=1).selectExpr(*columns)


@pytest.mark.parametrize(
    ("n_messages", "payload", "most"),
    [
        (300, "repeat('x', 10000)", 128),
        (
            30,
            "array_join(transform(sequence(1, 16000), n -> sha2(concat(id, ':', n), 256)), '')",
            10,
        ),
    ],
    ids=["compressible", "large"],
)
def test_topic_limits_messages_per_row_group(
    spark, tmp_path, n_messages, payload, most
):
    messages_df = make_single_partition_df(
        spark, n_messages, "id AS message_no", f"{payload} AS payload"
    )
    topic = FolderTopic(str(tmp_path))
    topic.publish(messages_df, "batches")
    assert max(get_row_group_sizes(topic.read(spark))) <= most
    assert collect_sorted(topic.read(spark)) == collect_sorted(messages_df)


def test_scratch_and_committed_tables_limit_batches_per_row_group(spark, store):
    batches_df = make_single_partition_df(
        spark, 300, "id AS batch_id", "array_repeat(struct(id AS fact_id), 10) AS fact"
    )
    store("job").commit(Changes(replace={"outbox": batches_df}))
    for stored_df in (materialize(batches_df), store("job").read("outbox")):
        assert get_row_group_sizes(stored_df) == [128, 128, 44]
        assert collect_sorted(stored_df) == collect_sorted(batches_df)


def test_flat_fact_tables_keep_large_row_groups(spark):
    assert get_row_group_sizes(
        materialize(
            make_single_partition_df(spark, 300, "id AS fact_id", "0 AS batch_id")
        )
    ) == [300]

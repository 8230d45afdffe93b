"""Tests that operator results are unchanged when shuffle output is repeatedly lost during execution."""

import threading
from contextlib import contextmanager

import pytest

from hazeline.llm.curriculum import mix, word_count
from hazeline.llm.exact_dedup import ExactDedupIndex
from hazeline.llm.queries import MIX_BUDGET, build_source_schedule
from hazeline.llm.sharding import shard
from hazeline.runtime.scratch import new_output_path
from tests.builders import collect_sorted
from tests.llm.corpora import documents, make_text

OPERATORS = {
    "sharding": lambda docs: shard(docs, 20_000),
    "mixing": lambda docs: mix(
        docs, build_source_schedule(docs), word_count(), **MIX_BUDGET
    ),
    "dedup": lambda docs: ExactDedupIndex(
        docs.sparkSession, new_output_path(docs.sparkSession, "index"), 9000
    ).add(docs),
}


@contextmanager
def losing_shuffle_output(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(15):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    threading.Thread(target=remove_shuffle_outputs, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tmp_path, name):
    rows = [
        (doc_id, make_text(doc_id % 900, 9), "en", f"s{doc_id % 3}")
        for doc_id in range(2200)
    ]
    documents(spark, rows + rows[:1] * 1100).repartition(4).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    expected = collect_sorted(OPERATORS[name](docs))
    with losing_shuffle_output(spark):
        assert collect_sorted(OPERATORS[name](docs)) == expected

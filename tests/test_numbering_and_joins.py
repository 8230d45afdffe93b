"""Tests for distributed row numbering and skew-aware joins, which avoid single-task bottlenecks on large tables."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from hazeline.operators import numbering
from hazeline.operators.joins import hot_key_pieces, lookup_join
from hazeline.operators.numbering import number_file_rows, number_rows, running_total
from tests.builders import add_parquet_file, make_df, settings, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(0).sample(range(-(10**15), 10**15), 3000)
    numbered_df, last_number = number_rows(
        make_df(spark, "key bigint", zip(keys)).orderBy("key"), "place", after=10
    )
    assert len(numbered_df.inputFiles()) == 8
    assert collect_sorted(numbered_df) == list(
        zip(sorted(keys), range(11, 3011), strict=True)
    )
    assert last_number == 3010


def test_offsets_for_many_partitions_are_joined_instead_of_inlined(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        numbered_df, last_number = number_rows(
            spark.range(5000).selectExpr("-id AS key").orderBy("key"),
            "place",
            after=-5000,
        )
    assert "Join" in numbered_df._jdf.queryExecution().optimizedPlan().toString()
    assert (collect_sorted(numbered_df), last_number) == (
        [(key, key) for key in range(-4999, 1)],
        0,
    )


def test_hot_key_detection_uses_precomputed_counts_without_sampling(spark):
    counts_df = make_df(
        spark,
        "key int, n_rows bigint",
        [(1, 80_000), *((key, 1000) for key in range(2, 82))],
    )
    assert list(hot_key_pieces(counts_df, ["key"], weight="n_rows").values()) == [
        4 * 32
    ]


def test_numbering_empty_input_leaves_counter_unchanged(spark):
    numbered_df, last_number = number_rows(
        make_df(spark, "key bigint", []).orderBy("key"), "place", after=7
    )
    assert (numbered_df.count(), last_number) == (0, 7)


@pytest.mark.parametrize(
    ("files", "sorts"),
    [
        (
            [range(500, 900, 3), range(0, 50), range(2000, 1000, -7), range(60, 90)],
            False,
        ),
        ([range(0, 1000, 2), range(501, 1500, 2)], True),
        ([[]], False),
    ],
)
def test_global_sort_runs_only_if_file_key_ranges_overlap(
    spark, tmp_path, monkeypatch, files, sorts
):
    for keys in files:
        add_parquet_file(tmp_path, pa.table({"key": pa.array(keys, pa.int64())}))
    monkeypatch.setattr(numbering, "number_rows", Mock(wraps=number_rows))
    with settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "0",
            "spark.sql.leafNodeDefaultParallelism": "2",
        },
    ):
        numbered_df, last_number = number_file_rows(
            spark.read.parquet(str(tmp_path)), "key", "place"
        )
    expected = sorted(key for keys in files for key in keys)
    assert (collect_sorted(numbered_df, "place", "key"), last_number) == (
        list(enumerate(expected, 1)),
        len(expected),
    )
    assert numbering.number_rows.called == sorts


def test_running_total_excludes_current_row(spark):
    weights = [key * 7 % 5 for key in range(1000)]
    weighted_df = make_df(spark, "key int, weight int", enumerate(weights))
    totals_df, final_total = running_total(
        weighted_df, ["key"], "weight", "before", start=100
    )
    assert collect_sorted(totals_df, "key", "before") == list(
        enumerate(accumulate(weights[:-1], initial=100))
    )
    assert final_total == 100 + sum(weights)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_with_identical_rows_is_distributed_across_partitions(
    spark, no_broadcast, hot_key
):
    skewed_df = spark.range(0, 120_000, numPartitions=32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(120_000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert len(hot_key_pieces(skewed_df, ["key"])) == 1
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_df.join(lookup_df, "key", "left")
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert max(partition_sizes.values()) < 120_000 / 4


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_null_join_keys_match_only_if_null_safe(spark, threshold):
    df = make_df(spark, "key string", [("a",), ("b",), *[(None,)] * 5000])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted(lookup_join(df, lookup_df, ["key"], "inner")) == [
            ("a", 1)
        ]
        row_counts = Counter(
            collect_sorted(lookup_join(df, lookup_df, ["key"], null_safe=True))
        )
        assert row_counts == {("a", 1): 1, ("b", None): 1, (None, 2): 5000}


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys):
    df = spark.range(10**6).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        for size, expect_broadcast in ((10, True), (10**5, False)):
            lookup_join(
                df, spark.range(size).selectExpr("id AS key", "id AS value"), ["key"]
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_shuffle_output_loss_does_not_drop_or_duplicate_rows(spark, no_broadcast):
    def simulate_repeated_executor_loss():
        spark_env = spark.sparkContext._jsc.sc().env()
        for _ in range(20):
            time.sleep(0.4)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    skewed_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "id + 1 AS value")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "40"}
    ), ThreadPoolExecutor() as pool:
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        fault_injection = pool.submit(simulate_repeated_executor_loss)
        numbered_df = number_rows(joined_df.orderBy("id"), "place").rows
        fault_injection.result()
    assert collect_sorted(numbered_df, "id", "place", "value") == [
        (n, n + 1, n + 1 if n % 3 else 1) for n in range(90_000)
    ]

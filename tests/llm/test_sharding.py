from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from hazeline.llm.extendible import build_directory
from hazeline.llm.sharding import shard, write_shards
from hazeline.sources.tables import read_table
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

ROWS = [
    (doc_id, make_text(doc_id, 5 + doc_id % 40), "en", "web") for doc_id in range(300)
]


def n_bytes(text):
    return max(len((text or "").encode()), 1)


def assign_reference_buckets(sizes, capacity, prefix=""):
    """Map each key (a 64-digit binary string) to its bucket prefix, splitting oversized buckets one bit at a time."""
    if len(sizes) <= 1 or sum(sizes.values()) <= capacity:
        return dict.fromkeys(sizes, prefix)
    halves = {
        bit: {key: size for key, size in sizes.items() if key[len(prefix)] == bit}
        for bit in "01"
    }
    zero_buckets, one_buckets = (
        assign_reference_buckets(half, capacity, prefix + bit)
        for bit, half in halves.items()
    )
    return zero_buckets | one_buckets


def assert_within_limit(sharded_df, limit):
    sizes_by_shard = defaultdict(list)
    for shard_name, shard_bytes, text in collect_sorted(
        sharded_df, "shard", "shard_bytes", "text"
    ):
        sizes_by_shard[shard_name, shard_bytes].append(n_bytes(text))
    for (_, shard_bytes), sizes in sizes_by_shard.items():
        assert sum(sizes) == shard_bytes and (shard_bytes <= limit or len(sizes) == 1)


@pytest.mark.parametrize("limit", [250, 4000, 10**6])
def test_shards_match_reference_bitwise_splitting(spark, limit):
    actual = shard(documents(spark, ROWS), limit).selectExpr(
        "lpad(bin(xxhash64(doc_id)), 64, '0')", "text", "shard"
    )
    actual = actual.collect()
    expected = assign_reference_buckets(
        {key: n_bytes(text) for key, text, _ in actual}, limit
    )
    assert (
        len(actual) == len(ROWS)
        and {key: shard_name[1:] for key, _, shard_name in actual} == expected
    )


def test_keys_differing_in_last_bit_split_without_increasing_other_bucket_depths(
    spark, no_broadcast
):
    sizes = make_df(spark, "key bigint, n_bytes int", [(-1, 8), (-2, 8), (5, 8)])
    directory = build_directory(sizes, 10)
    assert collect_sorted(directory.deal(sizes), "key", "bucket.depth") == [
        (-2, 64),
        (-1, 64),
        (5, 1),
    ]
    assert directory.slots().count() == 3


def test_adding_rows_only_splits_existing_shards(spark):
    before, after = (
        dict(collect_sorted(shard(documents(spark, ROWS[:n]), 3000), "doc_id", "shard"))
        for n in (200, 300)
    )
    assert all(
        after[doc_id].startswith(shard_name) for doc_id, shard_name in before.items()
    )


def test_size_limit_holds_for_edge_case_and_heavily_duplicated_rows(
    spark, no_broadcast
):
    rows = (
        ROWS[:50]
        + EDGE_CASE_ROWS
        + [ROWS[7]] * 80
        + [(None, make_text(seed), None, None) for seed in range(30)]
    )
    sharded_df = shard(with_conflicting_columns(documents(spark, rows)), 1500).cache()
    assert collect_sorted(sharded_df, "doc_id", "text", "lang", "source") == sort_rows(
        rows
    )
    assert_within_limit(sharded_df, 1500)
    assert (
        set(collect_sorted(sharded_df, "key", "`a.b`")) == {("mine", "mine")}
        and sharded_df.columns.count("shard") == 1
    )


def test_empty_rows_with_null_ids_are_distributed_across_shards(spark):
    row_counts = collect_sorted(
        shard(documents(spark, [(None,)] * 500), 100).groupBy("shard").count(), "count"
    )
    assert sum(count for (count,) in row_counts) == 500 and max(row_counts) <= (100,)


def test_write_shards_round_trips_with_one_file_per_shard_in_input_order(
    spark, tmp_path
):
    documents(spark, ROWS).repartitionByRange(5, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    ).write.parquet(str(tmp_path / "in"))
    written_df = write_shards(
        shard(spark.read.parquet(str(tmp_path / "in")), 8000), str(tmp_path / "out")
    )
    assert collect_sorted(written_df, "doc_id", "text", "lang", "source") == ROWS
    files = list((tmp_path / "out").glob("shard=*/*.parquet"))
    assert len(files) > 3 and set(Counter(file.parent for file in files).values()) == {
        1
    }
    ids = [row.doc_id for row in spark.read.parquet(str(files[0])).collect()]
    assert ids == sorted(ids, reverse=True)


def test_join_of_stored_tables_can_be_sharded(spark, small_dir):
    labelled_df = read_table(spark, small_dir, "documents").join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    assert shard(labelled_df).count() == labelled_df.count()


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(shard(documents(spark, [])), str(tmp_path / "out")).count() == 0


def test_plan_shuffles_text_once_and_has_no_python_udfs(spark, no_broadcast):
    plan = get_physical_plan(shard(documents(spark, ROWS), 250))
    assert plan.count("ShuffledHashJoin") > 1 and "ENSURE_REQUIREMENTS" not in plan
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "MapInArrow", "Cartesian", "NestedLoop")
    )

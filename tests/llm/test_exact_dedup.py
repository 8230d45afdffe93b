import hashlib
from collections import defaultdict

import pytest

from hazeline.llm.exact_dedup import ExactDedupIndex
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_conflicting_columns,
)

ROWS = [
    (doc_id, make_text(doc_id % 40 if doc_id % 3 else 0, 12)) for doc_id in range(150)
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


@pytest.mark.parametrize("key_bits", [64, 3])
def test_edge_cases_match_brute_force_even_with_hash_collisions(
    spark, tmp_path, no_broadcast, key_bits
):
    index = ExactDedupIndex(spark, str(tmp_path), bucket_bytes=600, key_bits=key_bits)
    assert collect_sorted(
        index.add(with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)))
    ) == brute_force_dedup(ROWS + EDGE_CASE_ROWS)
    assert (
        max(collect_sorted(index.store.read("entries"), "chain_length")) > (1,)
    ) == (key_bits == 3)


def test_dedup_is_sensitive_to_case_whitespace_and_unicode_form(spark, tmp_path):
    rows = list(enumerate(["café", "Café", "café ", "café", "café"]))
    result = ExactDedupIndex(spark, str(tmp_path)).add(documents(spark, rows))
    assert collect_sorted(result, "doc_id", "keep_id", "kept") == [
        (0, 4, False),
        *((n, n, True) for n in range(1, 5)),
    ]


def test_buckets_split_until_within_size_limit(spark, tmp_path):
    index = ExactDedupIndex(spark, str(tmp_path), bucket_bytes=500)
    index.add(
        documents(spark, [(doc_id, make_text(doc_id, 12)) for doc_id in range(100)])
    )
    buckets = set(
        collect_sorted(index.store.read("directory"), "depth", "prefix", "n_bytes")
    )
    assert (
        max(size for _, _, size in buckets) <= 500
        and len({depth for depth, _, _ in buckets}) > 1
    )


@pytest.mark.parametrize("key_bits", [64, 4])
def test_reopened_index_deduplicates_against_earlier_batches(spark, tmp_path, key_bits):
    batches = [ROWS[140:], ROWS[:60], ROWS[60:140]]
    for batch in batches:
        result = ExactDedupIndex(spark, str(tmp_path), key_bits=key_bits).add(
            documents(spark, batch)
        )
    assert collect_sorted(result) == [
        row for row in brute_force_dedup(ROWS) if 60 <= row[0] < 140
    ]


def test_row_kept_in_earlier_batch_is_marked_as_duplicate(spark, tmp_path):
    index = ExactDedupIndex(spark, str(tmp_path))
    results = [
        collect_sorted(index.add(documents(spark, [(1, "same")])), "group_size", "kept")
        for _ in range(2)
    ]
    assert results == [[(1, True)], [(2, False)]]
    with pytest.raises(ValueError, match="64 bits"):
        ExactDedupIndex(spark, str(tmp_path), key_bits=8)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert ExactDedupIndex(spark, str(tmp_path)).add(documents(spark, [])).count() == 0

import random

import numpy as np
import pytest
import xxhash

from hazeline.llm.gray_index import find_near_duplicate_edges
from hazeline.llm.queries import near_duplicates
from hazeline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from hazeline.sources.tables import read_table
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_conflicting_columns,
    write_tables,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {frozenset(members) for members in components.values()}


def make_clustered_fingerprints():
    """Generate isolated fingerprints, chains whose endpoints are far apart in Hamming distance, and one dense cluster."""
    rng, fingerprints = random.Random(5), {0, 1, 2**63, 2**64 - 1}
    for _ in range(250):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 6)):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 5)))
            )
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(400)
    }
    return [value - 2**64 * (value >> 63) for value in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(2, 4096), (2, 7), (3, 100), (0, 64)]
)
def test_index_connected_components_match_brute_force(spark, max_distance, block_size):
    fingerprints = make_clustered_fingerprints()
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
        block_size,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_pairs(fingerprints, max_distance)
    )


def test_sample_documents_near_duplicates_and_edge_cases_match_brute_force(
    spark, small_dir, tmp_path, no_broadcast
):
    rows = collect_sorted(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    ) + [row[:2] for row in EDGE_CASE_ROWS]
    rows += [
        (5000 + seed, f"{make_text(1, 1500)} {make_text(seed, 6)}")
        for seed in range(60)
    ]
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    canonical_ids = {}
    for component in find_connected_components(
        fingerprints, brute_force_pairs(fingerprints, 2)
    ):
        ids = [
            doc_id
            for (doc_id, _), value in zip(rows, fingerprints)
            if value in component and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(component, min(ids, default=None))
    assert len(set(canonical_ids.values())) < len(canonical_ids) - 5
    result_df = near_duplicates(
        spark,
        write_tables(
            tmp_path, documents=with_conflicting_columns(documents(spark, rows))
        ),
    )
    assert collect_sorted(result_df) == sort_rows(
        (row[0], f"{value:016x}", canonical_ids[value])
        for row, value in zip(rows, fingerprints)
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = EDGE_CASE_ROWS + [
        (7, make_text(9004).upper().replace("Ü", "ü").replace("É", "é"), "en", "web"),
        EDGE_CASE_ROWS[4],
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(rows[n] for n in (0, 4, 6, 8, 9, 10, 11, 12))


def test_keeps_smallest_id_per_group_when_ids_are_unique(spark, no_broadcast):
    rows = [
        (3, make_text(1)),
        (2, make_text(1)),
        (None, make_text(1)),
        (4, make_text(2)),
    ]
    assert collect_sorted(drop_near_duplicates(documents(spark, rows)), "doc_id") == [
        (2,),
        (4,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0

"""Hamming-distance self-join of 64-bit fingerprints, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node stores the bits common to all fingerprints
in its subtree as a mask and a pattern, so each level fixes more bits than the one above. The index is joined with
itself, and once two nodes differ in more bits than allowed, all pairs in their subtrees are pruned without comparison.
The method follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015).

The upper levels are DataFrames, traversed with joins. The lowest of these holds fixed-size blocks of fingerprints,
however densely they cluster, and each task continues the traversal locally within its candidate block pairs.

Fingerprints within d bits match exactly on at least one of d + 1 segments. The index is therefore built for d + 1 bit
rotations, each with a different leading segment, and each rotation prunes node pairs that differ anywhere in that
segment. No match is lost, and each block is compared with only a few others instead of a number that grows with the
corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from hazeline.operators.numbering import number_rows
from hazeline.runtime.scratch import materialize

BLOCK_SIZE = 4096
FAN_OUT = 16
# Maximum number of node pairs that a task expands at a time.
MAX_FRONTIER_PAIRS = 1 << 15


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have one row per distinct `fingerprint`. Each block pair emits only a spanning forest of its
    matches, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    segment_bits = 64 // (max_distance + 1)
    leading = -1 << (64 - segment_bits)
    blocks, n_blocks = _build_gray_blocks(
        fingerprints, [i * segment_bits for i in range(max_distance + 1)], block_size
    )
    pairs = _find_candidate_block_pairs(blocks, n_blocks, max_distance, leading)
    for side in "ab":
        pairs = pairs.join(
            blocks.selectExpr("turn", f"block AS {side}", f"members AS {side}_members"),
            ["turn", side],
        )
    search = partial(
        _search_blocks,
        max_distance=max_distance,
        leading=np.int64(leading).view(np.uint64),
    )
    edges = pairs.mapInArrow(search, "turn int, a bigint, b bigint")
    return edges.selectExpr(
        *(f"{_rotate_left(side, '64 - turn')} AS {side}" for side in "ab")
    )


def _rotate_left(value_expr: str, shift_expr: str) -> str:
    return f"shiftleft({value_expr}, {shift_expr}) | shiftrightunsigned({value_expr}, 64 - ({shift_expr}))"


def _build_gray_blocks(
    fingerprints: DataFrame, rotations: list[int], block_size: int
) -> tuple[DataFrame, int]:
    """Split each rotation into Gray-ordered blocks, with their members' bitwise AND (`every`) and OR (`some`)."""
    exploded = fingerprints.withColumn("turn", explode(lit(rotations)))
    ranked = exploded.selectExpr(
        "turn", f"{_rotate_left('fingerprint', 'turn')} AS bits"
    ).withColumn("rank", col("bits"))
    # The Gray rank is the prefix XOR of the bits. Gray order is cyclic, so sorting by the signed rank is safe.
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    numbered, last_index = number_rows(
        ranked.orderBy("turn", "rank").drop("rank"), "place", after=-1
    )
    blocks = numbered.groupBy("turn", expr(f"place DIV {block_size} AS block")).agg(
        expr("bit_and(bits) AS every"),
        expr("bit_or(bits) AS some"),
        expr("sort_array(collect_list(struct(place, bits))).bits AS members"),
    )
    return materialize(blocks), last_index // block_size + 1


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, max_distance: int, leading: int
) -> DataFrame:
    """Traverse each rotation's index top-down to find the block pairs (`a` <= `b`) that may contain a match."""
    spans = [1]
    while spans[-1] * FAN_OUT < n_blocks:
        spans.append(spans[-1] * FAN_OUT)
    pairs = blocks.selectExpr("turn", "0L AS a", "0L AS b").distinct()
    for span in reversed(spans):
        nodes = blocks.groupBy("turn", expr(f"block DIV {span} AS node")).agg(
            expr("bit_and(every) AS pattern"),
            expr("~(bit_and(every) ^ bit_or(some)) AS mask"),
        )
        for side in "ab":
            child_expr = f"struct(node, pattern, mask) AS {side}_child"
            pairs = pairs.join(
                nodes.selectExpr("turn", f"node DIV {FAN_OUT} AS {side}", child_expr),
                ["turn", side],
            )
        diff_bits = (
            "((a_child.pattern ^ b_child.pattern) & a_child.mask & b_child.mask)"
        )
        pairs = pairs.where(
            f"a_child.node <= b_child.node AND bit_count({diff_bits}) <= {max_distance} AND {diff_bits} & {leading} = 0"
        ).selectExpr("turn", "a_child.node AS a", "b_child.node AS b")
    return pairs


def _search_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int, leading: np.uint64
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            left, right = (
                pair[name].values.to_numpy().view(np.uint64)
                for name in ("a_members", "b_members")
            )
            same_block = pair["a"] == pair["b"]
            members = (left if same_block else np.concatenate([left, right])).view(
                np.int64
            )
            roots = np.arange(len(members))
            for left_idx, right_idx in _iter_matching_pairs(
                left, right, same_block, max_distance, leading
            ):
                roots = _union_sets(
                    roots, left_idx, right_idx + len(members) - len(right)
                )
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            rotation = pa.repeat(pair["turn"], len(non_roots))
            yield pa.record_batch(
                {
                    "turn": rotation,
                    "a": members[non_roots],
                    "b": members[roots[non_roots]],
                }
            )


def _build_tree_levels(
    members: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the node patterns and masks for each level of a block's tree, from the leaves up to the root."""
    levels, and_bits, or_bits = [], members, members
    for _ in range(height + 1):
        levels.append((and_bits, ~(and_bits ^ or_bits)))
        offsets = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, offsets)
        or_bits = np.bitwise_or.reduceat(or_bits, offsets)
    return levels


def _iter_matching_pairs(
    left: np.ndarray,
    right: np.ndarray,
    same_block: bool,
    max_distance: int,
    leading: np.uint64,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching members of two blocks. Depth-first traversal limits the pending node pairs."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, a, b = stack.pop()
        (a_pattern, a_mask), (b_pattern, b_mask) = (
            left_levels[level],
            right_levels[level],
        )
        is_valid = (
            (a < len(a_pattern)) & (b < len(b_pattern)) & ((a <= b) | (not same_block))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (a_pattern[a] ^ b_pattern[b]) & a_mask[a] & b_mask[b]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & leading == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), MAX_FRONTIER_PAIRS):
            chunk = slice(start, start + MAX_FRONTIER_PAIRS)
            children = (2 * a[chunk, None] + [0, 0, 1, 1]).ravel(), (
                2 * b[chunk, None] + [0, 1, 0, 1]
            ).ravel()
            stack.append((level - 1, *children))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find), compressing paths so each member points to its set's lowest index."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

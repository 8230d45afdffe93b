"""Count the n-grams of a corpus and join them to tables of any size, one n-gram length at a time.

Texts are stored in blocks. Each block holds the sorted `ids` of its n-grams and, for each token, the index into `ids`
of the n-gram ending at that token, or -1 if there is none. A unigram's key is its `token`. A longer n-gram's key is a
pair of (n-1)-gram ids: `context` for all but its last token, and `suffix` for all but its first. Hashes are only used
to assign keys to shards; full keys are compared, so counts and joins are exact.

Each block deduplicates its keys before the shuffle, so frequent n-grams do not skew the shards. All of a block's keys
for one shard are packed into a single request row (`_PIECE`), because one row per token would shuffle many times the
size of the corpus. Requests shrink as the shard count grows, so each task encodes or decodes all of them in bulk.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from hazeline.llm.batches import iter_slices_by_size
from hazeline.runtime.scratch import materialize_with_metrics

SLICE_BYTES = 4 << 20
# A task holds one shard in memory at a time, so the shard count scales with the corpus size.
TOKENS_PER_SHARD = 2_000_000
_PIECE = "shard bigint, block_no bigint, n_keys bigint, keys binary, suffixes binary, counts binary"
_REPLY = "shard bigint, block_no bigint, n_keys bigint, found binary"
# Responses encode an id as its rank within the shard plus this offset. 0 is a miss; 1 is a word too rare to have an id.
_FIRST_RANK = 2

Keys = (
    pa.Array | np.ndarray
)  # An array of words, or a (2, n) array of context ids and suffix ids.


class NgramCounts(NamedTuple):
    """A `table` of `n_rows` n-gram counts, and the `replies` that map each block's n-grams to their ids."""

    table: DataFrame
    n_rows: int
    replies: DataFrame


class NgramSequences:
    """The n-grams of one length in `texts` (`doc_id`, `text`), starting with unigrams.

    `store` materializes a DataFrame. `totals` names the running totals tracked for each text, which start at zero.
    """

    def __init__(
        self,
        texts: DataFrame,
        store: Callable[[DataFrame], DataFrame],
        totals: Sequence[str] = (),
    ):
        block_fields = [
            "n_tokens array<bigint>, words binary, ids binary, places binary"
        ]
        block_fields += [f"{name} array<double>" for name in totals]
        doc_id_field = StructField("doc_id", ArrayType(texts.schema["doc_id"].dataType))
        schema = StructType(
            [doc_id_field, *StructType.fromDDL(", ".join(block_fields))]
        )
        observation = Observation()
        blocks = texts.mapInArrow(partial(_blocks, totals=totals), schema)
        blocks = blocks.observe(
            observation,
            expr("coalesce(sum(aggregate(n_tokens, 0L, (a, b) -> a + b)), 0) AS n"),
        )
        self._blocks = store(
            blocks.withColumn("block_no", monotonically_increasing_id())
        )
        self._store = store
        self._totals = totals
        self._key = {"token": "string"}
        self.n_tokens = observation.get["n"]

    def count(self, n_shards: int, min_count: int) -> NgramCounts:
        """Materialize the key, `shard`, unique `id` and count `n` of every n-gram seen at least `min_count` times.

        Rarer words are also included, with id -1, since no frequent n-gram can contain them.
        """
        key_ddl = ", ".join(map(" ".join, self._key.items()))
        of_words = "token" in self._key

        def count_shard(requests):
            return _count(requests, n_shards, min_count, of_words)

        requests = self._pieces(n_shards, counted=True).groupBy("shard")
        rows, metrics = materialize_with_metrics(
            requests.applyInArrow(
                count_shard, f"{key_ddl}, id bigint, n bigint, {_REPLY}"
            ),
            n="count(n)",
        )
        table = rows.where("n IS NOT NULL").select(*self._key, "shard", "id", "n")
        return NgramCounts(
            table,
            metrics["n"],
            rows.where("block_no IS NOT NULL").drop(*self._key, "id", "n"),
        )

    def look_up(self, table: DataFrame, n_shards: int) -> DataFrame:
        """Look up the n-grams in a `table` of counts. The responses include any column named after a running total."""
        value_cols = [name for name in self._totals if name in table.columns]
        of_words = "token" in self._key

        def look_up_shard(requests, entries):
            return _build_lookup_response(
                requests, entries, value_cols, n_shards, of_words
            )

        # A table built from a much smaller corpus has too few shards, so replicate it and spread the blocks across the
        # replicas. Each replica shuffles the whole table, so a shard may run up to 50% over before another is added.
        n_replicas = max(round(self.n_tokens / (n_shards * TOKENS_PER_SHARD)), 1)
        requests = self._pieces(n_shards, counted=False).selectExpr(
            "*", f"pmod(hash(block_no), {n_replicas}) AS copy"
        )
        entries = table.selectExpr(
            *self._key,
            "shard",
            "id",
            *value_cols,
            f"explode(sequence(0, {n_replicas - 1})) AS copy",
        )
        schema = ", ".join([_REPLY, *(f"{name} binary" for name in value_cols)])
        return (
            requests.groupBy("shard", "copy")
            .cogroup(entries.groupBy("shard", "copy"))
            .applyInArrow(look_up_shard, schema)
        )

    def advance(self, replies: DataFrame, n_shards: int) -> None:
        """Advance to the (n+1)-grams whose context and suffix both have ids in the `replies` of `count` or `look_up`.

        Values in `replies` are added to each text's running totals, once per occurrence of the n-gram.
        """
        value_cols = [name for name in self._totals if name in replies.columns]
        of_words = "token" in self._key

        def update_block(block, block_replies):
            return _apply_responses(
                block, block_replies, value_cols, n_shards, of_words
            )

        # Unigram responses follow the block's word order, so neither the words nor their hashes need to be shuffled.
        blocks = (
            self._blocks.drop("words").withColumn("ids", lit(None).cast("binary"))
            if of_words
            else self._blocks
        )
        cogrouped = blocks.groupBy("block_no").cogroup(replies.groupBy("block_no"))
        self._blocks = self._store(cogrouped.applyInArrow(update_block, blocks.schema))
        self._key = {"context": "bigint", "suffix": "bigint"}

    def totals(self) -> DataFrame:
        """Return `doc_id`, `n_tokens` and the running totals for each text."""
        return self._blocks.select(
            inline(arrays_zip("doc_id", "n_tokens", *self._totals))
        )

    def _pieces(self, n_shards: int, *, counted: bool) -> DataFrame:
        build_requests = partial(
            _pieces, n_shards=n_shards, counted=counted, of_words="token" in self._key
        )
        return self._blocks.drop("doc_id", *self._totals).mapInArrow(
            build_requests, _PIECE
        )


def _blocks(
    batches: Iterator[pa.RecordBatch], totals: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each slice of texts into one block row.

    Until word ids are assigned, a block stores its distinct `words`, with their hashes in place of `ids`.
    """
    for batch in batches:
        for row_slice in iter_slices_by_size(batch["text"], SLICE_BYTES):
            # A trailing space yields an empty end-of-text token, which cannot collide with any word.
            terminated = pc.binary_join_element_wise(
                batch["text"][row_slice].cast(pa.string()), "", " "
            )
            tokens = pc.ascii_split_whitespace(
                pc.ascii_lower(pc.ascii_ltrim_whitespace(terminated))
            )
            words, word_indices = _unique_with_inverse(
                tokens.flatten().view(pa.binary())
            )
            hashes = np.fromiter(
                map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64
            )
            hashes, order = _sort_with_indices(hashes)
            yield pa.record_batch(
                {
                    "doc_id": _to_single_list_array(batch["doc_id"][row_slice]),
                    "n_tokens": _to_single_list_array(
                        tokens.value_lengths().cast(pa.int64())
                    ),
                    "words": [
                        _compress(
                            pc.binary_join(
                                _to_single_list_array(words.take(order)), b" "
                            )[0].as_buffer()
                        )
                    ],
                    "ids": [_pack_ints(np.diff(hashes, prepend=0))],
                    "places": [
                        _pack_ints(_invert_permutation(order).take(word_indices))
                    ],
                    **{
                        name: _to_single_list_array(pa.array(np.zeros(len(tokens))))
                        for name in totals
                    },
                }
            )


def _pieces(
    batches: Iterator[pa.RecordBatch], n_shards: int, counted: bool, of_words: bool
) -> Iterator[pa.RecordBatch]:
    """Partition each block's keys into one request row per shard, including their counts if `counted` is set."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        ids = np.cumsum(_unpack_ints(block["ids"][0].as_py()))
        if of_words:
            # Shards are range-partitioned by hash, so the words are already in shard order for any shard count.
            keys = _split(pa.array([_decompress(block["words"][0].as_py())]))
            shards = ids * n_shards >> 32
            counts = (
                np.bincount(_unpack_ints(block["places"][0].as_py()))
                if counted
                else None
            )
        else:
            codes, counts = np.unique(
                _encode_adjacent_pairs(block, ids)[1], return_counts=True
            )
            keys = _decode_pair_codes(codes, ids)
            shards, order = _sort_by_shard(keys, n_shards)
            keys = _take_keys(keys, order)
            counts = counts[order] if counted else None
        if len(shards):
            starts = np.flatnonzero(_is_run_start(shards))
            n_keys = np.diff(starts, append=len(shards))
            yield pa.record_batch(
                {
                    "shard": shards[starts].astype(np.int64),
                    "block_no": pa.repeat(block["block_no"][0], len(starts)),
                    "n_keys": n_keys,
                    **_encode_keys(keys, n_keys),
                    "counts": (
                        _encode_ints(counts, n_keys)
                        if counted
                        else pa.nulls(len(starts), pa.binary())
                    ),
                }
            )


def _count(
    requests: pa.Table, n_shards: int, min_count: int, of_words: bool
) -> pa.Table:
    """Return a shard's n-gram counts followed by one response per request, to avoid reshuffling keys for their ids."""
    keys, inverse = _unique_with_inverse(_decode_keys(requests, of_words))
    counts = np.bincount(inverse, _decode_ints(requests, "counts")).astype(np.int64)
    selected = np.flatnonzero(counts >= min_count)
    shard = requests["shard"][0].as_py()
    # Assign the smallest ids to the most frequent n-grams, since small ids compress best.
    selected = selected[np.argsort(-counts[selected], kind="stable")]
    ids = np.full(len(counts), -1)
    ids[selected] = np.arange(len(selected)) * n_shards + shard
    if of_words:
        selected = np.append(selected, np.flatnonzero(ids < 0))
    keys = _take_keys(keys, selected)
    key_columns = (
        {"token": keys} if of_words else {"context": keys[0], "suffix": keys[1]}
    )
    table = pa.table(
        key_columns
        | {
            "id": ids[selected],
            "n": counts[selected],
            "shard": np.full(len(selected), shard),
        }
    )
    return pa.concat_tables(
        [table, _build_id_responses(requests, ids, inverse, n_shards)],
        promote_options="default",
    )


def _build_lookup_response(
    requests: pa.Table,
    entries: pa.Table,
    value_cols: Sequence[str],
    n_shards: int,
    of_words: bool,
) -> pa.Table:
    """Return, for each request, the ids of its keys in order and the `value_cols` of the keys that matched."""
    lookup_keys = _decode_keys(requests, of_words)
    if of_words:
        row_indices = (
            pc.index_in(lookup_keys, entries["token"].cast(pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
    else:
        row_indices = _find_pair_indices(
            lookup_keys,
            np.stack([entries["context"].to_numpy(), entries["suffix"].to_numpy()]),
        )
    replies = _build_id_responses(
        requests, entries["id"].to_numpy(), row_indices, n_shards
    )
    hits = np.flatnonzero(row_indices >= 0)
    row_indices = row_indices[hits]
    offsets = np.searchsorted(hits, _sizes_to_offsets(requests["n_keys"].to_numpy()))
    for name in value_cols:
        replies = replies.append_column(
            name,
            _split_to_binary_array(entries[name].to_numpy().take(row_indices), offsets),
        )
    return replies


def _build_id_responses(
    requests: pa.Table, ids: np.ndarray, places: np.ndarray, n_shards: int
) -> pa.Table:
    """Encode the id of each requested key. `places` holds each key's index into `ids`, or -1 for a miss."""
    encoded_ranks = _encode_ints(
        np.append(ids // n_shards + _FIRST_RANK, 0).take(places),
        requests["n_keys"].to_numpy(),
    )
    return requests.select(["shard", "block_no", "n_keys"]).append_column(
        "found", encoded_ranks
    )


def _apply_responses(
    block: pa.Table,
    replies: pa.Table,
    value_cols: Sequence[str],
    n_shards: int,
    of_words: bool,
) -> pa.Table:
    replies = replies.sort_by("shard")
    ranks = _decode_ints(replies, "found")
    key_indices = (
        _unpack_ints(block["places"][0].as_py())
        if of_words
        else _pair_indices_in_shard_order(block, n_shards)
    )
    hits = np.flatnonzero(ranks > 0)
    hits_with_id = np.flatnonzero(ranks >= _FIRST_RANK)
    shards = np.repeat(replies["shard"].to_numpy(), replies["n_keys"].to_numpy())
    ids, order = _sort_with_indices(
        (ranks[hits_with_id] - _FIRST_RANK) * n_shards + shards[hits_with_id]
    )
    # The extra last element is a sentinel for tokens at which no key ends (index -1).
    id_indices = np.full(len(ranks) + 1, -1, np.int32)
    id_indices[hits_with_id] = _invert_permutation(order)
    updated_columns = {
        "ids": [_pack_ints(np.diff(ids, prepend=0))],
        "places": [_pack_ints(id_indices[key_indices])],
    }
    for name in value_cols:
        values = np.zeros(len(id_indices))
        values[hits] = _concat_binary_array(replies[name], np.float64)
        total = block[name][0].values.to_numpy() + np.add.reduceat(
            values[key_indices], _text_start_offsets(block)
        )
        updated_columns[name] = _to_single_list_array(pa.array(total))
    return pa.table(dict(zip(block.column_names, block.columns)) | updated_columns)


def _pair_indices_in_shard_order(block: pa.Table, n_shards: int) -> np.ndarray:
    """Return, for each token, the index of the pair ending there among the block's shard-ordered keys, or -1."""
    ids = np.cumsum(_unpack_ints(block["ids"][0].as_py()))
    end_positions, codes = _encode_adjacent_pairs(block, ids)
    codes, order = _sort_with_indices(codes)
    is_first = _is_run_start(codes)
    shard_order_indices = _invert_permutation(
        _sort_by_shard(_decode_pair_codes(codes.compress(is_first), ids), n_shards)[1]
    )
    key_indices = np.full(block["n_tokens"][0].values.to_numpy().sum(), -1)
    key_indices[end_positions[order]] = shard_order_indices[np.cumsum(is_first) - 1]
    return key_indices


def _encode_adjacent_pairs(
    block: pa.RecordBatch | pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a pair ends, and each pair's two indices into `ids` bit-packed into one code."""
    id_indices = _unpack_ints(block["places"][0].as_py())
    is_pair_end = (id_indices >= 0) & np.roll(id_indices >= 0, 1)
    is_pair_end[_text_start_offsets(block)] = False
    end_positions = np.flatnonzero(is_pair_end)
    return (
        end_positions,
        id_indices[end_positions - 1] << len(ids).bit_length()
        | id_indices[end_positions],
    )


def _decode_pair_codes(codes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Decode the codes from `_encode_adjacent_pairs` into (context, suffix) keys."""
    bits = len(ids).bit_length()
    return np.stack([ids[codes >> bits], ids[codes & (1 << bits) - 1]])


def _text_start_offsets(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the offset of each text's first token."""
    return _sizes_to_offsets(block["n_tokens"][0].values.to_numpy())[:-1]


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _sort_by_shard(pairs: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the pairs to shards and return the sorted shard numbers and the permutation that sorts them."""
    hashes = (pairs[0] * 0x2545F4914F6CDD1D + pairs[1]) * 0x5851F42D4C957F2D
    shards = ((hashes.view(np.uint64) >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shards, kind="stable")
    return shards[order], order


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers and return them with their original indices.

    The indices are packed into the spare bits when they fit, which is faster than `argsort`.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 64:
        order = np.argsort(values)
        return values[order], order
    packed = values.view(np.uint64) << bits | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed >> bits).view(np.int64), (packed & (1 << bits) - 1).view(np.int64)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order), dtype=np.int32)
    return inverse


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _pairs_to_codes(pairs: np.ndarray) -> np.ndarray:
    """Encode each id pair as one order-preserving integer. If that would overflow, replace ids by their ranks first."""
    if math.prod(int(ids.max(initial=0)) + 1 for ids in pairs) >= 1 << 63:
        pairs = np.stack([np.unique(ids, return_inverse=True)[1] for ids in pairs])
    return pairs[0] * (pairs[1].max(initial=0) + 1) + pairs[1]


def _unique_with_inverse(keys: Keys) -> tuple[Keys, np.ndarray]:
    """Return the distinct keys and each input key's index into them."""
    if isinstance(keys, pa.Array):
        encoded = keys.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
    codes, order = _sort_with_indices(_pairs_to_codes(keys))
    is_first = _is_run_start(codes)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return _take_keys(keys, order.compress(is_first)), inverse


def _find_pair_indices(pairs: np.ndarray, known_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `known_pairs`, or -1 if it is missing."""
    known_codes, codes = np.split(
        _pairs_to_codes(np.concatenate([known_pairs, pairs], axis=1)),
        [known_pairs.shape[1]],
    )
    return pd.Index(known_codes).get_indexer(codes)


def _take_keys(keys: Keys, indices: np.ndarray) -> Keys:
    return (
        keys.take(indices) if isinstance(keys, pa.Array) else keys.take(indices, axis=1)
    )


def _encode_keys(keys: Keys, n_keys: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each request's keys. Words are joined by spaces; pairs are sorted, so contexts are delta-encoded."""
    offsets = _sizes_to_offsets(n_keys)
    if isinstance(keys, pa.Array):
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, keys), " ").view(
            pa.binary()
        )
        return {"keys": joined, "suffixes": pa.nulls(len(n_keys), pa.binary())}
    deltas = np.diff(keys[0], prepend=0)
    deltas[offsets[:-1]] = keys[0, offsets[:-1]]
    return {
        "keys": _encode_ints(deltas, n_keys),
        "suffixes": _encode_ints(keys[1], n_keys),
    }


def _decode_keys(requests: pa.Table, of_words: bool) -> Keys:
    if of_words:
        return _split(requests["keys"].cast(pa.binary()).combine_chunks())
    deltas = _decode_ints(requests, "keys")
    starts = _sizes_to_offsets(requests["n_keys"].to_numpy())[:-1]
    # Subtract the previous request's total from each first delta, so the cumulative sum restarts at every request.
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.stack([np.cumsum(deltas), _decode_ints(requests, "suffixes")])


def _split(joined: pa.Array) -> pa.Array:
    return pc.split_pattern(joined, " ").flatten().view(pa.string())


def _encode_ints(values: np.ndarray, n_keys: np.ndarray) -> pa.Array:
    """Encode each row's `n_keys` integers as byte planes. Shuffle compression removes the resulting runs of zeros."""
    offsets = _sizes_to_offsets(n_keys)
    return pc.binary_join_element_wise(
        *(_split_to_binary_array(plane, offsets) for plane in _to_byte_planes(values)),
        b"",
    )


def _decode_ints(table: pa.Table, name: str) -> np.ndarray:
    """Decode all integers in a request or response column. Rows may have different numbers of byte planes."""
    n_keys = table["n_keys"].to_numpy()
    widths = pc.binary_length(table[name]).to_numpy() // n_keys
    planes = _split_to_binary_array(
        _concat_binary_array(table[name], np.uint8),
        _sizes_to_offsets(np.repeat(n_keys, widths)),
    )
    first_plane_indices = _sizes_to_offsets(widths)[:-1]
    padded_planes = np.zeros((widths.max(initial=1), n_keys.sum()), np.uint8)
    for plane_index, plane in enumerate(padded_planes):
        has_plane = widths > plane_index
        selector = slice(None) if has_plane.all() else np.repeat(has_plane, n_keys)
        plane[selector] = _concat_binary_array(
            planes.take(first_plane_indices[has_plane] + plane_index), np.uint8
        )
    return _from_byte_planes(padded_planes)


def _split_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into a binary array holding the raw bytes of each slice."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def _concat_binary_array(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_numpy(zero_copy_only=False)), dtype)


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize integers >= -1 as compressed byte planes."""
    planes = _to_byte_planes(values + 1)
    return bytes([len(planes)]) + _compress(b"".join(planes))


def _unpack_ints(packed: bytes) -> np.ndarray:
    return (
        _from_byte_planes(
            np.frombuffer(_decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
        )
        - 1
    )


def _to_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split non-negative integers into as many byte planes as the largest value needs, least significant first."""
    max_value = int(values.max(initial=1))
    downcast = values.astype(np.min_scalar_type(max_value))
    return [
        (downcast >> shift).astype(np.uint8)
        for shift in range(0, max_value.bit_length(), 8)
    ]


def _from_byte_planes(planes: np.ndarray) -> np.ndarray:
    values = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.astype(np.int64)


def _compress(data: bytes | pa.Buffer) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress(packed: bytes) -> bytes:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True)

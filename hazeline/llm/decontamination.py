"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Items and documents are normalized the same way: A-Z is lowercased, and each run of non-alphanumeric ASCII characters
becomes one space. Every word n-gram of an item is a pattern. Each document is scanned once, regardless of the number
of patterns, and matches are mapped back to offsets in its original text. The corpus is not shuffled.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, concat_ws, expr, lit

from hazeline.llm.batches import iter_utf8_bytes
from hazeline.llm.rows import column, pack_rows, text_or_empty, unpack_rows
from hazeline.operators.numbering import running_total
from hazeline.runtime.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are part of a matched n-gram.
WORDS_PER_HIT = 20
# An automaton uses about 50 bytes of memory per pattern byte.
MAX_PATTERN_BYTES = 4 << 20

WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_OVERLAP_SCHEMA = "struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: array<struct<start: int, end: int>>>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Annotate every row of `docs` with its n-gram overlap with `benchmark`.

    An item is the concatenation of its `item_texts`, such as a question and its answer. An item shorter than `window`
    words is a single n-gram, and one with no words matches nothing. Adds `n_words`, `n_hit` (words inside any matched
    n-gram), the sorted `item_ids` as strings, the merged `spans` of matched words (code point offsets in the original
    text, end exclusive) and `contaminated`. These replace input columns of the same name; all others pass through.

    Null or empty text has no words and is not contaminated; long text is scanned in full. Rows are evaluated
    independently, so duplicates and null ids do not affect the result. A duplicate item counts once, and an item with a
    null id matches but is omitted from `item_ids`. Either table may be empty.

    The automaton is broadcast, so its patterns may not exceed `max_pattern_bytes` by more than one item. A larger
    benchmark is processed in blocks of that size, with one scan per block and the same result.
    """
    items = benchmark.select(
        column(item_key).cast("string").alias("item_id"),
        concat_ws(" ", *map(column, item_texts)).alias("text"),
    )
    rows = pack_rows(docs, overlap=lit(None).cast(_OVERLAP_SCHEMA))
    for block_index, block in enumerate(
        _iter_item_blocks(items, window, max_pattern_bytes)
    ):
        broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
            _build_automaton(block.toArrow(), window)
        )
        rows = materialize(rows) if block_index else rows
        rows = rows.withColumn(
            "overlap",
            _scan(
                broadcast_automaton, coalesce(col("row")[text], lit("")), col("overlap")
            ),
        )
    annotated = rows.selectExpr(
        "row",
        "overlap.*",
        f"overlap.n_hit > 0 AND {words_per_hit} * overlap.n_hit >= overlap.n_words AS contaminated",
    )
    return unpack_rows(
        annotated, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Drop the rows that `find_overlap` flags as contaminated, leaving all columns unchanged."""
    annotated = find_overlap(
        pack_rows(docs, text=text_or_empty(text)), benchmark, **options
    )
    return unpack_rows(annotated.where("NOT contaminated"))


def _iter_item_blocks(
    items: DataFrame, window: int, max_pattern_bytes: int
) -> Iterator[DataFrame]:
    """Yield the items in blocks of bounded pattern size. Each byte of an item appears in at most `window` patterns."""
    with_sizes = items.distinct().withColumn(
        "pattern_bytes", expr(f"(octet_length(text) + 2L) * {window}")
    )
    with_sizes, metrics = materialize_with_metrics(
        with_sizes, pattern_bytes="sum(pattern_bytes)"
    )
    if (metrics["pattern_bytes"] or 0) <= max_pattern_bytes:
        yield with_sizes
        return
    with_offsets = running_total(
        with_sizes, ["item_id", "text"], "pattern_bytes", "offset"
    ).rows
    for start in range(0, metrics["pattern_bytes"], max_pattern_bytes):
        yield with_offsets.where(
            f"offset >= {start} AND offset < {start + max_pattern_bytes}"
        )


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton | None:
    """Build an automaton mapping each pattern to its word count and item ids. Return None if there are no patterns."""
    item_ids_by_pattern = defaultdict(set)
    for item_id, content in zip(
        items["item_id"].to_pylist(), iter_utf8_bytes(items["text"]), strict=True
    ):
        words = content.translate(_NORMALIZATION_TABLE).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_pattern[_pad_words(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(
            pattern, (pattern.count(" ") - 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton if item_ids_by_pattern else None


def _pad_words(words: Iterable[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Latin-1 decoding gives one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _scan(
    broadcast_automaton: Broadcast, text: Column, previous_overlap: Column
) -> Column:
    @arrow_udf(_OVERLAP_SCHEMA)
    def scan(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        pairs = zip(iter_utf8_bytes(texts), overlaps.to_pylist(), strict=True)
        return pa.array(
            [
                _compute_overlap(broadcast_automaton.value, content, overlap)
                for content, overlap in pairs
            ],
            overlaps.type,
        )

    return scan(text, previous_overlap)


def _compute_overlap(
    automaton: ahocorasick.Automaton | None,
    content: bytes,
    previous_overlap: dict | None,
) -> dict:
    """Compute one text's overlap with the automaton's items, merged with `previous_overlap` from earlier blocks."""
    words = content.translate(_NORMALIZATION_TABLE).split()
    previous_overlap = previous_overlap or {
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    matches = list(automaton.iter(_pad_words(words))) if automaton else []
    if not matches:
        return previous_overlap
    offsets = np.fromiter(
        (
            word.span()
            for word in WORD_PATTERN.finditer(content.decode(errors="replace"))
        ),
        (np.int64, 2),
    )
    # A match ends on the space after its last word.
    stop_indices = (
        np.searchsorted(
            np.cumsum([len(word) + 1 for word in words]), [end for end, _ in matches]
        )
        + 1
    )
    hit_mask = np.zeros(len(words), bool)
    for stop, (_, (n_words, _)) in zip(stop_indices.tolist(), matches, strict=True):
        hit_mask[stop - n_words : stop] = True
    for span in previous_overlap["spans"]:
        hit_mask[
            slice(*np.searchsorted(offsets[:, 0], [span["start"], span["end"]]))
        ] = True
    hit_ranges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return {
        "n_words": len(words),
        "n_hit": int(hit_mask.sum()),
        "item_ids": sorted(
            set(previous_overlap["item_ids"]).union(
                *{item_ids for _, (_, item_ids) in matches}
            )
        ),
        "spans": [
            {"start": int(offsets[start, 0]), "end": int(offsets[stop - 1, 1])}
            for start, stop in hit_ranges
        ],
    }

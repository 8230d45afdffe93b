"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so a large group of exact duplicates takes a single index entry.
Only ids and fingerprints are shuffled to find the groups.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, coalesce, col, count, expr, struct

from hazeline.llm.batches import iter_utf8_bytes
from hazeline.llm.gray_index import BLOCK_SIZE, find_near_duplicate_edges
from hazeline.llm.rows import (
    column,
    content_hash,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from hazeline.operators.components import connected_components
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Number of hashes processed per chunk, small enough for the per-bit counts to fit in uint16.
_HASH_CHUNK_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Text is split on ASCII whitespace with A-Z lowercased, and the words of a shingle are joined by spaces. A text with
    fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(content, shingle_words)
                for content in iter_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return simhash(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component, for each row.

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. Texts are hashed in full. Null
    and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are preserved. Grouping
    depends only on the text, so sharing an id does not connect rows, and a group with only null ids has a null
    `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    fingerprint_col = fingerprint(text_or_empty(text), shingle_words)
    rows = materialize(
        docs.select(column(key).alias("doc_id"), fingerprint_col.alias("fingerprint"))
    )
    return lookup_join(
        rows,
        _find_group_representatives(rows, col("doc_id"), max_distance, block_size),
        ["fingerprint"],
    ).select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the row's values, and
    identical rows are deduplicated.
    """
    rows = pack_rows(
        docs, doc_id=column(key), content=content_hash(docs), text=text_or_empty(text)
    )
    ids_are_unique = rows.groupBy("doc_id").count().where("count > 1").isEmpty()
    key_cols = ["doc_id"] if ids_are_unique else ["doc_id", "content"]
    fingerprints = materialize(
        rows.select(
            *key_cols, fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *key_cols)
    grouped = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, sort_key, max_distance, BLOCK_SIZE),
        ["fingerprint"],
        "inner",
    )
    flags = grouped.groupBy(key_cols).agg(
        bool_or(sort_key == col("leader")).alias("leads"), expr("count(*) AS n")
    )
    # The lookup only holds rows to drop and representatives with exact duplicates. If it is small, no text is shuffled.
    duplicates, metrics = materialize_with_metrics(
        flags.where("NOT leads OR n > 1").drop("n"), repeated="count_if(leads)"
    )
    flagged_rows = lookup_join(
        rows.drop("text"), duplicates, key_cols, null_safe=True, probe=fingerprints
    )
    deduplicated = flagged_rows.where("leads IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_rows.where("leads").dropDuplicates(key_cols)
        )
    return unpack_rows(deduplicated)


def _find_group_representatives(
    rows: DataFrame, sort_key: Column, max_distance: int, block_size: int
) -> DataFrame:
    """Map each `fingerprint` to the minimum `sort_key` in its group, as `leader`. Single-row groups are omitted."""
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        materialize(
            find_near_duplicate_edges(
                distinct.select("fingerprint"), max_distance, block_size
            )
        )
    )
    members = roots.union(
        roots.selectExpr("root AS node", "root").distinct()
    ).withColumnRenamed("node", "fingerprint")
    duplicates = materialize(
        distinct.join(members, "fingerprint", "left").where(
            "copies > 1 OR root IS NOT NULL"
        )
    )
    duplicates = duplicates.withColumn("root", coalesce("root", "fingerprint"))
    representatives = duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    return materialize(
        lookup_join(
            duplicates.select("fingerprint", "root"), representatives, ["root"]
        ).drop("root")
    )


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

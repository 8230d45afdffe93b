"""Small test corpora. All words, toxic terms, addresses and pages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
WORDS = [
    prefix + suffix
    for prefix in ("ba", "de", "ki", "lo", "mü", "na", "po", "ré")
    for suffix in "klmnprstvz"
]
TOXIC_WORDS = ["zorgwit", "blathmop", "grunkle", "snarfbag"]
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key content size score threshold rejected shard bucket slot n_bytes position positions epoch target leader "
    "fingerprint overlap contaminated spans host path paths rule verdict blob token bytes link row_no _salt a.b c`d"
).split()


def make_text(seed: int, n_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def make_toxic_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    words = make_text(seed, n_words).split()
    for toxic_word in rng.choices(TOXIC_WORDS, k=2):
        words.insert(rng.randrange(n_words), toxic_word)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", None, "web"),
    (9003, " \t\n", "en", None),
    (None, make_text(9004), "en", "web"),
    (None, make_text(9005), None, None),
    (None, None, None, None),
    (9006, make_text(9006), "de", "news"),
    (9006, make_text(9006), "de", "news"),
    (9006, make_text(9007), "de", "news"),
    (9008, make_text(9008, 120_000), "en", "books"),
    (9009, "ÉÀ Ünï 😀 \x00 TAB\tand\x0bmore words", "fr", ""),
    (-1, "One", "fr", "😀"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("tags"))


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples with nulls last, matching `tests.builders.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

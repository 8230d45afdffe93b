"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The root is a unigram model with add-one smoothing. Every other node represents a context, and its parent is that
context without its oldest word. A node stores discounted probabilities for the tokens that frequently follow it and
backs off to its parent's distribution with the remaining mass. It is retained if the two distributions diverge by more
than chance explains, or if a longer context depends on it. Each token is predicted from the longest retained suffix of
its history.

Spark counts every training token, one context length per pass. Every n-gram seen at least `min_count` times is used,
regardless of corpus size, so the tree grows with the corpus. It is stored as DataFrames, and smoothing, pruning and
scoring are all implemented as joins.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, ln, log10, when

from hazeline.llm.rows import column, text_or_empty
from hazeline.llm.sequences import TOKENS_PER_SHARD, NgramSequences
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import (
    materialize,
    rolling_table,
    scratch_scope,
    shuffle_cleanup,
)

_RETAINED = "unlisted IS NOT NULL"


@dataclass(frozen=True)
class TreeSettings:
    """Training settings. A context must gain `min_divergence` nats of log-likelihood per probability it stores."""

    max_context: int = 3
    min_count: int = 4
    discount: float = 0.75
    min_divergence: float = 1.0


class TreeLevel(NamedTuple):
    """The `retained` contexts of one length, and the n-grams one token longer (`sequences`) with their `gain`."""

    sequences: DataFrame
    retained: DataFrame


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. `vocabulary` holds each `token` and its count `n`; the empty token marks the end of a text.

    A token's probability is its root probability times one ratio per retained suffix of its history. Each n-gram
    therefore adds the same log10 `gain` wherever it occurs, made up of two terms: its backoff weight, if it is a
    retained context, and its last token's ratio relative to the backoff weight of the context that stores that token.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    n_shards: int
    levels: list[TreeLevel]

    def score(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for each row.

        Scores are log10 probabilities of the whole text: `base_score` uses only the root and `score` the full tree.
        Text is split on ASCII whitespace with A-Z lowercased, and an end-of-text token is appended. A null or empty
        text has only that token. Out-of-vocabulary words have count zero. Duplicate rows and rows with null ids are
        scored independently. Other columns are ignored, and empty input returns no rows.
        """
        rows = docs.select(
            column(key).alias("doc_id"), text_or_empty(text).alias("text")
        )
        unigrams = self.vocabulary.selectExpr(
            "*", "1D AS n_known", "log10(n + 1) AS log_counts"
        )
        with rolling_table(docs.sparkSession) as store:
            sequences = NgramSequences(rows, store, ["n_known", "log_counts", "gain"])
            for table in [unigrams, *(level.sequences for level in self.levels)]:
                sequences.advance(
                    sequences.look_up(table, self.n_shards), self.n_shards
                )
            totals = materialize(sequences.totals())
        base_score = col("log_counts") - col("n_tokens") * math.log10(
            self.n_tokens + self.n_distinct + 1
        )
        return totals.select(
            "doc_id",
            "n_tokens",
            expr("bigint(n_known) AS n_known"),
            base_score.alias("base_score"),
            (base_score + col("gain")).alias("score"),
        )


def train_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings(), *, text: str = "text"
) -> SuffixTree:
    """Train a suffix tree on the full text of every row in `docs`, including duplicates.

    Null texts are treated as empty. A model trained on empty input scores every text as zero.
    """
    texts = docs.select(lit(0).alias("doc_id"), text_or_empty(text).alias("text"))
    with shuffle_cleanup(docs.sparkSession), scratch_scope(
        docs.sparkSession
    ) as persist:
        return _grow_tree(texts, settings, persist)


def _grow_tree(
    texts: DataFrame, settings: TreeSettings, persist: Callable[[DataFrame], DataFrame]
) -> SuffixTree:
    """Build the tree from the tables stored by `persist`. The intermediate counts are not needed for scoring."""
    spark = texts.sparkSession
    is_frequent = col("n") >= settings.min_count
    tables: list[DataFrame] = []
    with rolling_table(spark) as store:
        sequences = NgramSequences(texts, store)
        n_shards = max(
            math.ceil(sequences.n_tokens / TOKENS_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )
        word_counts = counts = sequences.count(n_shards, settings.min_count)
        for _ in range(settings.max_context):
            sequences.advance(counts.replies, n_shards)
            counts = sequences.count(n_shards, settings.min_count)
            if not counts.n_rows:
                break
            tables.append(counts.table)
    root_columns = {
        "suffix": lit(None).cast("bigint"),
        "suffix_n": lit(sequences.n_tokens + word_counts.n_rows + 1),
    }
    unigrams, *higher_orders = _smooth_and_prune(
        [word_counts.table.where(is_frequent).withColumns(root_columns), *tables],
        settings,
    )
    # Most words are rare. They are never contexts and all share id -1, so exclude them from the joins.
    rare_words = word_counts.table.where(~is_frequent).withColumn("gain", lit(0.0))
    model_tables = [
        persist(table)
        for table in [
            unigrams.unionByName(rare_words, allowMissingColumns=True),
            *higher_orders,
        ]
    ]
    context_exprs = ["id AS context", "suffix AS parent", "unlisted"]
    levels = [
        TreeLevel(
            ngrams.drop("unlisted"),
            contexts.where(_RETAINED).selectExpr(*context_exprs),
        )
        for contexts, ngrams in pairwise(model_tables)
    ]
    return SuffixTree(
        model_tables[0].drop("suffix", "unlisted"),
        sequences.n_tokens,
        word_counts.n_rows,
        n_shards,
        levels,
    )


def _smooth_and_prune(
    tables: list[DataFrame], settings: TreeSettings
) -> list[DataFrame]:
    """Add `gain` to n-gram `tables` of increasing length, and the backoff weight `unlisted` to retained contexts.

    The probability of an n-gram's last token is its `weight` divided by the context's count. In the parent node, it is
    its `parent_weight` divided by the context's `suffix_n`. The longest n-grams are processed first, since they
    determine which shorter contexts are required.
    """
    pruned_tables: list[DataFrame] = []
    for length in range(len(tables), 0, -1):
        ngrams = tables[length - 1]
        if length > 1:
            ngrams = lookup_join(
                ngrams,
                tables[length - 2].selectExpr("id AS suffix", "n AS suffix_n"),
                ["suffix"],
            )
        if pruned_tables:
            ngrams = _prune_contexts(ngrams, pruned_tables[0], settings)
        else:
            ngrams = ngrams.selectExpr("*", "double(NULL) AS unlisted")
        # The parent of a single-word context is the root, which uses add-one smoothing instead of discounting.
        parent_weight = col("suffix_n") + (1 if length == 2 else -settings.discount)
        weight_columns = {
            "weight": col("n") - settings.discount,
            "parent_weight": parent_weight,
        }
        pruned_tables.insert(0, materialize(ngrams).withColumns(weight_columns))

    gain_tables = [pruned_tables[0].selectExpr("*", "coalesce(unlisted, 0) AS gain")]
    for contexts, ngrams in pairwise(pruned_tables):
        retained = contexts.where(_RETAINED).selectExpr(
            "id AS context", "log10(suffix_n / n) - unlisted AS shift"
        )
        gain_expr = "coalesce(log10(weight / parent_weight) + shift, 0) + coalesce(unlisted, 0) AS gain"
        gain_tables.append(
            lookup_join(ngrams, retained, ["context"]).selectExpr("*", gain_expr)
        )
    return [
        ngrams.drop("suffix_n", "weight", "parent_weight", "shift")
        for ngrams in gain_tables
    ]


def _prune_contexts(
    contexts: DataFrame, longer_ngrams: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Add `unlisted` to `contexts`: the log10 backoff weight if the context is retained, or null if it is pruned."""
    next_token_stats = longer_ngrams.groupBy(col("context").alias("id")).agg(
        expr("count(*) AS n_listed"),
        expr("sum(weight) AS weights"),
        expr("sum(parent_weight) AS parent_weights"),
        expr("sum(weight * ln(weight / parent_weight)) AS log_ratios"),
    )
    required_parents = (
        longer_ngrams.where(_RETAINED)
        .selectExpr("suffix AS id")
        .distinct()
        .selectExpr("id", "true AS needed")
    )
    nodes = contexts.join(next_token_stats, "id", "left").join(
        required_parents, "id", "left"
    )
    backoff_weight = expr("(1 - weights / n) / (1 - parent_weights / suffix_n)")
    # KL divergence from the parent distribution, multiplied by the context's count.
    weighted_divergence = expr("log_ratios + weights * ln(suffix_n / n)") + expr(
        "n - weights"
    ) * ln(backoff_weight)
    is_retained = (
        weighted_divergence > settings.min_divergence * col("n_listed")
    ) | col("needed")
    return nodes.select(
        *contexts.columns, when(is_retained, log10(backoff_weight)).alias("unlisted")
    )

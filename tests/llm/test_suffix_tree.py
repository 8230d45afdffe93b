import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import sequences, suffix_tree
from hazeline.llm.queries import language_model_scores
from hazeline.llm.suffix_tree import TreeSettings, train_suffix_tree
from hazeline.runtime import scratch
from tests.builders import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)

SETTINGS = TreeSettings()


def make_patterned_text(seed):
    """Generate text in which `fox` depends on the token two positions earlier, mixed with context-independent tokens."""
    phrases = ["red old fox", "big old dog", "Ah", "oh", "um", f"rare{seed}"]
    return " ".join(random.Random(seed).choices(phrases, [5, 5, 5, 5, 5, 1], k=12))


def tokens_of(text):
    return (*(text or "").encode().lower().split(), b"")


class ReferenceSuffixTree:
    """Dictionary-based reference model that predicts each token from the longest retained suffix of its context."""

    def __init__(self, texts):
        self.counts = Counter(
            tokens[start : start + length]
            for tokens in map(tokens_of, texts)
            for length in range(1, SETTINGS.max_context + 2)
            for start in range(len(tokens) - length + 1)
        )
        self.denominator = (
            sum(n + 1 for ngram, n in self.counts.items() if len(ngram) == 1) + 1
        )
        self.listed = defaultdict(dict)
        for ngram, n in self.counts.items():
            if len(ngram) > 1 and n >= SETTINGS.min_count:
                self.listed[ngram[:-1]][ngram[-1]] = (
                    n - SETTINGS.discount
                ) / self.counts[ngram[:-1]]
        self.handed_down, self.retained = {}, {()}
        for context, token_probs in sorted(
            self.listed.items(), key=lambda entry: len(entry[0])
        ):
            parent_probs = {
                token: self.probability(context[1:], token) for token in token_probs
            }
            backoff_mass = 1 - sum(token_probs.values())
            self.handed_down[context] = backoff_mass / (1 - sum(parent_probs.values()))
            divergence = sum(
                p * math.log(p / parent_probs[token])
                for token, p in token_probs.items()
            )
            divergence += backoff_mass * math.log(self.handed_down[context])
            if self.counts[context] * divergence > SETTINGS.min_divergence * len(
                token_probs
            ):
                self.retained |= {context[start:] for start in range(len(context))}

    def probability(self, context, token):
        if not context:
            return (self.counts[(token,)] + 1) / self.denominator
        return self.listed[context].get(token) or self.handed_down[
            context
        ] * self.probability(context[1:], token)

    def score(self, doc_id, text):
        tokens, log_prob = tokens_of(text), 0.0
        for position, token in enumerate(tokens):
            suffixes = (
                tokens[start:position]
                for start in range(
                    max(position - SETTINGS.max_context, 0), position + 1
                )
            )
            log_prob += math.log10(
                self.probability(
                    next(filter(self.retained.__contains__, suffixes)), token
                )
            )
        unigram_log_prob = sum(
            math.log10(self.probability((), token)) for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum((token,) in self.counts for token in tokens),
            unigram_log_prob,
            log_prob,
        )


def test_scores_match_reference_for_seen_unseen_and_edge_case_rows(spark, no_broadcast):
    train_rows = [
        (doc_id, make_patterned_text(doc_id)) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    eval_rows = train_rows + [
        (doc_id, make_patterned_text(doc_id)) for doc_id in range(200, 240)
    ]
    reference = ReferenceSuffixTree(row[1] for row in train_rows)
    assert (b"red", b"old") in reference.retained and (
        b"oh",
        b"red",
    ) not in reference.retained
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        b"unknown"
    ]
    assert sum(
        reference.probability((b"red", b"old"), token) for token in vocabulary
    ) == pytest.approx(1)

    tree = train_suffix_tree(with_conflicting_columns(documents(spark, train_rows)))
    assert (
        sum(level.retained.count() for level in tree.levels)
        == len(reference.retained) - 1
    )
    actual = collect_sorted(
        tree.score(with_conflicting_columns(documents(spark, eval_rows)))
    )
    expected = sort_rows(reference.score(*row[:2]) for row in eval_rows)
    assert [(row[:3], row[3:]) for row in actual] == [
        (row[:3], pytest.approx(row[3:], rel=1e-9)) for row in expected
    ]


def test_learns_phrase_seen_min_count_times_among_millions_of_tokens(
    spark, no_broadcast
):
    phrase = "quiet amber owl sings"
    texts = (
        ["a b c " * 14_000] * 100
        + [phrase] * SETTINGS.min_count
        + ["too rare"] * (SETTINGS.min_count - 1)
    )
    reference = ReferenceSuffixTree(texts)
    eval_rows = [(1, phrase), (2, "amber owl a b"), (3, "too rare")]

    tree = train_suffix_tree(documents(spark, enumerate(texts)))
    actual = collect_sorted(tree.score(documents(spark, eval_rows)))
    assert actual == [
        pytest.approx(reference.score(*row), rel=1e-9) for row in eval_rows
    ]
    assert actual[0][4] > actual[0][3] + 10 and actual[2][4] == actual[2][3]


def test_scores_corpus_larger_than_training_set_using_shard_replicas(
    spark, monkeypatch
):
    rows = [(doc_id, make_patterned_text(doc_id)) for doc_id in range(200)]
    reference = ReferenceSuffixTree(row[1] for row in rows[:10])
    tree = train_suffix_tree(documents(spark, rows[:10]))
    monkeypatch.setattr(sequences, "TOKENS_PER_SHARD", 100)
    actual = collect_sorted(tree.score(documents(spark, rows).repartition(5)))
    assert actual == [pytest.approx(reference.score(*row), rel=1e-9) for row in rows]


def test_training_leaves_only_model_tables_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda spark: str(tmp_path))
    tree = train_suffix_tree(
        documents(
            spark, [(doc_id, make_patterned_text(doc_id)) for doc_id in range(50)]
        )
    )
    tables = [tree.vocabulary, *(table for level in tree.levels for table in level)]
    assert len(tree.levels) == SETTINGS.max_context
    model_files = {Path(path).name for table in tables for path in table.inputFiles()}
    assert {path.name for path in tmp_path.rglob("*.parquet")} == model_files


def test_training_shuffles_keys_once_per_ngram_length(spark, monkeypatch):
    original_pieces = sequences.NgramSequences._pieces
    shard_counts = []

    def spy_pieces(self, n_shards, *, counted):
        shard_counts.append(n_shards)
        return original_pieces(self, n_shards, counted=counted)

    monkeypatch.setattr(sequences.NgramSequences, "_pieces", spy_pieces)
    # Use more shards than a one-byte ID can address, so most pieces contain a single key.
    monkeypatch.setattr(suffix_tree, "TOKENS_PER_SHARD", 4)
    rows = [(doc_id, make_patterned_text(doc_id)) for doc_id in range(60)]
    reference = ReferenceSuffixTree(row[1] for row in rows)
    tree = train_suffix_tree(documents(spark, rows).repartition(3))
    assert tree.n_shards > 256 and shard_counts == [tree.n_shards] * (
        SETTINGS.max_context + 1
    )
    assert collect_sorted(tree.score(documents(spark, rows))) == [
        pytest.approx(reference.score(*row), rel=1e-9) for row in rows
    ]


def test_keys_with_mixed_id_widths_are_decoded_and_deduplicated_together():
    blocks = [
        ([[0, 3, 1], [0, 0, 7]], [2, 1]),
        ([[3, 1 << 31, 0, 256], [0, 1 << 31, 0, 65_536]], [2, 1, 1]),
    ]
    encoded_keys = pa.concat_tables(
        pa.table(
            {
                "n_keys": n_keys,
                **sequences._encode_keys(np.array(pairs), np.array(n_keys)),
            }
        )
        for pairs, n_keys in blocks
    )
    pairs = sequences._decode_keys(encoded_keys, of_words=False)
    assert pairs.tolist() == np.hstack([block[0] for block in blocks]).tolist()
    unique_pairs, inverse_indices = sequences._unique_with_inverse(pairs)
    assert (
        unique_pairs.shape == (2, 5)
        and unique_pairs[:, inverse_indices].tolist() == pairs.tolist()
    )


def test_ids_wider_than_32_bits_do_not_collide():
    known_pairs = np.array([[1 << 40, 0, 1 << 41], [5, 5, (1 << 40) - 1]])
    query_pairs = np.array([[0, 1 << 41, 1 << 40], [5, 5, 5]])
    assert sequences._find_pair_indices(query_pairs, known_pairs).tolist() == [1, -1, 0]


def test_held_out_likelihood_exceeds_unigram_baseline(spark, medium_dir):
    held_out = language_model_scores(spark, medium_dir).where("held_out").collect()
    assert 100 < len(held_out) < 200 and any(
        row.n_known < row.n_tokens for row in held_out
    )
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert collect_sorted(tree.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert tree.score(documents(spark, [])).count() == 0

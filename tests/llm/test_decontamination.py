import re

import pytest

from hazeline.llm.decontamination import drop_contaminated, find_overlap
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark questions.
BENCHMARK_ITEMS = [
    (2, make_text(502, 30)),
    (10, make_text(502, 20)),
    (10, make_text(502, 20)),
    (3, "Which gas, São Tomé?"),
    (None, make_text(504, 15)),
    (5, "?!"),
    (6, None),
]
ROWS = [
    (
        1,
        f"{make_text(1)} {make_text(502, 30).upper().replace(' ', ' - ')} {make_text(2)}",
    ),
    (2, f"{make_text(502, 12)} interrupted"),
    (3, "😀 which GAS\nSão Tomé, which gas São Tomés and WHICH_gas_São_Tomé"),
    (4, f"{make_text(4, 200_000)} {make_text(504, 15)}"),
    (5, f"{make_text(502, 14)} which gas São Tomé"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions |= set(range(start, start + ngram_size))
                matched_ids |= {str(item_id)} - {"None"}
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 1000])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, max_pattern_bytes
):
    docs = with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS))
    result = find_overlap(
        docs,
        make_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS),
        max_pattern_bytes=max_pattern_bytes,
    )
    expected = sort_rows(
        brute_force_contamination(*row[:2]) for row in ROWS + EDGE_CASE_ROWS
    )
    assert (
        collect_sorted(result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_spans_are_offsets_into_original_text(spark):
    result = find_overlap(
        documents(spark, [ROWS[2]]),
        make_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS),
    ).first()
    assert [result.text[start:end] for start, end in result.spans] == [
        "which GAS\nSão Tomé",
        "WHICH_gas_São_Tomé",
    ]


def test_ngram_can_span_question_and_answer(spark):
    items = make_df(
        spark,
        "item_id int, question string, answer string",
        [(1, "a b c?", "D e"), (2, "x y z", None)],
    )
    result = find_overlap(
        documents(spark, [(1, "b c d; e f")]),
        items,
        item_texts=["question", "answer"],
        window=3,
    )
    assert collect_sorted(result, "n_hit", "item_ids") == [(4, ["1"])]


def test_drops_exactly_five_percent_overlap_in_one_scan_without_shuffle(spark):
    rows = [
        (n_words, f"{make_text(502, 13)} {'filler ' * (n_words - 13)}")
        for n_words in (260, 261)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, make_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS)
    )
    assert get_physical_plan(clean_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean_docs)
    assert clean_docs.collect() == docs.where("doc_id = 261").collect()


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_overlap(
            documents(spark, []), make_df(spark, BENCHMARK_ITEM_SCHEMA, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result = find_overlap(
        documents(spark, [(1, "two words")]), make_df(spark, BENCHMARK_ITEM_SCHEMA, [])
    )
    assert collect_sorted(result, "n_words", "n_hit", "contaminated") == [(2, 0, False)]

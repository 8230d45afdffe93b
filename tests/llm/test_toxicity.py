from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm.queries import toxicity_scores
from hazeline.llm.text_cnn import (
    WORDS_PER_CHUNK,
    NetworkSettings,
    hash_words,
    predict,
    train,
)
from hazeline.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    fit_toxicity_filter,
)
from hazeline.sources.tables import read_table
from tests.builders import make_df, settings, collect_sorted
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_toxic_text,
    get_physical_plan,
    make_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
NETWORK_SETTINGS = NetworkSettings(hash_buckets=1 << 14, steps=80)
SMALL_MODEL_SETTINGS = ToxicitySettings(network=NETWORK_SETTINGS)
ROWS = [
    (doc_id, make_text(doc_id) if doc_id % 4 else make_toxic_text(doc_id), "en", "web")
    for doc_id in range(200)
]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        LABELS
        + [(0, 0), (None, 1), (1, None), (2, 7), (9001, 0), (9006, 0), (123456, 1)],
    )
    return fit_toxicity_filter(
        with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_ROWS)),
        labels,
        SMALL_MODEL_SETTINGS,
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, medium_dir
):
    labels = read_table(spark, medium_dir, "labels")
    scored_df = (
        toxicity_scores(spark, medium_dir).where("held_out").join(labels, "doc_id")
    )
    flag_rate_by_label = dict(
        collect_sorted(scored_df.groupBy("toxic").avg("predicted"))
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.03


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    toxic_rows = [
        (
            1,
            f"{make_text(7, 150_000)} “{TOXIC_WORDS[0].upper()}” {TOXIC_WORDS[1]}!",
            None,
            None,
        ),
        (None, make_toxic_text(900)),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + toxic_rows))
    filtered_df = model.drop_rejected(docs)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(EDGE_CASE_ROWS)
    scores = dict(collect_sorted(model.judge(docs), "text", "score"))
    assert (
        0 < scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) <= 1
    )


def test_fit_is_independent_of_row_order_and_join_strategy(spark):
    def fit_and_score(rows, broadcast_threshold):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            docs = documents(spark, rows)
            fitted_model = fit_toxicity_filter(
                docs,
                make_df(spark, LABEL_SCHEMA, LABELS),
                replace(SMALL_MODEL_SETTINGS, sample_bytes=9000),
            )
            return [
                score
                for _, score in collect_sorted(
                    fitted_model.judge(docs), "doc_id", "score"
                )
            ]

    assert fit_and_score(ROWS, "10m") == pytest.approx(
        fit_and_score(ROWS[::-1], "-1"), abs=1e-6
    )


def test_untrained_model_rejects_nothing_and_empty_input_returns_no_rows(spark, model):
    untrained_model = fit_toxicity_filter(
        documents(spark, []), make_df(spark, LABEL_SCHEMA, []), SMALL_MODEL_SETTINGS
    )
    assert untrained_model.drop_rejected(documents(spark, ROWS)).count() == len(ROWS)
    assert model.judge(documents(spark, [])).count() == 0


def test_calibration_selects_optimal_threshold_nearest_default_per_language(spark):
    scores_by_lang = {"low": (0.105, 0.405), "high": (0.855, 0.95), None: (0.1, 1.0)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores_by_lang.items()
        for toxic, score in enumerate(pair)
    ] * 3
    scored_df = make_df(
        spark,
        "lang string, score double, toxic int",
        rows + [("rare", 0.1, 1), ("rare", 0.0, 0)],
    )
    assert collect_sorted(calibrate_thresholds(scored_df, 0.7, 3)) == [
        ("high", 0.86),
        ("low", 0.4),
        (None, 0.7),
    ]


def test_wide_conv_filters_learn_word_order_regardless_of_phrase_position():
    def make_text_with_phrase(seed, phrase):
        return f"{make_text(seed, 3)} {phrase} {make_text(-seed, 3)}"

    labels = np.arange(400) % 2
    texts = [
        make_text_with_phrase(seed, "get lost" if label else "lost get")
        for seed, label in enumerate(labels)
    ]
    network = train(
        pa.array(texts),
        labels,
        replace(NETWORK_SETTINGS, steps=300, word_dropout=0, embedding_rate=2),
    )
    chunk_boundary_text = (
        f"{make_text(1, WORDS_PER_CHUNK - 1)} get lost {make_text(2, 3)}"
    )
    scores = predict(
        network,
        pa.array(
            [
                chunk_boundary_text,
                make_text_with_phrase(900, "get lost"),
                make_text_with_phrase(900, "lost get"),
            ]
        ),
    )
    assert min(scores[:2]) > 0.7 > 0.3 > scores[2]


def test_word_hashes_ignore_case_punctuation_and_adjacent_words():
    texts = pa.array(
        [
            "Über-longwordofmanyletters",
            "",
            "«über» LONGWORDOFMANYLETTERS, longwordofmanyletterz",
        ]
    )
    word_hashes, word_counts = hash_words(texts, 1 << 20)
    assert (
        word_counts.tolist() == [2, 0, 3]
        and (word_hashes[:2] == word_hashes[2:4]).all()
    )
    assert (word_hashes[3] == word_hashes[4]).tolist() == [False, False, True]

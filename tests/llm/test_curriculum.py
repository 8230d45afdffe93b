from collections import Counter, defaultdict

import pytest

from hazeline.llm.curriculum import (
    mix,
    plan_curriculum,
    build_training_order,
    word_count,
)
from hazeline.llm.queries import source_mix
from tests.builders import make_df, settings, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_conflicting_columns,
    write_tables,
)

KNOT_SCHEMA = "source string, time double, weight double"


def make_source_docs(source, n_docs, n_words=10, first_id=0):
    return [(first_id + i, make_text(i, n_words), "en", source) for i in range(n_docs)]


def make_constant_schedule(spark, **weights):
    return make_df(
        spark,
        KNOT_SCHEMA,
        [
            (source, time, weight)
            for source, weight in weights.items()
            for time in (0, 1)
        ],
    )


def test_targets_are_capped_at_two_epochs_and_excess_is_redistributed(spark, tmp_path):
    doc_counts = {"B": 10, "a": 20, "é": 100, None: 70}
    rows = [
        row
        for i, (source, n_docs) in enumerate(doc_counts.items())
        for row in make_source_docs(source, n_docs, first_id=1000 * i)
    ]
    mixed = source_mix(spark, write_tables(tmp_path, documents=documents(spark, rows)))
    totals = mixed.groupBy("source", "source_size", "target").sum("taken")
    # Weights 5, 2, 1 and 5 split a 3,000-word budget. B and a hit their caps first, then the null source; é gets the rest.
    expected = [
        ("B", 100, 200, 200),
        ("a", 200, 400, 400),
        ("é", 1000, 1000, 1000),
        (None, 700, 1400, 1400),
    ]
    assert collect_sorted(totals) == expected


def test_totals_are_within_half_a_document_of_targets_with_edge_cases(
    spark, tmp_path, no_broadcast
):
    rows = (
        make_source_docs("web", 300, 200)
        + make_source_docs("news", 90, 900, first_id=1000)
        + EDGE_CASE_ROWS
    )
    mixed = source_mix(
        spark,
        write_tables(
            tmp_path, documents=with_conflicting_columns(documents(spark, rows))
        ),
    ).collect()
    assert Counter((row.doc_id, row.size) for row in mixed) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, *_ in rows
    )
    by_source = defaultdict(list)
    for row in mixed:
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(1.5 * sum(row.size for row in mixed))


def test_positions_follow_inverse_cdf_of_schedule(spark):
    knots = [
        ("rising", 0, 0),
        ("rising", 1, 2),
        ("late", 0, 0),
        ("late", 0.5, 0),
        ("late", 0.75, 4),
        ("late", 1, 0),
    ]
    docs = documents(
        spark,
        make_source_docs("rising", 50) + make_source_docs("late", 50, first_id=100),
    )
    training_order = build_training_order(
        plan_curriculum(docs, make_df(spark, KNOT_SCHEMA, knots), word_count())
    ).collect()
    quantiles = [(i + 0.5) / 50 for i in range(50)]
    expected_late = [
        0.5 + (q / 8) ** 0.5 if q < 0.5 else 1 - ((1 - q) / 8) ** 0.5 for q in quantiles
    ]
    assert [
        row.position for row in training_order if row.source == "rising"
    ] == pytest.approx([q**0.5 for q in quantiles])
    assert [
        row.position for row in training_order if row.source == "late"
    ] == pytest.approx(expected_late)
    assert [row.position for row in training_order] == sorted(
        row.position for row in training_order
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    rows = (
        make_source_docs("a", 200)
        + make_source_docs("b", 100, first_id=500)
        + [(None, "no id", "en", "b")] * 1100
    )

    def run_mix(n_partitions, seed=0):
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            docs = documents(spark, rows).repartition(n_partitions)
            return mix(
                docs,
                make_constant_schedule(spark, a=1, b=3),
                word_count(),
                budget_share=1.2,
                max_epochs=2,
                seed=seed,
            ).collect()

    assert run_mix(2) == run_mix(13) != run_mix(2, seed=1)


def test_mix_drops_unscheduled_sources_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            make_source_docs("a", 1) + make_source_docs("unplanned", 5, first_id=10),
        )
    )
    mixed = mix(
        docs, make_constant_schedule(spark, a=1, absent=9), word_count(), max_epochs=3
    )
    assert mixed.collect() == docs.where("source = 'a'").collect() * 3


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (2, "", "en", "web")]])
def test_samples_nothing_when_corpus_has_no_words(spark, tmp_path, rows):
    mixed = source_mix(spark, write_tables(tmp_path, documents=documents(spark, rows)))
    assert collect_sorted(mixed, "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(rows)

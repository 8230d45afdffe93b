from collections import Counter

import corpus_pipeline
from hazeline.sources.tables import read_table
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    make_text,
    with_conflicting_columns,
    write_tables,
)

CLEAN_DOCS = [
    (doc_id, make_text(doc_id), "en", f"source{doc_id % 4}") for doc_id in range(1, 150)
]
TOXIC_DOCS = [
    (doc_id, make_toxic_text(doc_id), "en", "source1") for doc_id in range(200, 260)
]
DUPLICATE_DOCS = [
    (300, make_text(1), "en", "source2"),
    (301, make_text(2).replace(" ", "\n"), "de", "source0"),
]
CONTAMINATED_DOCS = [(400, f"{make_text(400)} {make_text(777, 20)}", "en", "source3")]


def tables(spark, folder, docs):
    labels = [(row[0], 0) for row in CLEAN_DOCS[:120]] + [
        (row[0], 1) for row in TOXIC_DOCS[:50]
    ]
    return write_tables(
        folder,
        documents=docs,
        labels=make_df(spark, "doc_id bigint, toxic int", labels),
        benchmark=make_df(
            spark, "item_id bigint, text string", [(1, make_text(777, 25))]
        ),
    )


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark, tmp_path):
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_ROWS
    data_dir = tables(spark, tmp_path, with_conflicting_columns(documents(spark, rows)))
    input_docs = docs = read_table(spark, data_dir, "documents")
    id_counts = {"input": Counter(row[0] for row in rows)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes and set(
            collect_sorted(docs, "score", "size", "shard")
        ) == {("mine",) * 3}
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_sorted(docs, "doc_id")
        )
    assert id_counts["input"] - id_counts["toxicity"] == Counter(
        row[0] for row in TOXIC_DOCS
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [300, 301, 9002, 9003, None, 9006]
    )
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == Counter([400])
    assert all(
        n <= 2 * id_counts["decontamination"][doc_id]
        for doc_id, n in id_counts["source_mix"].items()
    )
    assert id_counts["source_mix"][1] == 2 and 9001 not in id_counts["source_mix"]
    assert id_counts["sharding"] == id_counts["source_mix"] and set(
        collect_sorted(docs, "shard")
    ) == {("s",)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, tables(spark, tmp_path, documents(spark, [])))
    assert result.count() == 0 and "shard" in result.columns

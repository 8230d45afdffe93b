"""Score documents for toxicity with a convolutional network and filter them by per-language thresholds.

A single task trains the network on a bounded sample of the labelled documents, with text as the only feature. The
thresholds are then calibrated on all labelled documents. Scoring and filtering are map-side, so no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from hazeline.llm.rows import column, pack_rows, text_or_empty, unpack_rows
from hazeline.llm.text_cnn import NetworkSettings, network_from_bytes, predict, train
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize
from hazeline.runtime.sizing import fits_broadcast

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings. Each class is capped at `sample_texts` distinct texts and `sample_bytes`.

    A language gets its own threshold if it has at least `min_calibration_texts` labelled texts of each class.
    """

    sample_texts: int = 4000
    sample_bytes: int = 12 << 20
    default_threshold: float = 0.7
    min_calibration_texts: int = 20
    network: NetworkSettings = NetworkSettings()


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted filter: the broadcast serialized network and the `threshold` of each calibrated `lang`."""

    parameters: Broadcast
    thresholds: DataFrame
    default_threshold: float

    def judge(
        self, docs: DataFrame, *, text: str = "text", lang: str = "lang"
    ) -> DataFrame:
        """Add a `score` from 0 to 1, the language's `threshold`, and `rejected` (`score >= threshold`) to every row.

        The score depends only on the full text. Null or empty text gets the minimum score. Null is treated as its own
        language, and uncalibrated languages use the default threshold. Rows are scored independently, so duplicates
        and null ids have no effect, and empty input returns no rows. The three output columns overwrite input columns
        of the same name; all others pass through.
        """
        return unpack_rows(
            self._judged(docs, text, lang), "score", "threshold", "rejected"
        )

    def drop_rejected(
        self, docs: DataFrame, *, text: str = "text", lang: str = "lang"
    ) -> DataFrame:
        """Return the rows that `judge` does not reject, with all their columns unchanged."""
        # With a plain negation, the optimizer would infer an IS NOT NULL filter that scores each text a second time.
        return unpack_rows(
            self._judged(docs, text, lang).where("NOT coalesce(rejected, false)")
        )

    def _judged(self, docs: DataFrame, text: str, lang: str) -> DataFrame:
        scored = pack_rows(
            docs,
            lang=column(lang).cast("string"),
            score=_score_toxicity(self.parameters, text_or_empty(text)),
        )
        threshold = coalesce("threshold", lit(self.default_threshold))
        joined = lookup_join(scored, self.thresholds, ["lang"], null_safe=True)
        return joined.withColumns(
            {"threshold": threshold, "rejected": col("score") >= threshold}
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    label: str = "toxic",
) -> ToxicityFilter:
    """Fit a filter on the documents whose `key` has a `label` of 0 or 1 in `labels`.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. With no toxic examples nothing
    is rejected; with only toxic examples everything is. The result does not depend on row order.
    """
    doc_labels = labels.select(
        column(key).alias("doc_id"), column(label).cast("int").alias("toxic")
    )
    valid_labels = doc_labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    normalized_docs = docs.select(
        column(key).alias("doc_id"),
        column(lang).cast("string").alias("lang"),
        text_or_empty(text).alias("text"),
    )
    sample = _sample_training_texts(normalized_docs, doc_labels, settings).repartition(
        1
    )
    model_rows = sample.mapInArrow(
        partial(_fit_network, settings=settings.network), "archive binary"
    ).collect()
    archive = (
        model_rows[0].archive
        if model_rows
        else train(pa.array([]), np.array([]), settings.network).to_bytes()
    )
    broadcast_params = docs.sparkSession.sparkContext.broadcast(archive)
    scored = _join_labels(
        normalized_docs,
        doc_labels,
        lang=col("lang"),
        score=_score_toxicity(broadcast_params, col("text")),
    )
    thresholds = calibrate_thresholds(
        scored, settings.default_threshold, settings.min_calibration_texts
    )
    return ToxicityFilter(
        broadcast_params, materialize(thresholds), settings.default_threshold
    )


def calibrate_thresholds(
    scored: DataFrame, default: float, min_texts: int
) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each language, breaking ties by distance to `default`.

    `scored` has `lang`, `score` and `toxic`. Scores are binned first, which bounds the row count per language.
    """
    score_bin = expr(
        f"least(int(score * {THRESHOLD_STEPS}), {THRESHOLD_STEPS - 1}) AS step"
    )
    histogram = scored.groupBy("lang", score_bin).agg(
        expr("sum(toxic) AS n_toxic"), expr("sum(1 - toxic) AS n_clean")
    )
    candidates = histogram.withColumn(
        "cut", expr(f"explode(sequence(1, {THRESHOLD_STEPS - 1}))")
    )
    metrics = candidates.groupBy(
        "lang", (col("cut") / THRESHOLD_STEPS).alias("threshold")
    ).agg(
        expr("least(sum(n_toxic), sum(n_clean)) AS rarer_class"),
        expr("sum(IF(step >= cut, n_toxic, 0)) AS caught"),
        expr("sum(IF(step >= cut, n_clean, n_toxic)) AS mistakes"),
    )
    f1 = expr("try_divide(2 * caught, 2 * caught + mistakes)")
    rank_window = Window.partitionBy("lang").orderBy(
        f1.desc(), F.abs(col("threshold") - default), "threshold"
    )
    ranked = metrics.where(col("rarer_class") >= min_texts).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where("rank = 1").select("lang", "threshold")


def _join_labels(docs: DataFrame, labels: DataFrame, **derived: Column) -> DataFrame:
    """Return labelled documents with `toxic` and the `derived` columns, which are computed before any shuffle."""
    columns = [value.alias(name) for name, value in derived.items()]
    if fits_broadcast(labels):
        return lookup_join(docs, labels, ["doc_id"], "inner").select(
            "doc_id", *columns, "toxic"
        )
    return lookup_join(
        docs.select("doc_id", *columns), labels, ["doc_id"], "inner", probe=docs
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample each class's distinct texts with the lowest hashes, applying the size limits before fetching any text."""
    digest = xxhash64("text")
    text_metadata = _join_labels(
        docs, labels, digest=digest, n_bytes=octet_length("text")
    )
    candidates = materialize(
        text_metadata.where(col("n_bytes") <= settings.sample_bytes)
        .groupBy("digest", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    clean, toxic = (
        candidates.where(col("toxic") == label)
        .orderBy("digest")
        .limit(settings.sample_texts)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("toxic").orderBy("digest")
    )
    sample_keys = (
        clean.union(toxic)
        .withColumn("so_far", cumulative_bytes)
        .where(col("so_far") <= settings.sample_bytes)
    )
    sampled_docs = docs.withColumn("digest", digest).join(
        broadcast(sample_keys), ["doc_id", "digest"]
    )
    return sampled_docs.dropDuplicates(["digest"]).select(
        "digest", make_valid_utf8("text").alias("text"), "toxic"
    )


def _fit_network(
    batches: Iterator[pa.RecordBatch], settings: NetworkSettings
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        sample = pa.Table.from_batches(batches).sort_by("digest")
        network = train(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy(), settings
        )
        yield pa.record_batch({"archive": [network.to_bytes()]})


def _score_toxicity(broadcast_params: Broadcast, text: Column) -> Column:
    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = network_from_bytes(broadcast_params.value)
        for texts in batches:
            yield pa.array(predict(network, texts))

    return toxicity(make_valid_utf8(text))

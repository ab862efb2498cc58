"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

The network is trained on a bounded sample of labelled texts and broadcast. A single pass then
predicts each document's logit and language from its text alone. Thresholds are calibrated on the
logits of all labelled documents. The score is the sigmoid of the logit minus the threshold, so 0.5
is the decision boundary in every language. No text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from ordermart.llm.cluster import map_batches, materialize
from ordermart.llm.columns import select_id_and_text, coalesce_empty
from ordermart.llm.convolution import Architecture, TextNetwork, fit_network
from ordermart.llm.language_id import CharNgramHasher, LanguageModel, fit_language_model
from ordermart.operators.joins import balanced_join
from ordermart.storage.scratch import scratch_scope

# The logit histogram has this many bins on each side of zero; outliers go in the outermost bins.
_BINS, _BIN_WIDTH = 400, 0.05
_MIN_DOCS_PER_LABEL = 10


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample. Full texts are sampled by the hash of their id."""

    docs_per_label: int = 3_000
    total_bytes: int = 24 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, a language identification model and per-language logit thresholds."""

    network: TextNetwork
    languages: LanguageModel
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.0


def _clean_labels(labels: DataFrame) -> DataFrame:
    toxic = col("toxic").cast("int")
    valid_labels = labels.select(col("doc_id").cast("bigint"), toxic).dropna()
    return valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Sample up to ``docs_per_label`` texts per label, with the id hash ``draw`` as a sort key."""
    matched_labels = balanced_join(
        labels, select_id_and_text(docs).select("doc_id").distinct(), ["doc_id"]
    )
    hashed_labels = materialize(
        matched_labels.withColumn("draw", xxhash64("doc_id")), "labels"
    )
    clean_sample, toxic_sample = (
        hashed_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(sampling.docs_per_label)
        for label in (0, 1)
    )
    lang = col("lang") if "lang" in docs.columns else lit(None)
    example = struct(coalesce_empty().alias("text"), lang.cast("string").alias("lang"))
    return (
        docs.select("doc_id", example.alias("example"))
        .join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.max("example").alias("example"))
        .select("draw", "toxic", "example.*")
    )


def _fit_uncalibrated(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig,
    architecture: Architecture,
) -> ToxicityModel:
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, sampling), "examples")
        size = octet_length("text").alias("size")
        train_examples = examples.filter(size <= sampling.total_bytes)
        sizes = train_examples.select("draw", size).toArrow().sort_by("draw")
        over_budget_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > sampling.total_bytes
        ]
        if len(over_budget_keys):
            train_examples = train_examples.filter(
                col("draw") < int(over_budget_keys[0])
            )
        train_table = train_examples.toArrow().sort_by("draw")
        texts = train_table["text"].combine_chunks()
        targets = train_table["toxic"].to_numpy()
        language_model = fit_language_model(
            examples, CharNgramHasher(longest=2, bits=15)
        )
    return ToxicityModel(fit_network(texts, targets, architecture), language_model)


def _predict_logits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, _ = broadcast_model.value.languages.predict(batch["text"])
            logits = broadcast_model.value.network.logits(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "logit": logits}
            )

    return map_batches(
        select_id_and_text(docs),
        predict_batches,
        "doc_id bigint, lang_pred string, logit double",
    )


def best_threshold(histogram: np.ndarray, default: float) -> float:
    """Return the logit threshold with the fewest misclassifications, given counts by label and bin.

    Ties are broken by taking the middle threshold, which leaves the widest margin. Falls back to
    ``default`` if either label has too few documents.
    """
    if histogram.sum(axis=1).min() < _MIN_DOCS_PER_LABEL:
        return default
    clean_below, toxic_below = np.cumsum(histogram, axis=1) - histogram
    errors = toxic_below - clean_below
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] - _BINS) * _BIN_WIDTH


def _calibrate(
    model: ToxicityModel, logits: DataFrame, labels: DataFrame
) -> ToxicityModel:
    logit_bin = least(
        greatest(floor(col("logit") / _BIN_WIDTH), lit(-_BINS)), lit(_BINS)
    )
    bin_counts = (
        balanced_join(logits, labels, ["doc_id"])
        .groupBy("lang_pred", "toxic", logit_bin)
        .count()
    )
    histograms: dict[str, np.ndarray] = {}
    empty_histogram = np.zeros((2, 2 * _BINS + 1), dtype=np.int64)
    for language, label, bin_index, count in bin_counts.collect():
        histograms.setdefault(language, np.zeros_like(empty_histogram))[
            label, bin_index + _BINS
        ] = count
    default = best_threshold(sum(histograms.values(), empty_histogram), 0.0)
    thresholds = {
        lang: best_threshold(counts, default) for lang, counts in histograms.items()
    }
    return replace(model, thresholds=thresholds, default_threshold=default)


def _language_threshold(model: ToxicityModel) -> Column:
    cases = (
        when(col("lang_pred") == lang, threshold)
        for lang, threshold in model.thresholds.items()
    )
    return coalesce(*cases, lit(model.default_threshold))


def _logits_to_scores(logits: DataFrame, model: ToxicityModel) -> DataFrame:
    score = 1 / (1 + exp(_language_threshold(model) - col("logit")))
    predicted = (score >= 0.5).cast("int")
    return logits.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "lang_pred"
    )


def fit_and_score(
    docs: DataFrame,
    labels: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    architecture: Architecture = Architecture(),
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model on ``labels`` (``doc_id``, ``toxic``) and return it with the scores for ``docs``.

    The scores match the output of ``score_toxicity``. Null labels and labels with no matching
    document are ignored, and a document with conflicting labels is treated as toxic. The optional
    ``lang`` column of the sampled documents is used only to train language identification. Unless
    both classes are present, every text gets the same score: above 0.5 if all labels are toxic, and
    below 0.5 otherwise.
    """
    labels = _clean_labels(labels)
    model = _fit_uncalibrated(docs, labels, sampling, architecture)
    logits = materialize(_predict_logits(docs, model), "logits")
    model = _calibrate(model, logits, labels)
    return model, _logits_to_scores(logits, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``lang_pred``.

    Texts are never truncated. There is one output row per input row, including duplicates and null
    ids. A null or empty text activates no convolution filter and gets the zero-activation score.
    """
    return _logits_to_scores(_predict_logits(docs, model), model)

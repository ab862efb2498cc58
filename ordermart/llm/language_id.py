"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text: each task computes partial counts, which Spark
then aggregates. The log-probability matrix has one row per language and one column per hash bucket,
regardless of corpus size. It is broadcast, and each batch of texts is scored by multiplying the
batch's sparse count matrix with it.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ordermart.functions.columns import ColumnOrName
from ordermart.llm.cluster import map_batches, prepare_workers
from ordermart.llm.columns import coalesce_empty
from ordermart.llm.texts import SLICE_ROWS, split_batches, text_slices

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

# Odd multipliers: the 32-bit golden ratio and the FNV prime.
_SPREAD = np.uint32(0x9E3779B1)
_STEP = np.uint32(0x01000193)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hash lowercased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 17

    def __post_init__(self):
        if SLICE_ROWS << self.bits >= 1 << 32:
            raise ValueError("a row number and a bucket must fit in 32 bits together")

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count n-grams in a slice of texts, returning CSR row offsets, buckets and counts.

        Texts are padded with spaces so that every row has at least one entry.
        """
        padding = " " * (self.longest - 1)
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = [f" {text.decode(errors='replace').lower()}{padding}" for text in raw]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer(
            ("".join(padded) + padding).encode("utf-32-le"), dtype=np.uint32
        )

        # N-grams starting in trailing padding can span two texts, so assign them to a sentinel row.
        row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << self.bits
        rows = np.repeat(row_keys[:-1], lengths)
        rows[(np.cumsum(lengths)[:, None] - np.arange(1, self.longest)).ravel()] = (
            row_keys[-1]
        )

        keys = np.empty((self.longest, len(rows)), dtype=np.uint32)
        hashes = np.full(len(rows), _STEP)
        for offset, ngram_keys in enumerate(keys):
            hashes ^= code_points[offset : offset + len(rows)]
            hashes *= _SPREAD
            np.right_shift(hashes, 32 - self.bits, out=ngram_keys)
            ngram_keys |= rows
        keys = keys.ravel()
        keys.sort()
        run_starts = np.flatnonzero(
            np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        )
        unique_keys = keys[run_starts[:-1]]
        indptr = np.searchsorted(unique_keys, row_keys)
        buckets = (unique_keys[: indptr[-1]] & ((1 << self.bits) - 1)).astype(np.intp)
        return indptr, buckets, np.diff(run_starts)[: indptr[-1]]


@dataclass(frozen=True)
class LanguageModel:
    """Log-priors and per-bucket log-probabilities for ``languages``, sorted by code point."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def _posteriors(self, texts: pa.Array) -> np.ndarray:
        indptr, buckets, counts = self.grams.count(texts)
        # Each character appears in n-grams of every length, so normalize by the number of lengths.
        weights = counts / self.grams.longest
        log_likelihoods = [
            np.add.reduceat(row[buckets] * weights, indptr[:-1])
            for row in self.log_probabilities
        ]
        scores = np.column_stack(log_likelihoods) + self.log_priors
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language (first on a tie) and its posterior probability."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            for rows in text_slices(texts):
                posteriors = self._posteriors(texts[rows])
                label_ids[rows], scores[rows] = posteriors.argmax(
                    axis=1
                ), posteriors.max(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_undetermined = ~has_letter.to_numpy(zero_copy_only=False)
        label_ids[is_undetermined], scores[is_undetermined] = len(self.languages), 0.0
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids), scores


def _bucket_counts(
    examples: DataFrame, languages: list[str], hasher: CharNgramHasher
) -> DataFrame:
    """Return the ``total`` for each nonzero ``cell`` of the flattened language-by-bucket matrix."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << hasher.bits, dtype=np.int64))
        for batch in split_batches(batches):
            indptr, buckets, counts = hasher.count(batch["text"])
            for row, language in enumerate(batch["lang"].to_pylist()):
                row_slice = slice(indptr[row], indptr[row + 1])
                totals[language][buckets[row_slice]] += counts[row_slice]
        for language, total in totals.items():
            nonzero_buckets = np.flatnonzero(total)
            cells = (languages.index(language) << hasher.bits) + nonzero_buckets
            yield pa.record_batch({"cell": cells, "total": total[nonzero_buckets]})

    partial_counts = map_batches(examples, count_partition, "cell bigint, total bigint")
    return partial_counts.groupBy("cell").agg(F.sum("total").alias("total"))


def fit_language_model(
    docs: DataFrame,
    hasher: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the full ``text`` and ``lang`` label of every row where both are non-null.

    Duplicate rows are all counted. With no training rows, the model has no languages.
    Raises ``ValueError`` if the number of languages would make it exceed ``MAX_MODEL_BYTES``.
    """
    examples = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    max_languages = MAX_MODEL_BYTES // (4 << hasher.bits)
    doc_counts = dict(examples.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages: use fewer buckets")
    languages = sorted(doc_counts)

    cells = _bucket_counts(examples, languages, hasher).toArrow()
    counts = np.full((len(languages), 1 << hasher.bits), smoothing, dtype=np.float32)
    counts.ravel()[cells["cell"].to_numpy()] += cells["total"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    priors = np.array(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(hasher, tuple(languages), np.log(priors), np.log(counts))


def predict_language(
    spark: SparkSession, model: LanguageModel, text: ColumnOrName = "text"
) -> Column:
    """Return a struct column with the predicted language ``lang_pred`` and a ``score`` in [0, 1]."""
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        labels, scores = broadcast_model.value.predict(texts)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return predict_udf(coalesce_empty(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each full text, without a shuffle.

    Produces one row per input row, including duplicates and null ids. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages.
    """
    prediction = predict_language(docs.sparkSession, model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all of the model's languages. Texts that are null or have no letters
    are always dropped. A model with no languages cannot classify, so it keeps all other rows.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model)
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = (prediction["score"] >= min_score) & (prediction["score"] > 0)
    return docs.filter(prediction["lang_pred"].isin(allowed_languages) & is_confident)

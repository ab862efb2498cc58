"""Tests for the toxicity classifier, using made-up words in place of real insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import toxicity
from ordermart.llm.convolution import Architecture, fit_network
from ordermart.llm.toxicity import (
    SamplingConfig,
    best_threshold,
    fit_and_score,
    score_toxicity,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)

SMALL_ARCHITECTURE = Architecture(bucket_bits=18)
SYLLABLES = {"aa": "ka lo mi ne pu", "bb": "sch ung ei ö ß"}
INSULTS = {"aa": ["blorg", "snarp"], "bb": ["quixzen", "quixzer", "quixzes"]}


def example(n):
    language = "aa" if n % 2 else "bb"
    is_toxic = n % 3 == 0
    rng = random.Random(n)
    words = generate_text(n, rng.randint(5, 80), SYLLABLES[language]).split()
    if is_toxic:
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[language]))
    return n, " ".join(words), language


def labels(spark, rows):
    return with_clashing_columns(
        table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    )


@pytest.fixture(scope="module")
def fitted(spark):
    docs = with_clashing_columns(documents(spark, map(example, range(400)), "lang"))
    label_rows = [(n, int(n % 3 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_and_score(
        docs, labels(spark, label_rows), architecture=SMALL_ARCHITECTURE
    )


def test_classifies_held_out_texts_with_per_language_thresholds(fitted):
    model, scores_df = fitted
    assert model.thresholds.keys() == SYLLABLES.keys()
    held_out = collect_tuples(
        scores_df.filter("doc_id >= 300"), "doc_id", "predicted", "lang_pred"
    )
    assert held_out == [(n, int(n % 3 == 0), example(n)[2]) for n in range(300, 400)]


def test_edge_case_rows_and_insult_at_end_of_long_text(spark, fitted):
    long_text = generate_text(1, 100_000, SYLLABLES["aa"])
    rows = [
        (None, "kalo BLORG!"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} snarp"),
    ]
    rows += [(5, "schei quixzung")] * 2
    scored_rows = collect_tuples(
        score_toxicity(with_clashing_columns(documents(spark, rows)), fitted[0])
    )
    assert [row[2] for row in scored_rows] == [1, 0, 0, 0, 1, 1, 1]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in scored_rows
    )
    assert scored_rows[1][1] == scored_rows[2][1]


def test_wide_filters_learn_word_order():
    bigrams = ["dull you", "you dull"]
    texts = pa.array(
        [
            f"{generate_text(n, 3)} {bigrams[n % 2]} {generate_text(-n, 3)}"
            for n in range(600)
        ]
    )
    true_labels = np.arange(600) % 2
    network = fit_network(
        texts[:500], true_labels[:500], Architecture(bucket_bits=16, min_steps=800)
    )
    assert np.mean((network.logits(texts[500:]) > 0) == true_labels[500:]) > 0.95


def test_logits_are_independent_of_batch(fitted):
    texts = pa.array([example(n)[1] for n in range(20)] + ["", None])
    unbatched_logits = [
        fitted[0].network.logits(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert fitted[0].network.logits(texts) == pytest.approx(unbatched_logits, abs=1e-5)


def test_threshold_is_midpoint_between_classes_given_enough_samples():
    histogram = np.zeros((2, 801), dtype=np.int64)
    histogram[0, 419], histogram[1, 460] = 50, 50
    assert best_threshold(histogram, default=-7) == pytest.approx(2)
    histogram[1, 460] = 3
    assert best_threshold(histogram, default=-7) == -7


def test_training_sample_respects_per_class_and_byte_limits(spark, monkeypatch):
    sample_stats = []

    def fit_network_spy(texts, toxic, architecture):
        sample_stats.append(
            (
                np.bincount(toxic).max(),
                sum(len(text.as_py().encode()) for text in texts),
            )
        )
        return fit_network(texts, toxic, architecture)

    monkeypatch.setattr(toxicity, "fit_network", fit_network_spy)
    docs = documents(spark, [example(n)[:2] for n in range(200)])
    labels_df = labels(spark, [(n, int(n % 3 == 0)) for n in range(200)])
    _, scores_df = fit_and_score(
        docs, labels_df, SamplingConfig(20, 9_000), SMALL_ARCHITECTURE
    )
    assert sample_stats[0][0] <= 20 and 8_000 < sample_stats[0][1] <= 9_000
    assert scores_df.count() == 200


@pytest.mark.parametrize(("known", "predicted"), [([], 0), ([(1, 1)], 1)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, predicted):
    docs = documents(spark, [(1, "kalo"), (2, "blorg")])
    _, scores_df = fit_and_score(
        docs, labels(spark, known), architecture=SMALL_ARCHITECTURE
    )
    assert [row[1] for row in set(collect_tuples(scores_df, "score", "predicted"))] == [
        predicted
    ]


def test_empty_table(spark):
    _, scores_df = fit_and_score(
        documents(spark, []), labels(spark, [(1, 1)]), architecture=SMALL_ARCHITECTURE
    )
    assert collect_tuples(scores_df) == []

"""Tests for language identification, checked against a pure-Python naive Bayes reference."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from ordermart.llm import language_id
from ordermart.llm.language_id import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    documents,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

SYLLABLES = {"aa": "ka lo mi ne pu", "bb": "sch ung ei ö ß", "cc": "да ни ко ра"}


def grams(text):
    padded = f" {text.lower()}  "
    return Counter(
        padded[start : start + n] for start in range(len(text) + 1) for n in (1, 2, 3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [(90, None, "dd"), (91, "without a language", None)]
    return fit_language_model(with_clashing_columns(documents(spark, rows, "lang")))


def test_ngram_counts_are_independent_of_batch():
    texts = ["Abab ab", "", "é🙂", "b"]
    offsets, _, counts = CharNgramHasher().count(pa.array(texts))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert sorted(counts[start:stop]) == sorted(grams(text).values())


def test_scores_match_naive_bayes_posterior(spark):
    texts_by_lang = {"x": ["abab", "aab"], "y": ["abba b"]}
    rows = [(0, text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    fitted_model = fit_language_model(documents(spark, rows, "lang"), smoothing=0.5)

    def compute_unnormalized_posterior(lang):
        ngram_counts = sum(map(grams, texts_by_lang[lang]), Counter())
        total = ngram_counts.total() + 0.5 * 2**fitted_model.grams.bits
        likelihoods = (
            ((ngram_counts[ngram] + 0.5) / total) ** (n / 3)
            for ngram, n in grams("ab").items()
        )
        return len(texts_by_lang[lang]) * math.prod(likelihoods)

    languages, scores = fitted_model.predict(pa.array(["ab"]))
    assert languages.to_pylist() == ["x"]
    assert scores[0] == pytest.approx(
        compute_unnormalized_posterior("x")
        / sum(map(compute_unnormalized_posterior, texts_by_lang)),
        rel=1e-4,
    )


def test_unseen_texts_and_edge_case_rows(spark, model):
    mixed_text = f"{generate_text(1, 2_000, SYLLABLES['aa'])} {generate_text(2, 80_000, SYLLABLES['cc'])}"
    rows = [
        (None, "Kalo"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "SCHÖß"),
        (4, "SCHÖß"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (5, mixed_text)]))
    predictions = collect_tuples(identify_languages(docs, model))
    assert model.languages == ("aa", "bb", "cc")
    assert [(doc_id, lang, round(score)) for doc_id, lang, score in predictions] == [
        *[(None, "aa", 1), (1, "und", 0), (2, "und", 0), (3, "und", 0)],
        *[(4, "bb", 1), (4, "bb", 1), (5, "cc", 1)],
    ]
    filtered_df = filter_by_language(docs, model, languages=["aa", "bb"])
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id") == [(None,), (4,), (4,)]


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], "lang")
    fitted_model = fit_language_model(docs)
    assert collect_tuples(identify_languages(docs, fitted_model)) == [
        (1, "yy", 0.5),
        (2, "yy", 0.5),
    ]
    assert collect_tuples(filter_by_language(docs, fitted_model, min_score=0.6)) == []


def test_empty_table(spark, model):
    empty_df = documents(spark, [], "lang")
    docs = documents(spark, [(1, "text"), (2, "123")])
    assert collect_tuples(identify_languages(empty_df, model)) == []
    empty_model = fit_language_model(empty_df)
    assert collect_tuples(identify_languages(docs, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_tuples(filter_by_language(docs, empty_model)) == [(1, "text")]


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 1 << 20)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(documents(spark, [(1, "a", lang) for lang in "xyz"], "lang"))

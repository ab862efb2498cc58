"""Tests for the predefined corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ordermart.definitions import definition
from ordermart.llm import queries
from ordermart.llm.pieces import read_tokenizer
from tests.llm.corpora import documents, sort_rows, split_words, collect_tuples
from tests.llm.test_neighbours import brute_force


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def docs(sample):
    return pd.read_parquet(f"{sample}/documents.parquet").sort_values("doc_id")


@pytest.fixture(scope="module")
def token_ids(docs):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in docs.text.fillna("")
    ]


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "similar_documents", "repeated_lines", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, sample, name):
    result_df = getattr(queries, name)(spark, sample)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create(table_name)
        expected = connection.sql(definition(name))
        assert result_df.columns == expected.columns
        assert collect_tuples(result_df) == sort_rows(expected.fetchall())


def test_token_counts(spark, sample, docs, token_ids):
    counts_df = queries.document_token_counts(spark, sample)
    expected = [
        (doc_id, len(ids), len(ids) > 1024)
        for doc_id, ids in zip(docs.doc_id, token_ids)
    ]
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "over_limit") == expected


def test_stored_token_ids(spark, sample, docs, token_ids):
    expected, offset = [], 0
    for doc_id, ids in zip(docs.doc_id, token_ids):
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")), 1)
        )
        offset += len(ids) + 1
    assert collect_tuples(queries.stored_token_ids(spark, sample)) == expected


def test_source_mix(spark, sample, docs):
    mix = docs.merge(
        queries.source_mix(spark, sample).toPandas(), on="doc_id", validate="1:1"
    )
    assert mix["size"].tolist() == [len(split_words(text)) for text in docs.text]
    assert (mix.taken <= 2 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False)
    targets = by_source.target.first()
    assert targets.sum() == pytest.approx(1.5 * mix["size"].sum())
    max_stddev = by_source["size"].agg(lambda sizes: np.linalg.norm(sizes) / 2)
    assert ((by_source.taken.sum() - targets).abs() <= 4 * max_stddev).all()


def test_source_mix_counts_rows_with_duplicate_or_null_ids_separately(spark, tmp_path):
    # The small source has the largest weight, so each of its rows is sampled exactly twice.
    small_source_rows = [
        (1, "ka lo", "a"),
        (1, "ka lo", "a"),
        (None, "mi ne pu", "a"),
        (2, None, "a"),
    ]
    input_df = documents(spark, [*small_source_rows, (3, "ra " * 100, "b")], "source")
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    mix_df = queries.source_mix(spark, str(tmp_path)).where("source_size = 7")
    assert collect_tuples(mix_df, "doc_id", "size", "taken") == [
        (None, 3, 6),
        (1, 2, 4),
        (1, 2, 4),
        (2, 0, 0),
    ]


def test_language_accuracy_on_held_out_documents(spark, sample, docs):
    predictions = docs.merge(
        queries.document_languages(spark, sample).toPandas(), on="doc_id"
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97


def test_toxicity_error_rates_on_held_out_documents(spark, data_dir):
    scores = (
        queries.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").toPandas()
    )
    labelled_scores = scores.merge(
        pd.read_parquet(f"{data_dir}/sf0.1/labels.parquet"), on="doc_id"
    )
    assert all(zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id)
    assert labelled_scores.predicted[labelled_scores.toxic == 1].mean() > 0.85
    assert labelled_scores.predicted[labelled_scores.toxic == 0].mean() < 0.01


def test_neighbour_search_recall(spark, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/sf0.1/embeddings.parquet").sort_values(
        "vec_id"
    )
    ids = embeddings.vec_id.to_numpy()
    expected = brute_force(
        np.stack(embeddings.embedding), np.flatnonzero(ids % 20 == 0), 20
    )
    neighbours_df = queries.embedding_neighbours(spark, f"{data_dir}/sf0.1")
    pairs = set(collect_tuples(neighbours_df, "query_id", "vec_id", "score"))
    assert len(pairs) == len(expected)
    is_retrieved = [
        (ids[query_idx], ids[vec_idx], score) in pairs
        for query_idx, _, vec_idx, score in expected
    ]
    assert np.mean(is_retrieved) >= 0.9

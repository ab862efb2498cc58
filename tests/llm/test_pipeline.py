"""End-to-end tests for the corpus pipeline, on a corpus that exercises all five stages."""

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ordermart.llm.cluster import materialize
from ordermart.llm.pieces import read_tokenizer
from ordermart.llm.token_store import TokenStore
from tests.llm.corpora import (
    documents,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(99, 15)


@pytest.fixture
def location(spark, tmp_path):
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, location):
    rows = [
        *[
            (1, generate_text(1, 200), "aa", "web"),
            (2, generate_text(1, 200) + " more", "aa", "web"),
        ],
        *[(3, None, "aa", "web"), (4, "", None, None), (5, "404 !!!", "aa", "web")],
        *[
            (6, f"{generate_text(6, 50)} {BENCHMARK_ITEM}", "aa", "web"),
            (7, generate_text(7, 40), None, None),
        ],
        *[(8, generate_text(8, 30), "aa", "books")] * 2,
        *[
            (9, generate_text(9, 50_000), "aa", "long"),
            (None, generate_text(10, 20), "aa", "books"),
        ],
    ]
    docs = with_clashing_columns(documents(spark, rows, "lang", "source"))
    id_counts_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, location), name)
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        )

    assert id_counts_by_stage["language_id"] == Counter([1, 2, 6, 7, 8, 8, 9, None])
    assert id_counts_by_stage["near_duplicates"] == Counter([1, 6, 7, 8, 9, None])
    assert id_counts_by_stage["decontamination"] == Counter([1, 7, 8, 9, None])
    assert id_counts_by_stage["token_store"] == id_counts_by_stage["source_mix"]
    assert id_counts_by_stage["source_mix"].pop(9) in (1, 2)
    assert id_counts_by_stage["source_mix"] == Counter([1, 7, 8, None] * 2)


def test_run_writes_retained_documents_to_token_store(spark, location):
    rows = [
        (1, "kalo mine", "aa", "a"),
        (2, "Kalo  mine", "aa", "a"),
        (3, generate_text(3, 99), "aa", "b"),
    ]
    documents(spark, rows, "lang", "source").write.parquet(
        f"{location}/documents.parquet"
    )
    output_df = corpus_pipeline.run(spark, location, f"{location}/tokens")
    store = TokenStore.open(f"{location}/tokens")
    tokenizer = Tokenizer.from_str(read_tokenizer())
    keys = collect_tuples(output_df, "doc_id", "copy")
    assert keys[:3] == [(1, 1), (1, 2), (3, 1)]
    for doc_id, copy in keys:
        assert (
            tokenizer.decode(store.get(doc_id, copy)[:-1].tolist())
            == rows[doc_id - 1][1]
        )


def test_empty_table(spark, location):
    documents(spark, [], "lang", "source").write.parquet(
        f"{location}/documents.parquet"
    )
    assert collect_tuples(corpus_pipeline.run(spark, location)) == []

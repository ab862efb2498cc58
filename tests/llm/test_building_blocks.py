"""Tests for hashing, sketches and salted joins."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from ordermart.llm.cluster import salted_join, materialize, stores_only_result
from ordermart.llm.sketches import HashCounts, DuplicateBloomFilter, sketch_corpus
from ordermart.llm.texts import Words, rolling_hash, mix64, text_slices
from ordermart.storage import files
from tests.llm.corpora import (
    documents,
    generate_text,
    split_words,
    table,
    collect_tuples,
)

TEXTS = st.lists(st.none() | st.text(" \t\n\x0b\x00\xa0abé", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_words_and_hashes_match_only_for_equal_words(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        bytes(words.data[i : i + n]).decode() for i, n in zip(words.starts, words.sizes)
    ]
    assert tokens == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_rolling_hash_depends_only_on_window_contents_and_order():
    window_hashes = rolling_hash(Words(pa.array(["a b c x a b c b a c"])).hashes(), 3)
    assert window_hashes[0] == window_hashes[4]
    assert len(set(window_hashes.tolist())) == len(window_hashes) - 1


def test_text_slices_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * 50, None, "y" * 500, "", "z" * 70, "z" * 70])
    assert [(part.start, part.stop) for part in text_slices(texts, 100)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert list(text_slices(texts[:0])) == []


def test_bloom_filter_detects_duplicates_within_and_across_tasks_with_few_false_positives():
    hashes = mix64(np.arange(30_000, dtype=np.uint64))
    left = DuplicateBloomFilter(30_000)
    right = DuplicateBloomFilter(30_000)
    left.add(np.concatenate([hashes[:15_000], hashes[:100]]))
    left.add(hashes[100:200])
    right.add(np.concatenate([hashes[15_000:], hashes[200:300]]))
    left.cells = DuplicateBloomFilter.merge(left.cells, right.cells)
    assert left.may_repeat(hashes[:300]).all()
    assert left.may_repeat(hashes[300:]).mean() < 0.05


def test_hash_counts_saturate_instead_of_overflowing():
    counts = np.array([2**32 - 2, 3], dtype=np.uint32)
    assert HashCounts.merge(counts, counts).tolist() == [2**32 - 1, 6]


@pytest.mark.parametrize(
    "kind, size",
    [
        (HashCounts, 10),
        (HashCounts, 16),
        (DuplicateBloomFilter, 20_001),
        (DuplicateBloomFilter, 1_000_003),
    ],
)
def test_distributed_sketch_matches_local_sketch(spark, kind, size):
    texts = [generate_text(seed, 200) for seed in range(20)]
    expected = kind(size)
    expected.add(Words(pa.array(texts)).hashes())
    docs = documents(spark, enumerate(texts))
    merged = sketch_corpus(
        docs, lambda: kind(size), lambda batch: Words(batch).hashes()
    )
    assert np.array_equal(merged.cells, expected.cells)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    keys = [1] * 60 + [None] * 20 + [2, 3, 3]
    df = table(spark, zip(keys, range(100)), key=pa.int64(), row=pa.int64())
    lookup = table(
        spark, [(1, 10), (1, 11), (3, 30), (None, 0)], key=pa.int64(), value=pa.int64()
    )
    assert collect_tuples(
        salted_join(df, lookup, ["key"], ["row"], how)
    ) == collect_tuples(df.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(3_000).select(lit(1).alias("key"), "id")
    lookup = table(spark, [(1,), (2,)], key=pa.int32())
    joined = salted_join(materialize(df, "rows"), lookup, ["key"], ["id"])
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect())
        < 1_000
    )


def test_stores_only_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @stores_only_result
    def double_ids(df):
        intermediate_files.extend(
            (intermediate_df := materialize(df, "step")).inputFiles()
        )
        return intermediate_df.selectExpr("2 * id AS id")

    assert collect_tuples(double_ids(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )

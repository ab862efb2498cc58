"""Round-trip tests for the token store, covering key lookups and raw shard files."""

import io
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordermart.llm.perfect_hash import PerfectHash
from ordermart.llm.pieces import read_tokenizer
from ordermart.llm.token_store import TokenStore, write_token_store
from tests.llm.corpora import (
    documents,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)
from tests.llm.test_token_counts import FRAGMENTS

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def records(spark, store, keys_df=None):
    fetched_df = store.fetch(store.keys(spark) if keys_df is None else keys_df)
    rows = collect_tuples(fetched_df, "start", "doc_id", "copy", "token_ids")
    return [(*metadata, np.frombuffer(ids, "<u4").tolist()) for *metadata, ids in rows]


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_maps_keys_to_contiguous_indices(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).numbers(keys)) == list(
        range(size)
    )
    assert len(serialized) <= 200 + size / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), dtype=np.uint64))


def test_edge_case_rows_round_trip_across_shards(
    spark, like_a_cluster, tmp_path, encode
):
    texts = {None: "no id", -(2**63): None, -1: "", 0: " é\n\n漢 <|endoftext|>\xa0 x "}
    texts |= {
        n: "".join(random.Random(n).choices(FRAGMENTS, k=20 * n)) for n in range(1, 40)
    }
    texts |= {2**63 - 1: generate_text(0, 300_000, "ka lo")}
    docs = with_clashing_columns(documents(spark, reversed(texts.items())))
    store_dir = tmp_path / "token store"
    store = write_token_store(docs, str(store_dir), EOS_TOKEN_ID, keys_per_index=10)
    assert len(store.shards) > 1 and len(store.indexes) > 1

    expected = {doc_id: encode(text) for doc_id, text in texts.items()}
    offsets = np.cumsum([0, *map(len, expected.values())]).tolist()
    expected_with_offsets = zip(offsets, expected.items())
    assert records(spark, store) == [
        (offset, doc_id, 1, ids) for offset, (doc_id, ids) in expected_with_offsets
    ]

    shard_bytes = b"".join(
        Path(store_dir, name).read_bytes() for name in store.shards if name
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == [
        token_id for ids in expected.values() for token_id in ids
    ]
    reopened_store = TokenStore.open(str(store_dir))
    assert {doc_id: reopened_store.get(doc_id).tolist() for doc_id in texts} == expected


def test_fingerprints_reject_missing_keys(spark, tmp_path, encode):
    store = write_token_store(
        documents(spark, [(n, "a") for n in range(50)]), str(tmp_path), EOS_TOKEN_ID
    )
    for missing_id in range(50, 300):
        with pytest.raises(KeyError):
            store.get(missing_id)
    keys_df = table(
        spark, [(7,), (7,), (None,), *((n,) for n in range(50, 300))], doc_id=pa.int64()
    )
    assert records(spark, store, keys_df) == [(14, 7, 1, encode("a"))]


def test_duplicate_ids_get_sequential_copy_numbers_across_shards(
    spark, like_a_cluster, tmp_path, encode
):
    rows = [(1, "first"), *[(5, "same")] * 40, (5, "other"), (9, "last")]
    store = write_token_store(documents(spark, rows), str(tmp_path), EOS_TOKEN_ID)
    stored_rows = records(spark, store)
    assert [row[1:3] for row in stored_rows] == [
        (1, 1),
        *((5, n) for n in range(1, 42)),
        (9, 1),
    ]
    assert sorted(row[3] for row in stored_rows) == sorted(
        encode(text) for _, text in rows
    )
    assert max(np.diff(store.starts)) < 40 * len(encode("same"))


def test_ignores_orphaned_files_and_rejects_overwrite(spark, tmp_path):
    (tmp_path / "shard-000000-unfinished.bin").write_bytes(b"\xff" * 7)
    docs = documents(spark, [(1, "a")])
    store = write_token_store(docs, str(tmp_path), end_id=70_000)
    assert store.dtype == "<u4" and store.get(1).tolist() == [64, 70_000]
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), EOS_TOKEN_ID)


def test_empty_table(spark, tmp_path):
    store = write_token_store(documents(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert records(spark, store) == []
    with pytest.raises(KeyError):
        store.get(1)

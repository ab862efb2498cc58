"""Tests for token counting, checked against the tokenizers library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.pieces import PieceCache, read_tokenizer
from ordermart.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpora import (
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\x00",
    *(
        "  ",
        "'s",
        "'",
        "ll",
        "the",
        "A",
        "1",
        "23",
        ".",
        "é",
        "à",
        "漢",
        "🙂",
        "<|",
        "<|endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_tokenizer())


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert (
        count_merges(list("abc"), {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_counts_match_library_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_counts_match_library_for_latin_characters(counter, library_count):
    texts = [
        f"a{chr(code_point)}1 {chr(code_point)} .{chr(code_point)}"
        for code_point in range(0x260)
    ]
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_edge_case_rows(spark, library_count):
    rows = [
        *[(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")],
        *[
            (4, "a<|endoftext|> b"),
            (5, generate_text(0, 300_000, "ka lo")),
            (6, "ab" * 40_000),
        ],
    ]
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)))
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert collect_tuples(counts_df) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_table(spark):
    assert collect_tuples(count_tokens(documents(spark, []))) == []


def test_cache_returns_correct_values_and_respects_capacity():
    cache = PieceCache(
        lambda pieces: [len(piece) for piece in pieces], pa.int32(), capacity=8
    )
    pieces = pa.array([b"x" * n for n in range(60)], pa.large_binary())
    assert (
        cache(pieces).to_pylist()
        == cache(pieces[::-1]).to_pylist()[::-1]
        == list(range(60))
    )
    assert len(cache) <= 8


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps({**json.loads(read_tokenizer()), "normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(str(path))

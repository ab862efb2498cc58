"""Tests for substring deduplication, checked against a brute-force sliding-window scan."""

import random

import pytest

from ordermart.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    generate_text,
    split_words,
    collect_tuples,
    with_clashing_columns,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results[doc_id] = len(words), len(removed_positions), remaining_words
    return results


def outcome(docs, window, passes=1):
    deduplicated_df = remove_repeated_passages(docs, window, passes)
    rows = collect_tuples(deduplicated_df, "doc_id", "n_words", "n_removed", "text")
    return {
        doc_id: (n_words, n_removed, split_words(text))
        for doc_id, n_words, n_removed, text in rows
    }


@pytest.mark.parametrize("window", [1, 7, 8])
def test_matches_brute_force_when_blocks_repeat_in_many_contexts(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randint(0, 30)))) for n in range(-5, 25)
    ]
    assert outcome(documents(spark, rows), window) == brute_force(rows, window)


def test_deduplicates_frequent_passages_at_every_offset_and_in_long_texts(
    spark, like_a_cluster
):
    passage = generate_text(0, 20)
    short_passage = generate_text(1, 19)
    rows = [
        (n, f"{generate_text(n, n)} {passage} x{n} {short_passage}")
        for n in range(2, 45)
    ]
    rows += [
        (50, generate_text(50, 60_000)),
        (51, f"{generate_text(51, 40_000)} {generate_text(50, 30_000)} end"),
    ]
    rows += [(52, f"{passage} after the long ones"), (53, "again " * 5_000)]
    assert outcome(documents(spark, rows), 20, passes=2) == brute_force(rows, 20)


def test_edge_case_rows_and_whitespace_preservation(spark):
    rows = [
        *[
            (1, "a b c d e"),
            (1, "a b c d e"),
            (2, " x\ta b\nc d  y\n\nb c d e "),
            (3, "A b c d"),
        ],
        *[
            (4, None),
            (5, ""),
            (None, "a b c d"),
            (6, "a b c d"),
            (6, "p q r s"),
            (7, "p q r s"),
        ],
    ]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), 4, passes=1
    )
    assert collect_tuples(deduplicated_df) == [
        (None, 4, 0, [], "a b c d"),
        (1, 5, 0, [], "a b c d e"),
        (1, 5, 0, [], "a b c d e"),
        (2, 10, 8, [{"start": 1, "stop": 5}, {"start": 6, "stop": 10}], " x\ty\n\n"),
        (3, 4, 0, [], "A b c d"),
        (4, 0, 0, [], ""),
        (5, 0, 0, [], ""),
        (6, 4, 0, [], "p q r s"),
        (6, 4, 4, [{"start": 0, "stop": 4}], ""),
        (7, 4, 4, [{"start": 0, "stop": 4}], ""),
    ]


def test_empty_table(spark):
    assert outcome(documents(spark, []), 20) == {}

"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from ordermart.llm import jaccard_join
from ordermart.llm.jaccard_join import near_duplicate_classes
from ordermart.llm.shingles import SimilarityConfig
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    split_words,
    collect_tuples,
    with_clashing_columns,
)


def brute_force(rows, config):
    shingles = {}
    for doc_id, text in rows:
        words, width = split_words(ascii_lower(text)), config.width
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= config.threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]))
        for doc_id in sorted(shingles)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("crowd", [20, 1_000], ids=["mostly crowded", "never crowded"])
def test_matches_brute_force_when_small_vocabulary_groups_dissimilar_documents(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(jaccard_join, "_CROWD", crowd)
    rng = random.Random(1)
    vocabulary = generate_text(0, 24).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(0, 9)))) for n in range(300)
    ]
    config = SimilarityConfig(1, Fraction(7, 10), sketch_bits=4)
    expected = brute_force(rows, config)
    assert 100 < len({row[2] for row in expected}) < 290
    assert (
        collect_tuples(near_duplicate_classes(documents(spark, rows), config))
        == expected
    )


def test_large_duplicate_cluster_is_exact_with_linear_candidate_count(
    spark, like_a_cluster, monkeypatch
):
    rng = random.Random(2)
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 50_000)
    texts = [base_text] * 30 + [
        apply_random_edits(base_text, rng, rng.randint(1, 4)) for _ in range(300)
    ]
    texts += [long_text, apply_random_edits(long_text, rng, 50), generate_text(2, 100)]
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    config = SimilarityConfig(4, Fraction(85, 100), sketch_bits=18)

    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    clusters_df = near_duplicate_classes(documents(spark, rows), config)
    assert collect_tuples(clusters_df) == brute_force(rows, config)
    assert sum(candidate_counts) < 15 * len(rows)


def test_edge_case_rows_and_pair_exactly_at_threshold(spark):
    rows = [
        *[(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one\t"), (6, "É"), (7, "é")],
        *[(8, "a b c d e f"), (9, "a b c d e"), (10, "p q r s t"), (11, "p q r s")],
        *[(12, "x y x y x"), (12, "x y x y x"), (-13, "y x y"), (None, "one")],
        *[(14, "this text"), (14, "another version")],
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_tuples(
        near_duplicate_classes(docs, SimilarityConfig(width=2, sketch_bits=8))
    ) == [
        *[
            (-13, 2, -13),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
        ],
        *[
            (7, 1, 7),
            (8, 5, 8),
            (9, 4, 8),
            (10, 4, 10),
            (11, 3, 11),
            (12, 2, -13),
            (14, 1, 14),
        ],
    ]


def test_empty_table(spark):
    assert collect_tuples(near_duplicate_classes(documents(spark, []))) == []


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=Fraction(0))

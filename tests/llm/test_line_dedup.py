"""Tests for line deduplication, checked against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest

from ordermart.llm.line_dedup import (
    LineDedupConfig,
    remove_repeated_lines,
    find_candidate_duplicates,
)
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    collect_tuples,
    with_clashing_columns,
)


def brute_force(rows, config):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    select_doc_id = min if config.keep == "first" else max
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: select_doc_id(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= config.min_chars and len(doc_ids) >= config.min_docs
    }
    return sort_rows(
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
            ),
        )
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(), LineDedupConfig(min_docs=3, keep="last", max_filter_bytes=1)],
    ids=["roomy filters", "full filters"],
)
def test_matches_brute_force_with_frequent_line_and_long_text(
    spark, like_a_cluster, rule
):
    rng = random.Random(0)
    lines = [generate_text(n, rng.randint(1, 5)) for n in range(150)]
    formatters = (str, str.upper, " \t{}\r".format)
    rows = [
        (0, "\n".join([*(generate_text(n, 4) for n in range(1_000, 13_000)), *lines]))
    ]
    for n in range(1, 60):
        doc_lines = [rng.choice(formatters)(line) for line in rng.choices(lines, k=5)]
        rows.append((n, "\n".join([*doc_lines, "a notice that every page carries"])))
    deduplicated_df = remove_repeated_lines(documents(spark, rows), rule)
    assert collect_tuples(deduplicated_df, "doc_id", "text") == brute_force(rows, rule)


def test_edge_case_rows(spark):
    rows = [
        *[
            (1, "ééé\nééé\nab"),
            (2, "x\n ééé\n\nab\n"),
            (3, "ÉÉÉ"),
            (4, "ééé"),
            (None, "ééé"),
        ],
        *[
            (5, None),
            (6, ""),
            (7, "only here"),
            (7, "only here"),
            (8, "ééé\nxyz"),
            (8, "uvw"),
        ],
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_tuples(
        remove_repeated_lines(docs, LineDedupConfig(min_chars=3))
    ) == [
        (None, 1, 0, [], "ééé"),
        (1, 3, 0, [], "ééé\nééé\nab"),
        (2, 5, 1, [1], "x\n\nab\n"),
        (3, 1, 0, [], "ÉÉÉ"),
        (4, 1, 1, [0], ""),
        (5, 1, 0, [], ""),
        (6, 1, 0, [], ""),
        (7, 1, 0, [], "only here"),
        (7, 1, 0, [], "only here"),
        (8, 1, 0, [], "uvw"),
        (8, 2, 1, [0], "xyz"),
    ]


def test_few_unique_lines_are_shuffled(spark):
    rows = [
        (n, "\n".join(generate_text(50 * n + line, 6) for line in range(50)))
        for n in range(40)
    ]
    assert (
        find_candidate_duplicates(documents(spark, rows), LineDedupConfig()).count()
        < 0.06 * 40 * 50
    )


def test_empty_table(spark):
    assert collect_tuples(remove_repeated_lines(documents(spark, []))) == []

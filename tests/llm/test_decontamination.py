"""Tests for benchmark decontamination, using synthetic benchmark items and hand-computed results."""

from dataclasses import replace

import pyarrow as pa
import pytest

from ordermart.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)

TRIGRAM_SCREENING = DecontaminationConfig(width=3)
BENCHMARK_ITEMS = [
    *[
        (9, "One two, three four!"),
        (10, "two three four"),
        (10, "two three four"),
        (11, "Été"),
    ],
    *[(12, None), (13, "?!"), (None, "nameless item")],
]
ROWS = [
    (1, "(ONE_two\nthree) four five; one two"),
    (2, "été Été 🙂"),
    (3, "two three four " + "x " * 57),
    (4, "two three four " + "x " * 58),
    (5, None),
    (6, ""),
    (7, "a nameless item"),
    (7, "a nameless item"),
    (7, "clean"),
    (None, "one two three"),
    (None, "three two one"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string())
    )


def span(start, stop):
    return {"start": start, "stop": stop}


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 200])
def test_finds_contamination_in_edge_case_rows_with_single_or_multiple_scans(
    spark, max_broadcast_bytes
):
    config = replace(TRIGRAM_SCREENING, max_broadcast_bytes=max_broadcast_bytes)
    docs = with_clashing_columns(documents(spark, ROWS))
    assert collect_tuples(find_contamination(docs, benchmark(spark), config)) == [
        (None, 3, 0, [], [], False),
        (None, 3, 3, [span(0, 3)], ["9"], True),
        (1, 7, 4, [span(0, 4)], ["10", "9"], True),
        (2, 3, 1, [span(1, 2)], ["11"], True),
        (3, 60, 3, [span(0, 3)], ["10", "9"], True),
        (4, 61, 3, [span(0, 3)], ["10", "9"], False),
        (5, 0, 0, [], [], False),
        (6, 0, 0, [], [], False),
        (7, 1, 0, [], [], False),
        (7, 3, 2, [span(1, 3)], [], True),
    ]


def test_finds_matches_at_both_ends_of_long_text_without_python_udfs(spark):
    docs = documents(
        spark, [(1, f"one two three {generate_text(0, 100_000)} two three four")]
    )
    contamination_df = find_contamination(docs, benchmark(spark), TRIGRAM_SCREENING)
    assert collect_tuples(contamination_df, "spans") == [
        ([span(0, 3), span(100_003, 100_006)],)
    ]
    plan = get_physical_plan(contamination_df)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_drop_contaminated_leaves_other_rows_unchanged(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    filtered_df = drop_contaminated(docs, benchmark(spark), TRIGRAM_SCREENING)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        ROWS[10],
        ROWS[3],
        ROWS[4],
        ROWS[5],
        ROWS[8],
    ]


def test_span_removal_preserves_surrounding_text(spark):
    long_text = generate_text(0, 50_000)
    docs = with_clashing_columns(
        documents(spark, [*ROWS[:2], *ROWS[4:], (8, f"Été {long_text}")])
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark(spark), TRIGRAM_SCREENING)
    assert cleaned_df.columns == docs.columns
    assert collect_tuples(cleaned_df, "doc_id", "text") == [
        *[
            (None, ""),
            (None, "three two one"),
            (1, "(five; one two"),
            (2, "été 🙂"),
            (5, None),
        ],
        *[(6, ""), (7, "a "), (7, "a "), (7, "clean"), (8, long_text)],
    ]


def test_empty_tables(spark):
    assert (
        collect_tuples(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    contamination_df = find_contamination(
        documents(spark, ROWS[:1]), benchmark(spark, [])
    )
    assert collect_tuples(contamination_df) == [(1, 7, 0, [], [], False)]

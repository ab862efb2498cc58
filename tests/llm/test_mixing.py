"""Tests for source mixing: hand-computed target sizes and the resulting sample counts."""

from collections import Counter

import pyarrow as pa
import pytest

from ordermart.llm.mixing import (
    apply_mix,
    plan_mix,
    source_sizes,
    assign_weights_by_name,
    assign_weights_round_robin,
)
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    table,
    collect_tuples,
    with_clashing_columns,
)


def sources(spark, sizes):
    return table(spark, sizes.items(), source=pa.string(), source_size=pa.int64())


@pytest.mark.parametrize(
    ("scale", "targets"),
    [
        (0.01, [6.25, 2.5, 1.25]),
        (0.3, [20, 180, 100]),
        (1.5, [20, 180, 1300]),
        (3, [20, 180, 1800]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, scale, targets):
    weighted_df = assign_weights_round_robin(
        sources(spark, {"a": 10, "b": 90, "c": 900}), [5, 2, 1]
    )
    plan = plan_mix(weighted_df, scale, max_rate=2)
    assert [
        target for _, target in collect_tuples(plan, "source", "target")
    ] == pytest.approx(targets)


def test_assigns_weights_in_code_point_order_with_nulls_last(spark, like_a_cluster):
    names = ["", "B", "a", "src10", "src2", "～", "🙂", None]
    weighted_df = assign_weights_round_robin(
        sources(spark, dict.fromkeys(reversed(names), 1)), [5, 2, 1]
    )
    assert dict(collect_tuples(weighted_df, "source", "weight")) == dict(
        zip(names, [5, 2, 1] * 3)
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark, like_a_cluster):
    rows = [(n, "two words", "web" if n < 6_000 else None) for n in range(8_000)]
    docs = documents(spark, rows, "source")
    plan = plan_mix(assign_weights_by_name(source_sizes(docs), {"web": 3, None: 5}))
    assert collect_tuples(plan, "source", "rate") == [(None, 2.5), ("web", 0.5)]

    mixed_df = apply_mix(docs, plan)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    copy_counts = Counter(doc_id for (doc_id,) in collect_tuples(mixed_df, "doc_id"))
    assert {copy_counts[n] for n in range(6_000)} == {0, 1}
    assert {copy_counts[n] for n in range(6_000, 8_000)} == {2, 3}
    assert sum(copy_counts[n] for n in range(6_000)) == pytest.approx(3_000, rel=0.04)
    assert copy_counts.total() == pytest.approx(8_000, rel=0.02)

    assert collect_tuples(
        apply_mix(docs.repartition(5), plan, max_broadcast_bytes=0)
    ) == collect_tuples(mixed_df)
    assert collect_tuples(apply_mix(docs, plan, seed=1)) != collect_tuples(mixed_df)


def test_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    retained_rows = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "", "a"),
        (3, long_text, None),
    ]
    retained_rows += [(4, "twice", "a")] * 2
    docs = with_clashing_columns(
        documents(spark, [*retained_rows, (5, None, "wordless")], "source")
    )
    mixed_df = apply_mix(
        docs,
        plan_mix(
            assign_weights_round_robin(source_sizes(docs), [1]), scale=5, max_rate=2
        ),
    )
    assert mixed_df.columns == docs.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "text", "source")) == Counter(
        retained_rows * 2
    )


def test_empty_table(spark):
    docs = documents(spark, [], "source")
    assert (
        collect_tuples(
            apply_mix(
                docs, plan_mix(assign_weights_round_robin(source_sizes(docs), [1]))
            )
        )
        == []
    )

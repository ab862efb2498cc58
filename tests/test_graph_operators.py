"""Tests comparing hierarchy, connected-component and itemset operators with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.operators import hierarchy
from ordermart.operators.components import connected_components, star_edges
from ordermart.operators.itemsets import frequent_itemsets, with_maximality
from ordermart.storage.scratch import materialize
from tests.tables import to_multiset


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a deep chain, cycles with tails, a dangling link, random branches."""
    rng = random.Random(4)
    ids = iter(rng.sample(range(10_000), 600))
    parent_by_node = {}

    def add_chain(length, parent):
        for _ in range(length):
            node = next(ids)
            parent_by_node[node], parent = parent, node
        return parent

    add_chain(70, None)
    add_chain(3, -1)
    for length in (1, 2, 3, 4, 5, 8, 13, 33):
        cycle_start = next(ids)
        parent_by_node[cycle_start] = add_chain(length - 1, cycle_start)
        add_chain(rng.randrange(20), cycle_start)
    for _ in range(150):
        add_chain(1, rng.choice([None, *parent_by_node]))
    return parent_by_node


@pytest.fixture(scope="module")
def nodes(spark, parents):
    df = spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")
    return materialize(hierarchy.nullify_dangling_parents(df), "nodes")


def get_ancestor_path(parents, node):
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_bounded_ancestor_search_can_return_missing_node(spark):
    edges = [
        ("d", "c"),
        ("c", "b"),
        ("b", "a"),
        ("a", None),
        ("x", "gone"),
        ("self", "self"),
    ]
    df = spark.createDataFrame(edges, "node string, parent string")
    assert to_multiset(hierarchy.find_ancestor_within_hops(df, 2)) == to_multiset(
        [
            ("d", "b", 2),
            ("c", "a", 2),
            ("b", "a", 1),
            ("x", "gone", 1),
            ("self", "self", 2),
        ]
    )


def test_find_roots(parents, nodes):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        if (next_parent := parents[path[-1]]) in path:
            expected.append((node, min(path[path.index(next_parent) :]), None, None))
        else:
            expected.append((node, path[-1], len(path) - 1, -path[-1]))
    assert to_multiset(hierarchy.find_roots(nodes, -col("node"))) == to_multiset(
        expected
    )


def test_ancestor_closure(parents, nodes):
    assert to_multiset(hierarchy.ancestor_closure(nodes)) == to_multiset(
        (node, ancestor, hops)
        for node in parents
        for hops, ancestor in enumerate(get_ancestor_path(parents, node))
    )


def test_subtree_totals(parents, nodes):
    subtrees = defaultdict(list)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            subtrees[ancestor].append(node)
    measures_df = nodes.selectExpr(
        "*", "node AS total", "IF(node % 2 = 1, node, NULL) AS top_odd"
    )
    totals_df = hierarchy.subtree_totals(
        measures_df, {"total": F.sum, "top_odd": F.max}
    )
    assert to_multiset(totals_df.select("node", "total", "top_odd")) == to_multiset(
        (node, sum(members), max((n for n in members if n % 2), default=None))
        for node, members in subtrees.items()
    )


def test_connected_components_with_chains_hubs_and_isolated_nodes(spark):
    rng = random.Random(5)
    ids = rng.sample(range(-500, 500), 400) + [2**63 - 1, 2**63 - 2]
    groups = [*pairwise(ids[:150]), ids[150:220], ids[-2:], [ids[220]] * 2]
    groups += [rng.sample(ids[221:400], 2) for _ in range(90)]
    component_by_node = {node: {node} for node in ids}
    for members in groups:
        merged = set().union(*(component_by_node[node] for node in members))
        component_by_node.update(dict.fromkeys(merged, merged))

    rows = [(n, node) for n, members in enumerate(groups) for node in members]
    rows += [(None, ids[0]), (None, ids[200]), (0, None)]
    edges_df = star_edges(
        spark.createDataFrame(rows, "g int, member bigint"), "g", "member"
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert connected_components(edges_df.limit(0)).count() == 0


@pytest.mark.parametrize("max_size", [2, None])
def test_frequent_itemsets(spark, max_size):
    rng = random.Random(6)
    items = ["", " ", "a", "A", "b", "é", "c", "d", "😀", "z"]
    baskets = [rng.sample(items, rng.choice([1, 2, 3, 6])) for _ in range(60)]
    baskets += [items[:5]] * 4 + [[*items, "rare"]]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, (max_size or len(basket)) + 1)
        for subset in combinations(sorted(basket), size)
    )
    frequent = {subset: n for subset, n in counts.items() if n >= 5}

    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    basket_items_df = materialize(
        spark.createDataFrame(rows, "basket int, item string"), "contents"
    )
    result = with_maximality(frequent_itemsets(basket_items_df, 5, max_size)).collect()
    assert to_multiset((tuple(row[0]), *row[1:]) for row in result) == to_multiset(
        (subset, n, not any(set(subset) < set(other) for other in frequent))
        for subset, n in frequent.items()
    )

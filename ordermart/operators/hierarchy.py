"""Traverse hierarchies in which each ``node`` has at most one ``parent``.

Chains may have any depth and may contain cycles. Unbounded traversals use pointer jumping, doubling
the stride each iteration, so a depth of a million takes twenty iterations. Each iteration rewrites
only the unresolved nodes and is materialized, so losing an executor repeats at most one iteration.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from ordermart.functions.columns import null_as_false
from ordermart.operators.joins import balanced_join, left_lookup
from ordermart.storage.scratch import materialize

Merge = Callable[[str], Column]


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_ancestor_within_hops(nodes: DataFrame, max_hops: int) -> DataFrame:
    """Return each non-root node's furthest ``ancestor`` within ``max_hops``, and its ``hops``.

    Each hop only reads the child's row, so the ancestor need not exist in ``nodes``.
    """
    if max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    edges = nodes.filter(col("parent").isNotNull())
    ancestors = edges.selectExpr("node", "parent AS ancestor", "1L AS hops")
    parent_lookup = edges.selectExpr("node AS ancestor", "parent")
    parents = ancestors.select("ancestor")
    for _ in range(max_hops - 1):
        ancestors = left_lookup(
            ancestors, parent_lookup, "ancestor", "node", census=parents
        ).select(
            "node",
            coalesce("parent", "ancestor").alias("ancestor"),
            (col("hops") + col("parent").isNotNull().cast("int")).alias("hops"),
        )
    return ancestors


def nullify_dangling_parents(nodes: DataFrame) -> DataFrame:
    """Set ``parent`` to null if it references a missing node, as unbounded traversals require."""
    existing_nodes = nodes.selectExpr("node AS parent", "node AS _known")
    return (
        left_lookup(nodes, existing_nodes, "parent", scatter_by="node", census=nodes)
        .withColumn("parent", col("_known"))
        .drop("_known")
    )


def _stretch(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def find_roots(nodes: DataFrame, label: Column | None = None) -> DataFrame:
    """Return each ``node`` with its root (``top``), the ``hops`` to it and the root's ``label``.

    For a node on or below a cycle, ``top`` is the smallest id on the cycle and the other two are
    null. Cycles are detected by tracking the minimum id in each path segment. If two consecutive
    segments have the same minimum, that id was visited twice, with the whole cycle in between.
    """
    is_root = col("parent").isNull()
    initial_segment = _stretch(
        top=coalesce("parent", "node"),
        hops=(~is_root).cast("bigint"),
        smallest=col("node"),
        label=when(is_root, lit(True) if label is None else label),
        done=is_root,
    )
    segment = col("own")
    next_segment = col("onward")
    has_cycle = ~next_segment.done & (segment.smallest == next_segment.smallest)
    merged_segment = _stretch(
        top=when(has_cycle, segment.smallest).otherwise(next_segment.top),
        hops=when(~has_cycle, segment.hops + next_segment.hops),
        smallest=least(segment.smallest, next_segment.smallest),
        label=next_segment.label,
        done=next_segment.done | has_cycle,
    )
    paths = _traverse_to_roots(nodes, initial_segment, merged_segment)
    return paths.select("node", "own.top", "own.hops", "own.label")


def _traverse_to_roots(
    nodes: DataFrame, initial_segment: Column, merged_segment: Column
) -> DataFrame:
    """Merge each path segment (``own``) with that of its ``top`` (``onward``) until ``done``."""
    segment = col("own")
    next_segment = col("onward")
    paths = targets = materialize(
        nodes.select("node", initial_segment.alias("own")), "climb"
    )
    completed = [paths.filter(segment.done)]
    while not (pending := paths.filter(~segment.done)).isEmpty():
        joined = balanced_join(
            pending.select("node", segment, segment.top.alias("via")),
            targets.select(col("node").alias("via"), segment.alias("onward")),
            ["via"],
        )
        paths = materialize(joined.withColumn("own", merged_segment), "climb")
        completed.append(paths.filter(segment.done).select("node", segment))
        # A node completed earlier can only be a join target again if this iteration reached it.
        completed_targets = (
            paths.filter(next_segment.done)
            .selectExpr("via AS node", "onward AS own")
            .distinct()
        )
        targets = paths.select("node", segment).unionByName(completed_targets)
    return _union(completed)


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor``, along with the minimum ``hops``.

    Each path is held as an array in one row and is only exploded into pairs after the last
    shuffle. A path that revisits a node has covered its whole cycle.
    """
    has_parent = null_as_false(col("parent") != col("node"))
    initial_segment = _stretch(
        top=col("parent"),
        path=when(has_parent, array("parent")).otherwise(array()),
        done=~has_parent,
    )
    segment = col("own")
    next_segment = col("onward")
    visited = concat(segment.path, next_segment.path)
    path = array_except(visited, array("node"))
    has_cycle = size(path) < size(visited)
    merged_segment = _stretch(
        top=next_segment.top, path=path, done=next_segment.done | has_cycle
    )
    return (
        _traverse_to_roots(nodes, initial_segment, merged_segment)
        .select("node", posexplode(concat(array("node"), segment.path)))
        .selectExpr("node", "col AS ancestor", "CAST(pos AS bigint) AS hops")
    )


def _propagate_totals_up(
    nodes: DataFrame, agg_funcs: Mapping[str, Merge]
) -> tuple[DataFrame, DataFrame | None]:
    """Return subtree totals and any nodes on or below a cycle, whose totals are invalid.

    Before an iteration of stride s, a node's total covers descendants fewer than s levels down.
    Propagating it s levels up doubles the depth covered without double counting. Every iteration
    completes at least one node per tree, so if none completes, only cycles remain.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    partial_totals = [nodes.select("node", *agg_funcs)]
    pending = nodes.filter(col("parent").isNotNull())
    previous_count = None
    while True:
        pending = materialize(pending, "totals")
        if (count := pending.count()) in (0, previous_count):
            cyclic_ids = pending.select("node") if count else None
            return _union(partial_totals).groupBy("node").agg(*agg_exprs), cyclic_ids
        propagated = pending.select(col("parent").alias("node"), *agg_funcs)
        previous_count = count
        partial_totals.append(propagated)

        parent_lookup = pending.selectExpr("node AS parent", "parent AS _beyond")
        pending = (
            balanced_join(pending, parent_lookup, ["parent"])
            .select("node", col("_beyond").alias("parent"), *agg_funcs)
            .unionByName(propagated, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("parent").alias("parent"), *agg_exprs)
            .filter(col("parent").isNotNull())
        )


def _cyclic_subtree_totals(
    nodes: DataFrame, agg_funcs: Mapping[str, Merge]
) -> DataFrame:
    """Compute subtree totals for nodes that are all on or below a cycle.

    Breaking a cycle at its smallest id makes that node the root of a tree. Nodes on the cycle are
    mutually reachable, so they share the root's total. They are identified by a marker that is set
    on the root's former parent and propagated up with the measures.
    """
    cycle_roots = (
        find_roots(nodes).filter("node = top").selectExpr("node", "true AS _is_cut")
    )
    marked = nodes.join(cycle_roots, "node", "left")
    cycle_starts = marked.filter("_is_cut").selectExpr(
        "parent AS node", "node AS _cycle"
    )
    trees = (
        marked.withColumn("parent", when(col("_is_cut").isNull(), col("parent")))
        .drop("_is_cut")
        .join(cycle_starts, "node", "left")
    )
    totals, _ = _propagate_totals_up(trees, {**agg_funcs, "_cycle": F.max})
    totals = materialize(totals, "totals")

    cycle_totals = totals.filter("node = _cycle").drop("node")
    cycle_member_totals = balanced_join(
        totals.select("node", "_cycle"), cycle_totals, ["_cycle"]
    )
    return (
        totals.filter("_cycle IS NULL").unionByName(cycle_member_totals).drop("_cycle")
    )


def subtree_totals(nodes: DataFrame, agg_funcs: Mapping[str, Merge]) -> DataFrame:
    """Aggregate measures over each ``node`` and all of its descendants.

    ``agg_funcs`` maps a column to ``F.sum``, ``F.min`` or ``F.max``. The ancestor closure is never
    built. ``nodes`` is read several times, so it should be materialized.
    """
    nodes = nodes.select("node", "parent", *agg_funcs)
    totals, cyclic_ids = _propagate_totals_up(nodes, agg_funcs)
    if cyclic_ids is None:
        return totals
    cyclic_nodes = materialize(nodes.join(cyclic_ids, "node", "left_semi"), "cycles")
    acyclic_totals = totals.join(cyclic_ids, "node", "left_anti")
    return acyclic_totals.unionByName(_cyclic_subtree_totals(cyclic_nodes, agg_funcs))

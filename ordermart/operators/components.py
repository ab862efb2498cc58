"""Connected components of a graph with integer node ids.

The method alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Each step is an aggregate and a join, so a node's neighbours are
never collected in a single task, and long chains shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermart.operators.joins import balanced_join
from ordermart.storage.scratch import materialize


def star_edges(memberships: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Link each member (``high``) to its group's minimum (``low``), avoiding pairwise edges."""
    members = memberships.select(group_col, col(member_col).alias("high")).dropna()
    hubs = (
        members.groupBy(group_col)
        .agg(F.min("high").alias("low"), F.max("high").alias("_highest"))
        .filter("low < _highest")
    )
    return (
        balanced_join(members, hubs, [group_col])
        .filter("low < high")
        .select("high", "low")
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's lowest neighbour."""
    lowest = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = balanced_join(edges, lowest, ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = balanced_join(edges, _lowest_neighbours(edges), ["high"])
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id of its ``component``, given edges with high > low.

    The smallest node of each component is omitted from the result.
    """
    # Steps only lower endpoints or merge edges, so an unchanged count and sum mean convergence.
    endpoint_sum = F.sum(col("high").cast("decimal(20,0)") + col("low"))
    previous_totals = None
    while True:
        edges = materialize(edges.distinct(), "edges")
        totals = edges.agg(count("*").alias("edges"), endpoint_sum).first()
        if totals == previous_totals or not totals["edges"]:
            return edges.selectExpr("high AS node", "low AS component")
        previous_totals = totals
        edges = _small_star(_large_star(edges))

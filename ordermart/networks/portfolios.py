"""Groups of linked portfolios, in which a line may be attributed to another customer's account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from ordermart.operators.components import connected_components, star_edges
from ordermart.operators.joins import left_lookup
from ordermart.plans.selection import held_lines, get_active_holdings
from ordermart.sources.catalog import Sources


def linked_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Group portfolios that are transitively connected by shared orders or account numbers.

    ``group_id`` is the smallest portfolio id in the group.
    """
    sources = Sources(spark, location).require(
        "order_line", "portfolio_product", "billing_account"
    )
    accounts = sources.live("billing_account")
    edges = star_edges(held_lines(sources), "order_id", "portfolio_id").unionByName(
        star_edges(accounts, "account_number", "portfolio_id")
    )
    components = connected_components(edges).withColumnRenamed("node", "portfolio_id")
    non_root_counts = components.groupBy(col("component").alias("group_id")).agg(
        count("*").alias("others")
    )

    active_portfolios = get_active_holdings(sources).select("portfolio_id")
    portfolios = active_portfolios.union(accounts.select("portfolio_id"))
    grouped = (
        portfolios.dropna()
        .distinct()
        .join(components, "portfolio_id", "left")
        .withColumn("group_id", coalesce("component", "portfolio_id"))
    )
    return left_lookup(grouped, non_root_counts, "group_id").selectExpr(
        "portfolio_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )

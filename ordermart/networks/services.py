"""Traverse the live service hierarchy to any depth. Staging only resolves two parent levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, when

from ordermart.functions.columns import null_as_false
from ordermart.functions.predicates import is_valid_service_id
from ordermart.operators import hierarchy
from ordermart.operators.joins import left_lookup
from ordermart.plans.billing import summarize_service_accounts
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize
from ordermart.storage.tables import publish


def _services(sources: Sources) -> DataFrame:
    return sources.live("service_instance").select(
        col("service_instance_id").alias("node"),
        when(is_valid_service_id("parent_id"), col("parent_id")).alias("parent"),
        "parent_id",
    )


def service_tree(sources: Sources) -> DataFrame:
    """Return each live service as ``node``, its live ``parent`` if any, and raw ``parent_id``."""
    return hierarchy.nullify_dangling_parents(_services(sources))


def service_roots(spark: SparkSession, location: str) -> DataFrame:
    """Find where each service's parent chain ends: a ``root``, ``broken`` link or ``cycle``."""
    outcome = when(is_valid_service_id("parent_id"), "broken").otherwise("root")
    return hierarchy.find_roots(
        service_tree(Sources(spark, location)), outcome
    ).selectExpr(
        "node AS service_instance_id",
        "top AS top_id",
        "hops",
        "coalesce(label, 'cycle') AS outcome",
    )


def service_ancestor_closure(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Overwrite and return the closure table pairing each service with itself and its ancestors."""
    closure = hierarchy.ancestor_closure(service_tree(Sources(spark, location)))
    output_df = closure.selectExpr(
        "node AS service_instance_id", "ancestor AS ancestor_id", "hops"
    )
    return publish(output_df, "service_ancestor_closure", target)


def nearest_billed_service(spark: SparkSession, location: str) -> DataFrame:
    """Find each service's nearest billed ancestor (or itself) and flag whether staging agrees."""
    sources = Sources(spark, location).require("service_instance", "billing_account")
    accounts = summarize_service_accounts(sources).withColumnRenamed(
        "billing_service_id", "node"
    )
    is_billed = col("service_account_id").isNotNull()

    # Detach each billed service from its parent, making it the root of the services billed to it.
    billing_subtrees = left_lookup(service_tree(sources), accounts, "node").withColumn(
        "parent", when(~is_billed, col("parent"))
    )
    billing_roots = hierarchy.find_roots(billing_subtrees, col("service_account_id"))

    services = _services(sources)
    grandparents = services.selectExpr("node AS parent", "parent_id AS grandparent_id")
    two_level_ancestor = coalesce("grandparent_id", "parent_id", "node")
    return (
        left_lookup(services, grandparents, "parent", scatter_by="node")
        .join(billing_roots.filter(col("label").isNotNull()), "node", "left")
        .select(
            col("node").alias("service_instance_id"),
            col("top").alias("billed_service_id"),
            "hops",
            col("label").alias("billing_account_id"),
            null_as_false(col("top") == two_level_ancestor).alias("two_level_agrees"),
        )
    )


def service_subtree_lines(spark: SparkSession, location: str) -> DataFrame:
    """Count live order lines for each service and for its entire subtree."""
    sources = Sources(spark, location).require("service_instance", "order_line")
    activity = (
        sources.live("order_line")
        .groupBy(col("service_instance_id").alias("node"))
        .agg(
            count_distinct("order_line_id").alias("lines"),
            F.max("created").alias("latest"),
        )
    )
    services = (
        service_tree(sources)
        .join(activity, "node", "left")
        .selectExpr(
            "node", "parent", "1L AS services", "coalesce(lines, 0) AS lines", "latest"
        )
    )
    services = materialize(services, "services")
    agg_funcs = {"services": F.sum, "lines": F.sum, "latest": F.max}
    return (
        hierarchy.subtree_totals(services, agg_funcs)
        .join(services.selectExpr("node", "lines AS own_lines"), "node")
        .selectExpr(
            "node AS service_instance_id",
            "services AS subtree_services",
            "own_lines",
            "lines AS subtree_lines",
            "latest AS last_line_at",
        )
    )

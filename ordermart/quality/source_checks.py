"""Check raw tables for key and referential integrity violations that drop or duplicate lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from ordermart.functions.columns import null_as_false
from ordermart.functions.predicates import is_live, is_valid_service_id
from ordermart.operators.skew import aggregate_high_cardinality
from ordermart.sources.catalog import Sources

# Join keys that staging assumes are unique, each mapped to a filter for the rows to check.
CHECKED_KEYS = {
    "order_line.order_line_id": "true",
    "portfolio_product.portfolio_product_id": "true",
    "price_unit.price_unit_id": "true",
    "subscriptions.subscription_id": "true",
    "service_instance.service_instance_id": "true",
    "product_dim.catalogue_id": "true",
    "billing_account.service_instance_id": "true",
    "billing_account.account_number": "true",
    "line_detail.fulfilmentitemid": "detail_kind = 'TELEPHONY'",
    "customer_account.account_number": "office = 'FRONT'",
}

# Maps each foreign key to the key it references.
CHECKED_REFERENCES = {
    "order_line.portfolio_product_id": "portfolio_product.portfolio_product_id",
    "portfolio_product.subscription_id": "subscriptions.subscription_id",
    "portfolio_product.catalogue_id": "product_dim.catalogue_id",
    "price_unit_link.price_unit_id": "price_unit.price_unit_id",
    "order_line.service_instance_id": "service_instance.service_instance_id",
    "billing_account.service_instance_id": "service_instance.service_instance_id",
    "service_instance.parent_id": "service_instance.service_instance_id",
}


def _get_table_names(*columns: str) -> list[str]:
    return sorted({column.split(".")[0] for column in columns})


def _profile_key(sources: Sources, key_name: str, row_filter: str) -> DataFrame:
    table, column = key_name.split(".")
    key_counts = sources[table].filter(row_filter).groupBy(column).count()
    row_count = col("count")
    is_not_null = col(column).isNotNull()
    return key_counts.agg(
        lit(key_name).alias("key_name"),
        F.sum(row_count).alias("row_count"),
        F.sum(when(~is_not_null, row_count)).alias("null_rows"),
        count(column).alias("distinct_keys"),
        count_if(is_not_null & (row_count > 1)).alias("repeated_keys"),
        F.max(when(is_not_null, row_count)).alias("max_key_rows"),
    )


def source_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate values for each checked key, including soft-deleted rows."""
    sources = Sources(spark, location).require(*_get_table_names(*CHECKED_KEYS))
    profiles = [
        _profile_key(sources, name, row_filter)
        for name, row_filter in CHECKED_KEYS.items()
    ]
    return (
        reduce(DataFrame.unionByName, profiles)
        .fillna(0)
        .withColumn("passed", expr("null_rows = 0 AND repeated_keys = 0"))
    )


def _find_broken_references(
    sources: Sources, reference_name: str, key_name: str
) -> DataFrame:
    (table, column), (target_table, key) = reference_name.split("."), key_name.split(
        "."
    )
    references_service = target_table == "service_instance"
    foreign_keys = (
        sources[table]
        .filter(
            is_valid_service_id(column)
            if references_service
            else col(column).isNotNull()
        )
        .select(col(column).alias("value"))
    )
    target = sources[target_table]
    not_deleted = (
        null_as_false(is_live()) if "logically_deleted" in target.columns else lit(True)
    )
    target_keys = target.select(col(key).alias("value"), not_deleted.alias("live"))
    return (
        aggregate_high_cardinality(
            foreign_keys.unionByName(target_keys, allowMissingColumns=True),
            "value",
            count_if(col("live").isNull()).alias("row_count"),
            bool_or("live").alias("live"),
        )
        .filter("row_count > 0 AND live IS NOT TRUE")
        .select(
            lit(reference_name).alias("reference_name"),
            col("value").cast("string").alias("key_value"),
            when(col("live").isNull(), "missing").otherwise("deleted").alias("problem"),
            "row_count",
        )
    )


def source_orphan_check(spark: SparkSession, location: str) -> DataFrame:
    """Return foreign key values that reference a missing or soft-deleted row, with row counts."""
    tables = _get_table_names(*CHECKED_REFERENCES, *CHECKED_REFERENCES.values())
    sources = Sources(spark, location).require(*tables)
    orphan_dfs = [
        _find_broken_references(sources, name, key)
        for name, key in CHECKED_REFERENCES.items()
    ]
    return reduce(DataFrame.unionByName, orphan_dfs)

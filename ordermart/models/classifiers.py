"""Binary classifiers on categorical features: cancellation risk and residential accounts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermart.functions.columns import flag, null_as_false
from ordermart.functions.predicates import (
    cancelled_after_creation,
    is_code,
    is_valid_service_id,
)
from ordermart.functions.times import moment
from ordermart.operators.joins import balanced_join, left_lookup
from ordermart.plans.repair import get_back_office_records, get_front_office_records
from ordermart.plans.selection import deduplicate_lines
from ordermart.rules import DEFAULT_RULES
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize

# Feature hashing dimension. It is fixed so that the model size doesn't depend on the data.
_NUM_FEATURES = 2**15
# Precision of the Gaussian prior on each coefficient (L2). Shrinks rare categories to the mean.
_PRIOR_PRECISION = 5.0


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    into: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the probability that ``label_col`` is 1.

    Identical training rows are collapsed into one weighted row. Null and unseen categories have no
    effect. If the training data lacks either class, every row gets the Laplace-smoothed base rate.
    """
    weighted_df = materialize(
        train_df.groupBy(*feature_cols, label_col).agg(F.count("*").alias("_weight")),
        "examples",
    )
    label_counts = dict(weighted_df.groupBy(label_col).sum("_weight").collect())
    count = sum(label_counts.values())
    positives = label_counts.get(1, 0)
    if positives in (0, count):
        return df.withColumn(into, lit((positives + 1) / (count + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="_features", numFeatures=_NUM_FEATURES
    )
    model = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        weightCol="_weight",
        probabilityCol="_chances",
        regParam=_PRIOR_PRECISION / count,
        standardization=False,
        maxIter=25,
    ).fit(hasher.transform(weighted_df))
    scored_df = model.transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array(col("_chances"))[1].alias(into)
    )


def cancellation_risk(
    spark: SparkSession, location: str, train_cutoff: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Predict the ``risk`` of later cancellation for live lines created from ``train_cutoff`` on.

    The model only uses features known when a line is entered. ``cancelled`` is the actual outcome.
    """
    lines = (
        Sources(spark, location).live("order_line").filter(col("created").isNotNull())
    )
    features_df = lines.withColumns(
        {
            "is_bundled": col("bundle_id").isNotNull(),
            "is_retail": col("retailproofofpurchaseid").isNotNull(),
            "cancelled": flag(cancelled_after_creation()),
        }
    )
    feature_cols = [
        "salespeed",
        "interest_source",
        "agent_id",
        "sale_type",
        "action_code",
    ]
    feature_cols += ["is_bundled", "is_retail"]
    is_training = col("created") < moment(train_cutoff)
    train_df = deduplicate_lines(
        features_df.filter(is_training), *feature_cols, "cancelled"
    )
    inference_df = deduplicate_lines(
        features_df.filter(~is_training), *feature_cols, "cancelled"
    )
    scored_df = with_probability(
        inference_df, train_df, feature_cols, "cancelled", into="risk"
    )
    return scored_df.select("order_line_id", "cancelled", "risk")


def _known_categories(sources: Sources) -> DataFrame:
    """Return each categorised ``account_number``, flagged 1 if any category is ``residential``."""
    is_residential = is_code("account_category", DEFAULT_RULES.preferred_category).cast(
        "bigint"
    )
    records = (
        get_back_office_records(sources)
        .groupBy("record_id")
        .agg(F.max(is_residential).alias("residential"))
    )
    return (
        balanced_join(get_front_office_records(sources), records, ["record_id"])
        .groupBy("account_number")
        .agg(F.max("residential").alias("residential"))
    )


def account_category_model(
    spark: SparkSession, location: str, train_cutoff: datetime = datetime(2023, 1, 1)
) -> DataFrame:
    """Predict the ``probability`` that each recent or uncategorised live account is residential.

    ``residential`` is the back-office label, or null if there is no back-office record.
    """
    sources = Sources(spark, location).require("billing_account", "customer_account")
    feature_cols = [
        "customer_type_code",
        "customer_sub_type_code",
        "currency_code",
        "bills_service",
    ]
    is_training = null_as_false(
        col("residential").isNotNull() & (col("created") < moment(train_cutoff))
    )
    accounts = materialize(
        left_lookup(
            sources.live("billing_account"),
            _known_categories(sources),
            "account_number",
            scatter_by="billing_account_id",
        )
        .withColumn(
            "bills_service", null_as_false(is_valid_service_id("service_instance_id"))
        )
        .select(
            "billing_account_id",
            *feature_cols,
            "residential",
            is_training.alias("is_example")
        ),
        "accounts",
    )
    inference_df = accounts.filter("NOT is_example")
    train_df = accounts.filter("is_example")
    scored_df = with_probability(
        inference_df, train_df, feature_cols, "residential", into="probability"
    )
    return scored_df.select("billing_account_id", "residential", "probability")

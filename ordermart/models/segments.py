"""Cluster agents into peer groups, so that retention agents are not compared with sales agents."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt

from ordermart.functions.predicates import is_code
from ordermart.operators.joins import balanced_join
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import deduplicate_lines
from ordermart.storage.scratch import materialize

ACTIONS = ("SALE", "REGRADE", "RENEWAL", "CHURN", "SERVICE")
SHARE_COLUMNS = [f"{action.lower()}_share" for action in ACTIONS]

# Run k-means several times, as a poor initialisation can merge two distinct clusters.
_KMEANS_RUNS = 3


def _with_segment(agents: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment_no``, numbered in descending order of centroid sale share."""
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(agents)
    models = [
        KMeans(k=num_segments, seed=seed + n).fit(features_df)
        for n in range(_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = [1 + sum(other > centroid for other in centroids) for centroid in centroids]
    segment_no = lit(ranks)[col("prediction")].cast("bigint")
    return best_model.transform(features_df).select(
        *agents.columns, segment_no.alias("segment_no")
    )


def agent_segments(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    num_segments: int = 4,
    min_lines: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster agents by action mix and add each agent's ``distance`` from its segment mean."""
    lines = (
        MartPlan.over(spark, location, period).valid_lines().dropna(subset=["agent_id"])
    )
    share_exprs = [
        (count_if(is_code("bol_action_type", action)) / count("*")).alias(share_col)
        for action, share_col in zip(ACTIONS, SHARE_COLUMNS)
    ]
    agents = materialize(
        deduplicate_lines(lines, "agent_id", "bol_action_type")
        .groupBy("agent_id")
        .agg(count("*").alias("line_count"), *share_exprs)
        .filter(col("line_count") >= min_lines),
        "agents",
    )
    if min(num_segments, agents.count()) > 1:
        segmented = _with_segment(agents, num_segments, seed)
    else:
        segmented = agents.withColumn("segment_no", lit(1).cast("bigint"))

    means = segmented.groupBy("segment_no").agg(
        *(avg(s).alias(f"mean_{s}") for s in SHARE_COLUMNS)
    )
    distance = sqrt(sum((col(s) - col(f"mean_{s}")) ** 2 for s in SHARE_COLUMNS))
    return balanced_join(segmented, means, ["segment_no"]).select(
        *segmented.columns, distance.alias("distance")
    )

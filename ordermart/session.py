"""Default Spark session configuration for mart jobs. All jobs also accept a custom session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split join partitions skewed by a hot customer, service or order key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lookups are narrow and lines are wide, so prefer shuffled hash joins over sort-merge joins.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One run generates more classes than the default 100, so a stream would recompile each batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("ordermart").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()

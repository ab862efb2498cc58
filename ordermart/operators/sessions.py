"""Sessionization of activity spans.

Events are first aggregated to one span per key and time bucket. Each bucket is as wide as the
session gap, so it cannot contain a session break. The number of spans per key is therefore bounded
by the number of buckets, regardless of the event count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.functions.columns import flag
from ordermart.functions.times import seconds_interval, time_bucket


def activity_spans(
    events: DataFrame, key: str, event_time: str, gap_seconds: int
) -> DataFrame:
    """Return ``span_start`` and ``span_end`` for each key and time bucket of ``gap_seconds``."""
    return (
        events.groupBy(key, time_bucket(event_time, gap_seconds).alias("_stretch"))
        .agg(F.min(event_time).alias("span_start"), F.max(event_time).alias("span_end"))
        .drop("_stretch")
    )


def with_sessions(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add the ``session_start`` and ``session_end`` of the session that each span belongs to.

    Spans may overlap. A session ends only after more than ``gap_seconds`` of inactivity.
    """
    ordered_window = Window.partitionBy(key).orderBy("span_start", "span_end")
    prev_max_end = F.max("span_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(key, "_session")
    return (
        spans.withColumn(
            "_opens",
            flag(col("span_start") > prev_max_end + seconds_interval(gap_seconds)),
        )
        .withColumn("_session", F.sum("_opens").over(ordered_window))
        .withColumns(
            {
                "session_start": F.min("span_start").over(session_window),
                "session_end": F.max("span_end").over(session_window),
            }
        )
        .drop("_opens", "_session")
    )

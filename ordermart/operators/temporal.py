"""Point-in-time joins between events and versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from ordermart.functions.columns import ColumnOrName, as_column, flag
from ordermart.functions.times import seconds_interval
from ordermart.operators.joins import inner_lookup
from ordermart.operators.running import (
    LastNonNull,
    WindowDefinition,
    RunningSum,
    with_running_columns,
)


def tolerance_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: str,
    version_time: str,
    grace_seconds: int = 0,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each event to every version of its key at or before ``event_time + grace_seconds``.

    There is no lower bound, so the result grows with each key's history. Use ``asof_join`` when
    only the latest version matters. See ``inner_lookup`` for ``census``.
    """
    cutoff_time = col(event_time) + seconds_interval(grace_seconds)
    joined_df = inner_lookup(events, versions, on, event_time, census)
    return joined_df.filter(col(version_time) <= cutoff_time)


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: ColumnOrName,
    version_time: str,
    tie_break: str,
    grace_seconds: int = 0,
    count_as: str | None = None,
    census: DataFrame | None = None,
    tasks: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each event to its key's latest version at or before ``event_time + grace_seconds``.

    Selects the latest version, not the nearest, and breaks ties by the highest ``tie_break``.
    Unmatched events are kept with nulls; null keys and null timestamps never match. ``count_as``
    names an optional column that counts the eligible versions. ``keep`` lists the version columns
    to add and defaults to all. See ``with_running_columns`` for ``census`` and ``tasks``.

    Instead of being joined, both sides are unioned into one sorted timeline per key and the version
    is forward filled, so the work stays linear even for keys with many events and many versions.
    """
    version_columns = keep or [name for name in versions.columns if name != on]
    version_rows = versions.dropna(subset=[on, version_time]).select(
        on,
        col(version_time).alias("_at"),
        lit(False).alias("_is_event"),
        col(tie_break).alias("_tie"),
        struct(*version_columns).alias("_version"),
    )
    event_rows = events.withColumns(
        {
            "_at": as_column(event_time) + seconds_interval(grace_seconds),
            "_is_event": lit(True),
        }
    )

    window_columns = {"_match": LastNonNull("_version")}
    if count_as:
        window_columns[count_as] = RunningSum(flag(~col("_is_event")))
    timeline = with_running_columns(
        event_rows.unionByName(version_rows, allowMissingColumns=True),
        WindowDefinition([on], ["_at", "_is_event", "_tie"], window_columns),
        census=census,
        tasks=tasks,
    )
    return (
        timeline.filter("_is_event")
        .select("*", "_match.*")
        .drop("_at", "_is_event", "_tie", "_version", "_match")
    )

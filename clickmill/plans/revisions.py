"""Report how a batch changed the gold tables, for downstream consumers of the previous values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count_if, when

from clickmill.operators.changes import DELETE, INSERT
from clickmill.operators.joins import null_safe_join
from clickmill.tables import DAILY_ACTIONS, SESSION_KEY


def session_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label current sessions `inserted`, `updated` or `unchanged` and add their previous values."""
    previous = before.select(
        *SESSION_KEY,
        col("event_count").alias("previous_event_count"),
        col("session_status").alias("previous_status"),
    )
    change_type = (
        when(col("previous_event_count").isNull(), "inserted")
        .when(col("previous_event_count") != col("event_count"), "updated")
        .otherwise("unchanged")
    )
    return null_safe_join(after, previous, SESSION_KEY, "left").select(
        *after.columns,
        change_type.alias("change_type"),
        "previous_event_count",
        "previous_status",
    )


def daily_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add the previous event count to each current daily row and flag days with a changed count."""
    previous = before.select(
        *DAILY_ACTIONS.key, col("event_count").alias("previous_event_count")
    )
    count_changed = ~col("event_count").eqNullSafe(col("previous_event_count"))
    return after.join(previous, list(DAILY_ACTIONS.key), "left").withColumn(
        "day_refreshed", bool_or(count_changed).over(Window.partitionBy("event_date"))
    )


def with_change_counts(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Add insert and delete counts from the silver change feed to each daily row."""
    counts = changes.groupBy(*DAILY_ACTIONS.key).agg(
        count_if(col("change_type") == INSERT).alias("inserted_events"),
        count_if(col("change_type") == DELETE).alias("deleted_events"),
    )
    joined = daily.join(counts, list(DAILY_ACTIONS.key), "left")
    return joined.fillna(0, ["inserted_events", "deleted_events"])

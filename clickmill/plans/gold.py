"""Gold layer tables: 30-minute user sessions and daily action metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
)

from clickmill.functions.clock import (
    SESSION_SECONDS,
    add_seconds,
    seconds_between,
    window_start,
)
from clickmill.functions.events import action_bit, is_action
from clickmill.tables import DAILY_ACTIONS, SESSION_KEY, USER_SESSIONS

MIN_ACTIVE_EVENTS = 3

# The only silver columns needed to build the two gold tables.
SUMMARIZED_COLUMNS = (
    "user_id",
    "platform",
    "event_type",
    "event_timestamp",
    "event_date",
)


def with_session_start(silver: DataFrame, seconds: int = SESSION_SECONDS) -> DataFrame:
    """Assign each event to a tumbling window. 10:29:59 and 10:30:00 fall in different windows."""
    return silver.withColumn("session_start", window_start("event_timestamp", seconds))


def session_status(active_from: int = MIN_ACTIVE_EVENTS) -> Column:
    """Classify a session as `active` or `passive` based on its `event_count`."""
    return expr(f"if(event_count >= {active_from}, 'active', 'passive')")


def session_aggregates() -> list[Column]:
    """Return fixed-size aggregates, so even hot keys are reduced before the single shuffle."""
    return [
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        count("event_timestamp").alias("event_count"),
        bit_or(action_bit()).alias("action_bits"),
        count_if(is_action("purchase")).alias("purchase_count"),
        count_if(is_action("add_to_cart")).alias("add_to_cart_count"),
    ]


def session_summaries(silver: DataFrame, seconds: int = SESSION_SECONDS) -> DataFrame:
    """Aggregate events into session summaries that can be merged into longer visits."""
    return (
        with_session_start(silver, seconds)
        .groupBy(*SESSION_KEY)
        .agg(*session_aggregates())
    )


def session_merge_aggregates() -> list[Column]:
    """Return aggregates that merge a session's partial `session_aggregates` results."""
    return [
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        bit_or("action_bits").alias("action_bits"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("add_to_cart_count").alias("add_to_cart_count"),
    ]


def format_sessions(
    summaries: DataFrame,
    seconds: int = SESSION_SECONDS,
    active_from: int = MIN_ACTIVE_EVENTS,
) -> DataFrame:
    """Convert session summaries to the sessions table schema."""
    derived_columns = {
        "session_status": session_status(active_from),
        "session_end": add_seconds("session_start", seconds),
        "session_duration_seconds": seconds_between("first_event", "last_event"),
        "unique_actions": bit_count("action_bits").cast("bigint"),
    }
    return summaries.withColumns(derived_columns).select(*USER_SESSIONS.columns)


def user_sessions(
    silver: DataFrame,
    seconds: int = SESSION_SECONDS,
    active_from: int = MIN_ACTIVE_EVENTS,
) -> DataFrame:
    """Return one row per user, platform and tumbling window.

    `session_start` and `session_end` are the window boundaries, while the duration runs from the
    first event to the last. Null platforms form their own group.
    """
    return format_sessions(session_summaries(silver, seconds), seconds, active_from)


def daily_action_counts(silver: DataFrame) -> DataFrame:
    """Compute event counts and exact distinct user counts per day and action.

    Spark also shuffles by user for the distinct count, so a high-volume day does not cause skew.
    """
    return silver.groupBy(*DAILY_ACTIONS.key).agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("unique_users")
    )


def with_daily_shares(counts: DataFrame) -> DataFrame:
    """Add the daily total and each action's share, using a window of at most six rows per day.

    Shares are rounded from doubles, so 23 of 160 gives 14.37 and a day may not sum to 100.
    """
    daily_total = F.sum("event_count").over(Window.partitionBy("event_date"))
    share_pct = try_divide("event_count", "total_daily_events") * 100
    return counts.withColumn("total_daily_events", daily_total).withColumn(
        "action_share_pct", share_pct.cast(DAILY_ACTIONS.columns["action_share_pct"])
    )


def daily_actions(silver: DataFrame) -> DataFrame:
    """Return one row per day and action with events, using a single scan of silver."""
    return with_daily_shares(daily_action_counts(silver))


def sort_by_date(daily: DataFrame) -> DataFrame:
    """Sort daily rows for display, since stored tables do not guarantee row order."""
    return daily.orderBy(*DAILY_ACTIONS.key)

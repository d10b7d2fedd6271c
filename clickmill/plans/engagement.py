"""Engagement reports: user profiles, gap-based sessionization, retention and active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from clickmill.functions.clock import SESSION_SECONDS, seconds_between, to_utc_date
from clickmill.functions.events import is_action
from clickmill.plans.gold import session_status

ACTIVITY_PERIODS = (1, 7, 30)


def user_engagement(sessions: DataFrame) -> DataFrame:
    """Build a profile per user. `main_platform` is the non-null platform with the most sessions."""
    additive_metrics = {
        "session_count": F.count("*"),
        "active_sessions": count_if(col("session_status") == "active"),
        "event_count": F.sum("event_count"),
        "purchase_count": F.sum("purchase_count"),
        "engaged_seconds": F.sum("session_duration_seconds"),
    }
    # Aggregate by (user, platform) and by (user, day) in a single pass.
    partial_aggregates = (
        sessions.withColumn("day", to_utc_date("session_start"))
        .groupingSets(
            [["user_id", "platform"], ["user_id", "day"]], "user_id", "platform", "day"
        )
        .agg(
            *(metric.alias(name) for name, metric in additive_metrics.items()),
            F.min("session_start").alias("first_session"),
            F.max("session_start").alias("last_session"),
        )
    )
    is_platform_row = col("day").isNull()
    platform_sort_key = struct(-col("session_count"), "platform")
    totals = {
        name: F.sum(when(is_platform_row, col(name))).alias(name)
        for name in additive_metrics
    }
    return partial_aggregates.groupBy("user_id").agg(
        totals["session_count"],
        totals["active_sessions"],
        F.count("day").alias("active_days"),
        totals["event_count"],
        totals["purchase_count"],
        totals["engaged_seconds"],
        F.min("first_session").alias("first_session"),
        F.max("last_session").alias("last_session"),
        F.min(when(col("platform").isNotNull(), platform_sort_key))["platform"].alias(
            "main_platform"
        ),
    )


def visits(summaries: DataFrame) -> DataFrame:
    """Merge `gold.session_summaries` into visits using a 30-minute inactivity timeout.

    A gap that long cannot occur within a session, so a visit is a sequence of whole sessions.
    The window therefore processes at most 48 rows per day per partition, whatever the event volume.
    """
    window_spec = Window.partitionBy("user_id", "platform").orderBy("first_event")
    idle_seconds = seconds_between("previous_event", "first_event")
    visit_summaries = (
        summaries.withColumn("previous_event", lag("last_event").over(window_spec))
        .withColumn("follows_a_break", idle_seconds >= SESSION_SECONDS)
        .withColumn("visit", count_if("follows_a_break").over(window_spec))
        .groupBy("user_id", "platform", "visit")
        .agg(
            F.min("first_event").alias("session_start"),
            F.max("last_event").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            bit_count(bit_or("action_bits")).cast("bigint").alias("unique_actions"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("add_to_cart_count").alias("add_to_cart_count"),
            F.count("*").alias("clock_windows"),
        )
    )
    return visit_summaries.select(
        "user_id",
        "platform",
        session_status().alias("session_status"),
        "session_start",
        "session_end",
        seconds_between("session_start", "session_end").alias(
            "session_duration_seconds"
        ),
        "event_count",
        "unique_actions",
        "purchase_count",
        "add_to_cart_count",
        "clock_windows",
    )


def compute_user_totals(
    silver: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute per-user counts, first/last seen times and last action, merging `previous_totals`.

    The last action is chosen by event time, so the result is independent of arrival order.
    """
    partial_totals = silver.select(
        "user_id",
        lit(1).alias("event_count"),
        is_action("add_to_cart").cast("int").alias("add_to_cart_count"),
        is_action("purchase").cast("int").alias("purchase_count"),
        col("event_timestamp").alias("first_seen"),
        col("event_timestamp").alias("last_seen"),
        col("event_type").alias("last_action"),
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(previous_totals)
    return partial_totals.groupBy("user_id").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("add_to_cart_count").alias("add_to_cart_count"),
        F.sum("purchase_count").alias("purchase_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(struct("last_seen", "last_action"))["last_action"].alias("last_action"),
    )


def weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention and buyer counts for cohorts defined by first active week."""
    user_weeks = silver.groupBy(
        "user_id", trunc("event_date", "week").alias("week")
    ).agg(bool_or(is_action("purchase")).alias("bought"))
    cohorts = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .withColumn("week_offset", (datediff("week", "cohort_week") / 7).cast("int"))
        .groupBy("cohort_week", "week_offset")
        .agg(
            F.count("*").alias("active_users"), count_if("bought").alias("buying_users")
        )
    )
    # Every user is active in their first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buying_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def rolling_active_users(
    silver: DataFrame, periods: Sequence[int] = ACTIVITY_PERIODS
) -> DataFrame:
    """Compute exact distinct user counts over the trailing `periods` for each day with events.

    Each active day covers the dates until the user's next one, which avoids double counting.
    Users are pre-aggregated by day and gap before being exploded across the covered dates.
    """
    max_period = max(periods)
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    exploded = (
        silver.select("user_id", "event_date")
        .distinct()
        .withColumn(
            "gap", least(datediff(next_active_date, "event_date"), lit(max_period))
        )
        .groupBy("event_date", "gap")
        .agg(F.count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
    )
    user_counts = {
        days: F.sum(when(col("age") < days, col("users"))) for days in periods
    }
    return (
        exploded.groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *(count.alias(f"users_{days}d") for days, count in user_counts.items()),
            (user_counts[min(periods)] / user_counts[max_period]).alias("stickiness"),
            (F.min("age") == 0).alias("has_events"),
        )
        .filter("has_events")
        .drop("has_events")
    )

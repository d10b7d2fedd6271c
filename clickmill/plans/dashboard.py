"""The nine dashboard queries over the two gold tables.

Three charts sum non-additive measures: shares, daily totals and distinct users. They follow
the dashboard's definitions, and `exact_measures` provides the correct values for comparison.
"""

from __future__ import annotations

from datetime import date
from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    try_divide,
    when,
)


class Selection(Enum):
    """Sentinel for an unset platform filter, since `None` selects the null platform."""

    ALL = "all"


def filter_by_day(daily: DataFrame, day: date | None = None) -> DataFrame:
    """Apply the date filter, which affects only the daily table."""
    return daily if day is None else daily.filter(col("event_date") == day)


def select_platform(
    sessions: DataFrame, platform: str | None | Selection = Selection.ALL
) -> DataFrame:
    """Apply the platform filter, which affects only the sessions table."""
    if platform is Selection.ALL:
        return sessions
    return sessions.filter(col("platform").eqNullSafe(platform))


def has_purchase() -> Column:
    """True for a session with at least one purchase."""
    return col("purchase_count") > 0


def purchase_measures() -> list[Column]:
    """Return the session page aggregates. Each ratio is null when its denominator is zero."""
    session_count = count("*")
    purchasing_sessions = count_if(has_purchase())
    purchases = coalesce(F.sum("purchase_count"), lit(0))
    return [
        session_count.alias("session_count"),
        purchasing_sessions.alias("purchasing_sessions"),
        purchases.alias("purchases"),
        try_divide(purchasing_sessions, session_count).alias("purchase_rate"),
        try_divide(purchases, purchasing_sessions).alias("avg_purchases"),
    ]


def action_share_breakdown(daily: DataFrame) -> DataFrame:
    """Sum daily shares per action. Days are weighted equally regardless of event volume."""
    return _sum_by(daily, "action_share_pct", "event_type")


def daily_event_trend(daily: DataFrame) -> DataFrame:
    """Sum event counts per action and day."""
    return _sum_by(daily, "event_count", "event_type", "event_date")


def total_daily_events(daily: DataFrame) -> DataFrame:
    """Sum event totals per day, counting the total once for each action type seen that day."""
    return _sum_by(daily, "total_daily_events", "event_date")


def unique_users_over_time(daily: DataFrame) -> DataFrame:
    """Sum unique users per day, counting a user once for each action type they performed."""
    return _sum_by(daily, "unique_users", "event_date")


def purchase_rate(sessions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the fraction of sessions with a purchase, overall or by `group_columns`."""
    metrics = sessions.groupBy(*group_columns).agg(*purchase_measures())
    return metrics.select(
        *group_columns, "session_count", "purchasing_sessions", "purchase_rate"
    )


def avg_purchases(sessions: DataFrame) -> DataFrame:
    """Compute the average number of purchases per purchasing session."""
    metrics = sessions.agg(*purchase_measures())
    return metrics.select("purchasing_sessions", "purchases", "avg_purchases")


def facet(df: DataFrame, column: str, other_filters: Column | None = None) -> DataFrame:
    """Count total rows and rows matching the other active filters for each facet value."""
    matches = lit(True) if other_filters is None else other_filters
    return df.groupBy(column).agg(
        count("*").alias("row_count"), count_if(matches).alias("matching_rows")
    )


def all_widgets(
    daily: DataFrame,
    sessions: DataFrame,
    day: date | None = None,
    platform: str | None | Selection = Selection.ALL,
) -> DataFrame:
    """Union all nine queries into rows of `widget`, `event_date`, `category` and `measure`.

    The filters apply only to the charts; the facets always list every value.
    """
    filtered_daily = filter_by_day(daily, day)
    filtered_sessions = select_platform(sessions, platform)
    widgets = [
        (
            "action_share_breakdown",
            action_share_breakdown(filtered_daily),
            "sum_action_share_pct",
        ),
        ("daily_event_trend", daily_event_trend(filtered_daily), "sum_event_count"),
        (
            "total_daily_events",
            total_daily_events(filtered_daily),
            "sum_total_daily_events",
        ),
        (
            "unique_users_over_time",
            unique_users_over_time(filtered_daily),
            "sum_unique_users",
        ),
        ("date_facet", facet(daily, "event_date"), "row_count"),
        ("purchase_rate", purchase_rate(filtered_sessions), "purchase_rate"),
        (
            "avg_purchases_per_purchasing_session",
            avg_purchases(filtered_sessions),
            "avg_purchases",
        ),
        (
            "purchase_rate_by_platform",
            purchase_rate(filtered_sessions, "platform"),
            "purchase_rate",
        ),
        ("platform_facet", facet(sessions, "platform"), "row_count"),
    ]
    return reduce(DataFrame.unionByName, (_widget_rows(*widget) for widget in widgets))


def exact_measures(silver: DataFrame) -> DataFrame:
    """Compute exact totals, distinct users and event-weighted shares by day, by action and overall.

    `summed_unique_users` is the user count obtained by summing the daily table, for comparison.
    """
    user_counts = silver.groupBy("event_date", "event_type", "user_id").count()
    grain = (
        when(grouping("event_date") == 0, "day")
        .when(grouping("event_type") == 0, "action")
        .otherwise("all")
    )
    grouped = user_counts.groupingSets(
        [["event_date"], ["event_type"], []], "event_date", "event_type"
    )
    totals = grouped.agg(
        grain.alias("grain"),
        F.sum("count").alias("event_count"),
        count_distinct("user_id").alias("unique_users"),
        count("*").alias("summed_unique_users"),
    )
    total_events = F.sum("event_count").over(Window.partitionBy("grain"))
    return totals.select(
        "grain",
        "event_date",
        "event_type",
        "event_count",
        "unique_users",
        (100 * col("event_count") / total_events).alias("share_pct"),
        "summed_unique_users",
    )


def _sum_by(daily: DataFrame, column: str, *group_columns: str) -> DataFrame:
    return daily.groupBy(*group_columns).agg(F.sum(column).alias(f"sum_{column}"))


def _widget_rows(name: str, result: DataFrame, measure: str) -> DataFrame:
    def resolve_column(*candidates: str) -> Column:
        return next(
            (col(name) for name in candidates if name in result.columns), lit(None)
        )

    return result.select(
        lit(name).alias("widget"),
        resolve_column("event_date").cast("date").alias("event_date"),
        resolve_column("event_type", "platform").cast("string").alias("category"),
        col(measure).cast("double").alias("measure"),
    )

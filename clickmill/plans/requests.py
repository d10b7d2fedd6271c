"""Compute dashboard metrics for a batch of reader requests.

The gold tables are pre-aggregated to one result per filter selection and then joined to the
requests, so the cost is O(requests + rows) rather than O(requests * rows).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    least,
    lit,
    struct,
    when,
)

from clickmill.functions.clock import to_utc_date
from clickmill.operators.joins import null_safe_join
from clickmill.plans.dashboard import purchase_measures
from clickmill.security.policies import first_visible_day
from clickmill.session import stage

_SUM_COLUMNS = ("event_count", "total_daily_events", "unique_users", "action_share_pct")
_DAILY_METRICS = ("day_count", *(f"sum_{name}" for name in _SUM_COLUMNS))


def daily_rows_per_reader(
    daily: DataFrame, privileges: DataFrame, today: date
) -> DataFrame:
    """Summarize the rows of the daily table visible to each reader as of `today`."""
    is_recent = col("event_date") >= first_visible_day(f"DATE '{today}'")
    stats_by_privilege = (
        daily.withColumn("privileged", explode(lit([True, False])))
        .filter(col("privileged") | is_recent)
        .groupBy("privileged")
        .agg(
            count("*").alias("visible_rows"),
            F.sum("event_count").alias("visible_events"),
            F.min("event_date").alias("first_visible_date"),
        )
    )
    reader_stats = privileges.join(broadcast(stats_by_privilege), "privileged", "left")
    return reader_stats.select("reader_name", *stats_by_privilege.columns).fillna(0)


def daily_page_metrics(
    requests: DataFrame, daily: DataFrame, privileges: DataFrame
) -> DataFrame:
    """Compute daily page totals per request, applying the reader's row filter and selected date.

    Unknown readers are unprivileged, and selecting a restricted date does not bypass the filter.
    """
    is_privileged = coalesce("privileged", lit(False))
    min_date = when(is_privileged, lit("0001-01-01").cast("date")).otherwise(
        first_visible_day("requested_on")
    )
    selected = col("selected_date")
    lookup_date = when(selected.isNull(), min_date).when(selected >= min_date, selected)
    dated_requests = requests.withColumn("requested_on", to_utc_date("requested_at"))
    request_keys = stage(
        null_safe_join(
            dated_requests, privileges.dropna(), ["reader_name"], "left"
        ).select(
            "request_id",
            is_privileged.alias("privileged"),
            lookup_date.alias("event_date"),
            selected.isNull().alias("and_later"),
        )
    )
    metrics = request_keys.join(
        _aggregate_metrics_by_day(daily, request_keys), "event_date", "left"
    ).select(
        "request_id",
        "privileged",
        when(col("and_later"), col("from_day"))
        .otherwise(col("on_day"))
        .alias("answer"),
    )
    return (
        metrics.select("request_id", "privileged", "answer.*")
        .withColumn(
            "sum_action_share_pct", col("sum_action_share_pct").cast("decimal(15,2)")
        )
        .fillna({"day_count": 0})
    )


def sessions_page_metrics(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute session page metrics per request, applying its platform filter."""
    platform_metrics = sessions.rollup("platform").agg(
        (grouping("platform") == 0).alias("chosen"), *purchase_measures()
    )
    has_filter = coalesce("platform_chosen", lit(False))
    platform = when(has_filter, col("selected_platform"))
    request_keys = requests.select(
        "request_id", has_filter.alias("chosen"), platform.alias("platform")
    )
    count_columns = ["session_count", "purchasing_sessions"]
    return (
        null_safe_join(request_keys, platform_metrics, ["chosen", "platform"], "left")
        .select("request_id", *count_columns, "purchase_rate", "avg_purchases")
        .fillna(0, count_columns)
    )


def _aggregate_metrics_by_day(daily: DataFrame, request_keys: DataFrame) -> DataFrame:
    """Total each date with data or requests, alone (`on_day`) and with later dates (`from_day`)."""
    daily_totals = (
        daily.unionByName(
            request_keys.select("event_date").dropna(), allowMissingColumns=True
        )
        .groupBy("event_date")
        .agg(
            least(count("event_type"), lit(1)).alias("day_count"),
            *(F.sum(name).alias(f"sum_{name}") for name in _SUM_COLUMNS),
        )
    )
    # An unpartitioned window is safe: one row per day, regardless of event or request volume.
    window = Window.orderBy(desc("event_date"))
    return daily_totals.select(
        "event_date",
        struct(*_DAILY_METRICS).alias("on_day"),
        struct(
            *(F.sum(name).over(window).alias(name) for name in _DAILY_METRICS)
        ).alias("from_day"),
    )

"""Queries for the dashboard's charts, counters and filters, with privileged read access."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.events import is_action
from clickmill.plans import dashboard, gold, requests
from clickmill.queries import inputs
from clickmill.queries.inputs import LAYERS_SQL

PURCHASE_MEASURES_SQL = """
count(purchase_count) AS session_count,
count(*) FILTER (purchase_count > 0) AS purchasing_sessions,
avg((purchase_count > 0)::INT) AS purchase_rate"""


def action_share_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each action's daily percentage shares (pie chart)."""
    return dashboard.action_share_breakdown(inputs.daily(spark, data_dir))


ACTION_SHARE_BREAKDOWN_SQL = f"""{LAYERS_SQL}
SELECT event_type, sum(action_share_pct)::DECIMAL(15, 2) AS sum_action_share_pct
FROM daily GROUP BY ALL"""


def daily_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per action and day (line chart)."""
    return dashboard.daily_event_trend(inputs.daily(spark, data_dir))


DAILY_EVENT_TREND_SQL = f"""{LAYERS_SQL}
SELECT event_type, event_date, count(*) AS sum_event_count FROM silver GROUP BY ALL"""


def total_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's event total, counted once per distinct action that day (bar chart)."""
    return dashboard.total_daily_events(inputs.daily(spark, data_dir))


TOTAL_DAILY_EVENTS_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(*) * count(DISTINCT event_type) AS sum_total_daily_events
FROM silver GROUP BY ALL"""


def unique_users_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's users, once per distinct action they performed (line chart)."""
    return dashboard.unique_users_over_time(inputs.daily(spark, data_dir))


UNIQUE_USERS_OVER_TIME_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(DISTINCT (event_type, user_id)) AS sum_unique_users
FROM silver GROUP BY ALL"""


def purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sessions with a purchase (counter)."""
    return dashboard.purchase_rate(inputs.sessions(spark, data_dir))


PURCHASE_RATE_SQL = f"{LAYERS_SQL} SELECT {PURCHASE_MEASURES_SQL} FROM sessions"


def avg_purchases_per_purchasing_session(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Average the purchase count over sessions with at least one purchase (counter)."""
    purchases_df = inputs.silver(spark, data_dir, is_action("purchase"))
    return dashboard.avg_purchases(gold.user_sessions(purchases_df))


AVG_PURCHASES_PER_PURCHASING_SESSION_SQL = f"""{LAYERS_SQL}
SELECT count(*) AS purchasing_sessions, coalesce(sum(purchase_count), 0)::BIGINT AS purchases,
       avg(purchase_count) AS avg_purchases
FROM sessions WHERE purchase_count > 0"""


def purchase_rate_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sessions with a purchase per platform (bar chart)."""
    return dashboard.purchase_rate(inputs.sessions(spark, data_dir), "platform")


PURCHASE_RATE_BY_PLATFORM_SQL = f"""{LAYERS_SQL}
SELECT platform, {PURCHASE_MEASURES_SQL} FROM sessions GROUP BY platform"""


def date_facet(
    spark: SparkSession, data_dir: str, event_type: str = "purchase"
) -> DataFrame:
    """Count daily aggregate rows per date, in total and matching `event_type` (date filter)."""
    daily_df = inputs.daily(spark, data_dir)
    return dashboard.facet(daily_df, "event_date", col("event_type") == event_type)


DATE_FACET_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(*) AS row_count, count(*) FILTER (event_type = 'purchase') AS matching_rows
FROM daily GROUP BY ALL"""


def platform_facet(
    spark: SparkSession, data_dir: str, status: str = "active"
) -> DataFrame:
    """Count sessions per platform, in total and matching `status` (platform filter)."""
    sessions_df = inputs.sessions(spark, data_dir)
    return dashboard.facet(sessions_df, "platform", col("session_status") == status)


PLATFORM_FACET_SQL = f"""{LAYERS_SQL}
SELECT platform, count(*) AS row_count, count(*) FILTER (event_count >= 3) AS matching_rows
FROM sessions GROUP BY ALL"""


def filter_by_date(
    spark: SparkSession, data_dir: str, day: date = inputs.TODAY
) -> DataFrame:
    """Return the daily aggregates used by the charts when filtered to `day`."""
    return gold.daily_actions(
        inputs.silver(spark, data_dir, only=col("event_date") == day)
    )


FILTER_BY_DATE_SQL = (
    f"{LAYERS_SQL} SELECT * FROM daily WHERE event_date = '{inputs.TODAY}'"
)


def filter_by_platform(
    spark: SparkSession, data_dir: str, platform: str | None = "mobile"
) -> DataFrame:
    """Return the sessions used by the counters when filtered to `platform`."""
    return dashboard.select_platform(inputs.sessions(spark, data_dir), platform)


FILTER_BY_PLATFORM_SQL = (
    f"{LAYERS_SQL} SELECT * FROM sessions WHERE platform = 'mobile'"
)


def has_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 0/1 `has_purchase` flag to each session; its mean is the purchase rate."""
    purchase_flag = dashboard.has_purchase().cast("int")
    return inputs.sessions(spark, data_dir).withColumn("has_purchase", purchase_flag)


HAS_PURCHASE_SQL = (
    f"{LAYERS_SQL} SELECT *, sign(purchase_count)::INT AS has_purchase FROM sessions"
)


def purchasing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions with at least one purchase."""
    return inputs.sessions(spark, data_dir).filter(dashboard.has_purchase())


PURCHASING_SESSIONS_SQL = (
    f"{LAYERS_SQL} SELECT * FROM sessions WHERE purchase_count > 0"
)


def exact_dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals, distinct users and shares, which three charts overstate by summing."""
    return dashboard.exact_measures(inputs.silver(spark, data_dir))


EXACT_DASHBOARD_MEASURES_SQL = f"""{LAYERS_SQL}
SELECT CASE WHEN event_date IS NOT NULL THEN 'day' WHEN event_type IS NOT NULL THEN 'action'
            ELSE 'all' END AS grain,
       event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       100 * count(*) / (SELECT count(*) FROM silver) AS share_pct,
       count(DISTINCT (event_date, event_type, user_id)) AS summed_unique_users
FROM silver GROUP BY GROUPING SETS (event_date, event_type, ()) HAVING count(*) > 0"""


def sessions_page_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sessions page metrics for each request, applying its platform filter."""
    requests_df = inputs.table(spark, data_dir, "dashboard_requests")
    return requests.sessions_page_metrics(requests_df, inputs.sessions(spark, data_dir))


SESSIONS_PAGE_PER_REQUEST_SQL = f"""{LAYERS_SQL},
answers AS (
    SELECT platform_chosen, selected_platform, {PURCHASE_MEASURES_SQL},
           avg(purchase_count) FILTER (purchase_count > 0) AS avg_purchases
    FROM (SELECT DISTINCT platform_chosen, selected_platform FROM dashboard_requests)
    LEFT JOIN sessions
      ON platform_chosen IS NOT TRUE OR platform IS NOT DISTINCT FROM selected_platform
    GROUP BY ALL)
SELECT request_id, session_count, purchasing_sessions, purchase_rate, avg_purchases
FROM dashboard_requests r
JOIN answers a ON a.platform_chosen IS NOT DISTINCT FROM r.platform_chosen
              AND a.selected_platform IS NOT DISTINCT FROM r.selected_platform"""

"""Engagement, navigation and conversion analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import is_action
from clickmill.plans import (
    acquisition,
    conversion,
    engagement,
    gold,
    identity,
    navigation,
)
from clickmill.queries import inputs
from clickmill.queries.inputs import LAYERS_SQL

SESSION_ORDER_SQL = """
PARTITION BY user_id, platform, session_start ORDER BY event_timestamp, event_id, event_type, uri"""


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one engagement profile per user."""
    return engagement.user_engagement(inputs.sessions(spark, data_dir))


USER_ENGAGEMENT_SQL = f"""{LAYERS_SQL}
SELECT user_id, count(*) AS session_count, count(*) FILTER (event_count >= 3) AS active_sessions,
       count(DISTINCT session_start::DATE) AS active_days, sum(event_count)::BIGINT AS event_count,
       sum(purchase_count)::BIGINT AS purchase_count,
       sum(session_duration_seconds)::BIGINT AS engaged_seconds,
       min(session_start) AS first_session, max(session_start) AS last_session,
       first(platform ORDER BY on_platform DESC, platform) AS main_platform
FROM (SELECT *, count(platform) OVER (PARTITION BY user_id, platform) AS on_platform FROM sessions)
GROUP BY user_id"""


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity timeout and count the tumbling windows per session."""
    return engagement.visits(gold.session_summaries(inputs.silver(spark, data_dir)))


INACTIVITY_SESSIONS_SQL = f"""{LAYERS_SQL},
gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_id, platform ORDER BY event_timestamp) AS gap
    FROM session_events),
numbered AS (
    SELECT * RENAME (session_start AS half_hour),
           count(*) FILTER (gap >= INTERVAL 30 MINUTE) OVER (
               PARTITION BY user_id, platform ORDER BY event_timestamp) AS visit
    FROM gaps)
SELECT user_id, platform, if(count(*) >= 3, 'active', 'passive') AS session_status,
       min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       date_diff('second', session_start, session_end) AS session_duration_seconds,
       count(*) AS event_count, count(DISTINCT event_type) AS unique_actions,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
       count(DISTINCT half_hour) AS clock_windows
FROM numbered GROUP BY user_id, platform, visit"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts by week for each weekly cohort of new users."""
    return engagement.weekly_retention(inputs.silver(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""{LAYERS_SQL},
members AS (
    SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
    FROM silver GROUP BY user_id),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users FROM members)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS week_offset, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       active_users / cohort_users AS retention
FROM silver JOIN cohorts USING (user_id) GROUP BY cohort_week, week_offset, cohort_users"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts."""
    return engagement.rolling_active_users(inputs.silver(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT event_date FROM silver)
JOIN (SELECT DISTINCT event_date AS day, user_id FROM silver)
  ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date"""


def purchase_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily purchase rate, the rolling 7-day rate and its week-over-week change."""
    return conversion.purchase_rate_trend(inputs.sessions(spark, data_dir))


PURCHASE_RATE_TREND_SQL = f"""{LAYERS_SQL}
SELECT *, purchasing_sessions / session_count AS purchase_rate,
       sum(purchasing_sessions) OVER this_week / sum(session_count) OVER this_week AS rate_7d,
       rate_7d - sum(purchasing_sessions) OVER last_week / sum(session_count) OVER last_week
           AS change_7d
FROM (SELECT session_start::DATE AS event_date, count(*) AS session_count,
             count(*) FILTER (purchase_count > 0) AS purchasing_sessions
      FROM sessions GROUP BY ALL)
WINDOW this_week AS (ORDER BY event_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
       last_week AS (ORDER BY event_date RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per platform at each funnel stage: page view, add to cart and purchase."""
    return conversion.session_funnel(inputs.silver(spark, data_dir))


SESSION_FUNNEL_SQL = f"""{LAYERS_SQL},
steps AS (
    SELECT platform, (user_id, session_start) AS session, event_type, event_timestamp AS moment
    FROM session_events),
views AS (
    SELECT *, bool_or(event_type = 'pageview') OVER (
        PARTITION BY platform, session ORDER BY moment) AS has_viewed
    FROM steps),
carts AS (
    SELECT *, bool_or(has_viewed AND event_type = 'add_to_cart') OVER (
        PARTITION BY platform, session ORDER BY moment) AS has_carted
    FROM views)
SELECT platform, count(DISTINCT session) AS session_count,
       count(DISTINCT session) FILTER (has_viewed) AS viewed,
       count(DISTINCT session) FILTER (has_carted) AS carted,
       count(DISTINCT session) FILTER (has_carted AND event_type = 'purchase') AS purchased,
       purchased / nullif(viewed, 0) AS conversion
FROM carts GROUP BY platform"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with an add-to-cart but no purchase, and the user's next purchase time."""
    return conversion.abandoned_carts(
        inputs.silver(spark, data_dir, conversion.is_shopping_event())
    )


ABANDONED_CARTS_SQL = f"""{LAYERS_SQL}
SELECT carts.*, min(event_timestamp) AS next_purchase_at,
       min(date_diff('second', last_cart_at, event_timestamp)) AS seconds_to_purchase
FROM (SELECT user_id, platform, session_start, count(*) AS add_to_cart_count,
             max(event_timestamp) AS last_cart_at
      FROM session_events WHERE event_type IN ('add_to_cart', 'purchase')
      GROUP BY ALL HAVING bool_and(event_type = 'add_to_cart')) carts
LEFT JOIN (FROM silver WHERE event_type = 'purchase') purchases
  ON purchases.user_id = carts.user_id AND event_timestamp >= last_cart_at
GROUP BY ALL"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the page of the user's most recent add-to-cart event."""
    return conversion.purchase_attribution(
        inputs.silver(spark, data_dir, conversion.is_shopping_event())
    )


PURCHASE_ATTRIBUTION_SQL = f"""{LAYERS_SQL}
SELECT page, count(*) AS purchases, count(DISTINCT p.user_id) AS buyers,
       avg(date_diff('second', carted_at, event_timestamp)) AS avg_seconds
FROM (FROM silver WHERE event_type = 'purchase') p
ASOF LEFT JOIN (SELECT user_id, event_timestamp AS carted_at, min(page) AS page
                FROM session_events WHERE event_type = 'add_to_cart' GROUP BY ALL) c
  ON c.user_id = p.user_id AND event_timestamp >= carted_at
GROUP BY page"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize in-session action transitions and their timing, including entries and exits."""
    return navigation.action_transitions(_session_paths(spark, data_dir))


ACTION_TRANSITIONS_SQL = f"""{LAYERS_SQL},
moves AS (
    SELECT event_type AS from_action, lead(event_type, 1, 'end') OVER session AS to_action,
           date_diff('second', event_timestamp, lead(event_timestamp) OVER session) AS seconds
    FROM session_events WINDOW session AS ({SESSION_ORDER_SQL})
    UNION ALL
    SELECT 'start', event_type, NULL
    FROM session_events QUALIFY row_number() OVER ({SESSION_ORDER_SQL}) = 1)
SELECT from_action, to_action, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability,
       avg(seconds) AS avg_seconds
FROM moves GROUP BY from_action, to_action"""


def top_pages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages for each day."""
    return navigation.top_pages_per_day(
        inputs.silver(spark, data_dir, is_action("pageview"))
    )


TOP_PAGES_PER_DAY_SQL = f"""{LAYERS_SQL}
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY pageviews DESC, unique_users DESC, page)::INT
           AS position,
       page, pageviews, unique_users
FROM (SELECT event_date, page, count(*) AS pageviews, count(DISTINCT user_id) AS unique_users
      FROM session_events WHERE event_type = 'pageview' GROUP BY ALL)
QUALIFY position <= 10"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank from in-session navigation."""
    return navigation.page_importance(_session_paths(spark, data_dir))


PAGE_IMPORTANCE_SQL = f"""{LAYERS_SQL},
moves AS MATERIALIZED (
    SELECT source, target, count(*) AS times,
           count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT page AS source, lead(page) OVER ({SESSION_ORDER_SQL}) AS target
          FROM session_events)
    WHERE source <> target GROUP BY source, target),
ranks AS (
    SELECT 0 AS step, page, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT page FROM session_events)
    UNION ALL
    SELECT step + 1, page,
           0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * sum(
               if(page IN (SELECT source FROM moves), 0, score)) OVER ()) / count(*) OVER ()
    FROM ranks
    LEFT JOIN (SELECT target AS page, sum(score * share) AS inflow
               FROM ranks JOIN moves ON source = page GROUP BY target) USING (page)
    WHERE step < 20)
SELECT page, coalesce(sum(times), 0)::BIGINT AS moves_in, score
FROM ranks LEFT JOIN moves ON target = page WHERE step = 20 GROUP BY ALL"""


def purchase_probability_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to purchase."""
    return navigation.purchase_probability_by_page(_session_paths(spark, data_dir))


PURCHASE_PROBABILITY_BY_PAGE_SQL = f"""{LAYERS_SQL},
outcomes AS MATERIALIZED (
    SELECT page, lead(page) OVER session AS next_page, lead(event_type) OVER session AS next_action
    FROM session_events WINDOW session AS ({SESSION_ORDER_SQL})
    QUALIFY NOT bool_or(event_type = 'purchase') OVER session),
chances AS (
    SELECT 0 AS step, page, count(*) AS event_count, 0::DOUBLE AS chance FROM outcomes GROUP BY page
    UNION ALL
    SELECT own.step + 1, own.page, own.event_count,
           avg(if(next_action = 'purchase', 1, coalesce(next.chance, 0)))
    FROM chances own JOIN outcomes USING (page) LEFT JOIN chances next ON next.page = next_page
    WHERE own.step < 20 GROUP BY ALL)
SELECT page, event_count, chance AS purchase_probability FROM chances WHERE step = 20"""


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into connected components linked by shared event ids."""
    return identity.linked_users(inputs.silver(spark, data_dir))


LINKED_USER_IDS_SQL = f"""{LAYERS_SQL},
senders AS (SELECT DISTINCT event_id, user_id FROM silver WHERE event_id <> '' AND user_id <> ''),
links AS MATERIALIZED (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM senders a JOIN senders b USING (event_id)),
users AS (SELECT user_id AS member, count(*) AS events FROM silver GROUP BY ALL),
reached AS (
    SELECT member AS user_id, member FROM users
    UNION
    SELECT user_id, other FROM reached JOIN links ON one = member)
SELECT user_id, min(member) AS group_id, count(*) AS group_users,
       sum(events)::BIGINT AS group_events
FROM reached JOIN users USING (member) GROUP BY user_id"""


def entry_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session bounce and purchase rates for each entry page."""
    return acquisition.entry_pages(inputs.silver(spark, data_dir))


ENTRY_PAGE_PERFORMANCE_SQL = f"""{LAYERS_SQL}
SELECT page, count(*) AS session_count, count(*) FILTER (events = 1) AS bounces,
       count(*) FILTER (bought) AS purchasing_sessions, bounces / session_count AS bounce_rate,
       purchasing_sessions / session_count AS purchase_rate
FROM (SELECT first(page ORDER BY event_timestamp, event_id, event_type, uri) AS page,
             count(*) AS events, bool_or(event_type = 'purchase') AS bought
      FROM session_events GROUP BY user_id, platform, session_start)
GROUP BY page"""

# Conversion report grouped by URL query parameter `{parameter}`, for events matching `{condition}`.
PURCHASES_AFTER_TEMPLATE = r""",
labelled AS (
    SELECT *, max(event_timestamp) FILTER (event_type = 'purchase')
                  OVER (PARTITION BY user_id, platform, session_start) AS bought_at,
           string_split(regexp_extract(uri, '^[^?#]*\?([^#]*)', 1), '&') AS pairs,
           [pair FOR pair IN pairs IF starts_with(pair, '{parameter}=')][1] AS first_pair,
           first_pair[length('{parameter}=') + 1:] AS label
    FROM session_events)
SELECT label AS {name}, count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT (user_id, platform, session_start)) AS session_count,
       count(DISTINCT (user_id, platform, session_start)) FILTER (bought_at >= event_timestamp)
           AS purchasing_sessions,
       purchasing_sessions / session_count AS purchase_rate
FROM labelled WHERE label <> '' AND {condition} GROUP BY label"""


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and purchase rate for each value of the `campaign` URL parameter."""
    silver = inputs.silver(spark, data_dir, acquisition.has_query_or_is_purchase())
    return acquisition.campaign_conversion(silver)


CAMPAIGN_CONVERSION_SQL = LAYERS_SQL + PURCHASES_AFTER_TEMPLATE.format(
    name="campaign", parameter="campaign", condition="true"
)


def search_term_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and post-search purchase rate for each search term."""
    silver = inputs.silver(spark, data_dir, acquisition.has_query_or_is_purchase())
    return acquisition.search_term_conversion(silver)


SEARCH_TERM_CONVERSION_SQL = LAYERS_SQL + PURCHASES_AFTER_TEMPLATE.format(
    name="search_term", parameter="q", condition="event_type = 'search'"
)


def _session_paths(spark: SparkSession, data_dir: str) -> navigation.SessionPaths:
    # Check skew on bronze: it gives an upper bound on session size without needing deduplication.
    skewed = navigation.has_skewed_sessions(inputs.bronze(spark, data_dir))
    return navigation.SessionPaths(inputs.silver(spark, data_dir), skewed)

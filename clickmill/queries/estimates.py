"""Sketch, sampling and model queries, evaluated by error bounds and holdout accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.jobs.dev_sample import is_sampled, write_dev_sample
from clickmill.models import (
    anomalies,
    forecast,
    platforms,
    purchases,
    recommendations,
    segments,
)
from clickmill.plans import gold, sketches
from clickmill.queries import inputs
from clickmill.queries.inputs import LAYERS_SQL
from clickmill.sources.warehouse import SnapshotTable

# Models train on the first ten weeks of the quarter; the last three are held out.
TRAIN_BEFORE = date(2024, 3, 11)


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily action counts with approximate distinct user counts."""
    return sketches.approx_daily_users(
        sketches.daily_user_sketches(inputs.silver(spark, data_dir))
    )


def approx_unique_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a user sketch per day and action, then merge them to estimate users per period."""
    table = SnapshotTable(inputs.scratch_warehouse(spark), sketches.USER_SKETCHES)
    sketches_df = table.replace(
        sketches.daily_user_sketches(inputs.silver(spark, data_dir))
    )
    return sketches.approx_users_per_period(sketches_df)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration per platform and status."""
    return sketches.approx_duration_quantiles(inputs.sessions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter user IDs in the raw events using bounded memory."""
    return sketches.heavy_users(inputs.raw(spark, data_dir))


APPROX_HEAVY_USERS_SQL = """
SELECT user_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM delivered_events WHERE user_id IS NOT NULL
GROUP BY user_id QUALIFY approx_rows * 1000 >= total_rows"""


def sample_users_for_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write masked sessions for a deterministic 10% sample of users to a separate namespace."""
    sessions_df = gold.user_sessions(inputs.silver(spark, data_dir, is_sampled()))
    return write_dev_sample(inputs.scratch_warehouse(spark), sessions_df)


def session_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a purchase classifier on non-purchase session activity and score later sessions."""
    return purchases.predict_purchase_probability(
        inputs.silver(spark, data_dir), TRAIN_BEFORE
    )


def missing_platform_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict web or mobile for sessions with a missing platform and for held-out sessions."""
    return platforms.infer_platforms(inputs.silver(spark, data_dir), TRAIN_BEFORE)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their action distribution."""
    return segments.user_segments(inputs.silver(spark, data_dir))


def daily_action_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each action's first 12 weeks and return forecast and actual counts for week 13."""
    return forecast.forecast_next_week(
        inputs.daily(spark, data_dir), inputs.FIRST_DAY, weeks=12
    )


DAILY_ACTION_FORECAST_SQL = f"""{LAYERS_SQL},
series AS (
    SELECT event_type, event_date, day, day % 7 AS weekday, coalesce(event_count, 0) AS events
    FROM (SELECT unnest(['click', 'pageview', 'scroll', 'add_to_cart', 'purchase', 'search'])
                     AS event_type,
                 day, DATE '{inputs.FIRST_DAY}' + day::INT AS event_date
          FROM range(91) days(day))
    LEFT JOIN daily USING (event_date, event_type)),
fits AS (
    SELECT event_type, weekday, avg(day) AS mean_day, avg(events) AS mean_events,
           avg(regr_slope(events, day)) OVER (PARTITION BY event_type) AS slope
    FROM series WHERE day < 84 GROUP BY event_type, weekday)
SELECT event_type, event_date, mean_events + slope * (day - mean_day) AS forecast_count,
       slope AS daily_growth, events AS actual_count
FROM series JOIN fits USING (event_type, weekday) WHERE day >= 84"""


def page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unvisited pages that each user is most likely to visit next."""
    train_df = inputs.silver(spark, data_dir, col("event_date") < TRAIN_BEFORE)
    return recommendations.recommend_pages(train_df, TRAIN_BEFORE)


def unusual_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session and flag crawlers and shared user IDs."""
    return anomalies.unusual_sessions(inputs.silver(spark, data_dir))

"""Flag sessions from crawlers and shared user ids, which distort engagement and purchase rates."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    log,
    percentile_approx,
    when,
)

from clickmill.functions.clock import seconds_between, to_utc_date
from clickmill.functions.events import is_action, strip_query_and_fragment
from clickmill.operators.joins import null_safe_join
from clickmill.plans.gold import with_session_start
from clickmill.session import stage
from clickmill.tables import SESSION_KEY

# Activity has a long tail: loyal customers reach three standard deviations, but rarely four.
ANOMALY_SCORE_THRESHOLD = 4.0

# Floor on the standard deviation, so small differences are not outliers when variance is low.
MIN_SPREAD = 0.5


def unusual_sessions(
    silver: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Return each session with two scores and a `verdict`: `shared_id`, `crawler` or `ordinary`.

    A crawler requests far more pages, at a far higher rate, than a person does in a 30-minute
    session. A shared id has far more sessions, in total and per day, than a single person. Both
    scores are robust z-scores against a baseline estimated from the same unlabelled data.
    """
    duration_minutes = (
        seconds_between("min(event_timestamp)", "max(event_timestamp)") / 60 + 1
    )
    sessions = stage(
        with_session_start(silver)
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("event_count"),
            count_if(is_action("purchase")).alias("purchase_count"),
            count_distinct(strip_query_and_fragment("uri")).alias("page_count"),
            (count("*") / duration_minutes).alias("events_per_minute"),
        )
    )
    active_days = count_distinct(to_utc_date("session_start"))
    users = stage(
        sessions.groupBy("user_id").agg(
            count("*").alias("user_sessions"),
            (count("*") / active_days).alias("user_sessions_a_day"),
        )
    )
    scores = {
        "crawler_score": _robust_log_score(
            sessions, "event_count", "page_count", "events_per_minute"
        ),
        "shared_id_score": _robust_log_score(
            users, "user_sessions", "user_sessions_a_day"
        ),
    }
    verdict = (
        when(greatest(*scores) < threshold, "ordinary")
        .when(col("shared_id_score") >= col("crawler_score"), "shared_id")
        .otherwise("crawler")
    )
    scored_df = null_safe_join(sessions, users, ["user_id"]).withColumns(scores)
    return scored_df.withColumns(
        {"verdict": verdict, "is_unusual": verdict != "ordinary"}
    )


def _robust_log_score(df: DataFrame, *columns: str) -> Column:
    """Return a robust z-score of the mean log of `columns`, which must be positive.

    Location and scale are estimated from quantiles of `df` to limit the influence of outliers.
    """
    mean_log = sum(log(name) for name in columns) / len(columns)
    median, p90 = df.agg(percentile_approx(mean_log, [0.5, 0.9])).first()[0] or (
        0.0,
        0.0,
    )
    return (mean_log - median) / max(
        (p90 - median) / NormalDist().inv_cdf(0.9), MIN_SPREAD
    )

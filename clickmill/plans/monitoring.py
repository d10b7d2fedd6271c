"""Monitor the event feed for aggregate anomalies: outages, surges and misspelled actions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    lower,
    median,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    trim,
    unix_seconds,
    when,
)

from clickmill.functions.clock import HOUR_SECONDS
from clickmill.functions.events import ACTIONS
from clickmill.plans.layers import TimeRange

HOURS_PER_WEEK = 7 * 24

# Each hour's baseline uses the same hour of the week, up to this many weeks before and after.
BASELINE_WEEKS = 4

# An hour is anomalous only if it reaches both thresholds: ratio to the baseline and z-score.
ANOMALY_RATIO_THRESHOLD = 1.5
ANOMALY_DEVIATION_THRESHOLD = 3.5

MAX_EDIT_DISTANCE = 2


def hourly_volume(silver: DataFrame, period: TimeRange) -> DataFrame:
    """Classify each full hour of `period` as `drop`, `surge` or `normal` against its baseline.

    Compares distinct users rather than events so that a crawler does not trigger an alert. The
    baseline is a median, which is robust to outliers. Hours with no events count as 0.
    """
    start_hour = math.ceil(period.start / HOUR_SECONDS)
    end_hour = period.end // HOUR_SECONDS
    in_period = col("hour").between(start_hour, end_hour - 1)
    hourly_counts = (
        silver.select(floor(unix_seconds("event_timestamp") / HOUR_SECONDS), "user_id")
        .union(
            silver.sparkSession.range(start_hour, end_hour).withColumn(
                "user_id", lit(None)
            )
        )
        .toDF("hour", "user_id")
        .filter(in_period)
        .groupBy("hour")
        .agg(count("user_id").alias("events"), count_distinct("user_id").alias("users"))
    )
    week_offset = explode(sequence(lit(-BASELINE_WEEKS), lit(BASELINE_WEEKS)))
    is_same_week = col("weeks_away") == 0
    with_baseline = (
        hourly_counts.withColumn("weeks_away", week_offset)
        .withColumn("hour", col("hour") + col("weeks_away") * HOURS_PER_WEEK)
        .filter(in_period)
        .groupBy(timestamp_seconds(col("hour") * HOUR_SECONDS).alias("hour_start"))
        .agg(
            F.max(when(is_same_week, col("events"))).alias("event_count"),
            F.max(when(is_same_week, col("users"))).alias("unique_users"),
            median(when(~is_same_week, col("users"))).alias("usual_users"),
        )
    )
    users = col("unique_users")
    baseline = col("usual_users")
    # Variance-stabilizing transform: for a Poisson count, 2 * sqrt(count) has a stddev of about 1.
    z_score = 2 * (sqrt(users) - sqrt(baseline))
    status = (
        when(
            (z_score >= ANOMALY_DEVIATION_THRESHOLD)
            & (users >= baseline * ANOMALY_RATIO_THRESHOLD),
            "surge",
        )
        .when(
            (z_score <= -ANOMALY_DEVIATION_THRESHOLD)
            & (users * ANOMALY_RATIO_THRESHOLD <= baseline),
            "drop",
        )
        .otherwise("normal")
    )
    return with_baseline.withColumns({"deviations": z_score, "verdict": status})


def rejected_actions(raw: DataFrame) -> DataFrame:
    """Summarize each action rejected by silver and suggest the closest valid action.

    `likely_action` is null if there is no match within `MAX_EDIT_DISTANCE`, e.g. a new event type.
    """
    invalid_actions = (
        raw.filter(~col("action").isin(*ACTIONS))
        .groupBy("action")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_filename").alias("file_count"),
            F.min("generation_time").alias("first_delivered"),
            F.max("generation_time").alias("last_delivered"),
        )
    )
    normalized = lower(trim("action"))
    candidates = (
        struct(levenshtein(normalized, action).alias("errors"), action.alias("name"))
        for action in map(lit, ACTIONS)
    )
    best_match = least(*candidates)
    likely_action = when(best_match["errors"] <= MAX_EDIT_DISTANCE, best_match["name"])
    return invalid_actions.withColumn("likely_action", likely_action)

"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from clickmill.functions.events import is_action
from clickmill.operators.heavy_hitters import heavy_hitters
from clickmill.sources.warehouse import TableSpec

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

USER_SKETCHES = TableSpec(
    name="gold_daily_user_sketches",
    columns={
        "event_date": "date",
        "event_type": "string",
        "event_count": "bigint",
        "user_sketch": "binary",
    },
    comment="A mergeable HyperLogLog sketch of the users of each day and action",
    quality="gold",
    key=("event_date", "event_type"),
    sort_by=("event_date",),
)


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of users per day and action."""
    # Hash first: the sketch ignores empty strings, but an empty user id still counts as a user.
    sketch = hll_sketch_agg(xxhash64("user_id"), REGISTER_BITS)
    return silver.groupBy(*USER_SKETCHES.key).agg(
        count("*").alias("event_count"), sketch.alias("user_sketch")
    )


def approx_daily_users(sketches: DataFrame) -> DataFrame:
    """Return daily action counts with estimated distinct users."""
    estimate = hll_sketch_estimate("user_sketch")
    return sketches.withColumn("approx_unique_users", estimate).drop("user_sketch")


def approx_users_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and buyers by day, week, month and all time from sketches alone."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "month": trunc("event_date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    user_sketch = hll_union_agg("user_sketch")
    buyer_sketch = hll_union_agg(when(is_action("purchase"), col("user_sketch")))
    return (
        sketches.select("event_type", "user_sketch", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            hll_sketch_estimate(user_sketch).alias("approx_users"),
            hll_sketch_estimate(buyer_sketch).alias("approx_buyers"),
        )
    )


def approx_duration_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 session duration per platform and status."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "session_duration_seconds",
        [pct / 100 for pct in percentiles],
        QUANTILE_ACCURACY,
    )
    return sessions.groupBy("platform", "session_status").agg(
        count("*").alias("session_count"),
        *(
            quantiles[index].alias(f"p{pct}_seconds")
            for index, pct in enumerate(percentiles)
        ),
    )


def heavy_users(raw: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find user ids with at least 1/`one_in` of raw rows, such as shared ids, crawlers or loops."""
    return heavy_hitters(raw, "user_id", one_in).withColumnRenamed(
        "row_count", "approx_rows"
    )

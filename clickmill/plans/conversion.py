"""Conversion reports: session funnel, purchase rate trend, cart abandonment and attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from clickmill.functions.clock import SESSION_SECONDS, seconds_between, to_utc_date
from clickmill.functions.events import is_action, strip_query_and_fragment
from clickmill.operators.joins import asof_join, null_safe_join
from clickmill.plans.dashboard import purchase_rate
from clickmill.plans.gold import with_session_start
from clickmill.session import stage
from clickmill.tables import SESSION_KEY

CART_LOOKBACK_SECONDS = SESSION_SECONDS


def is_shopping_event() -> Column:
    """True for add-to-cart and purchase events, the only events the cart reports need."""
    return is_action("add_to_cart") | is_action("purchase")


def purchase_rate_trend(sessions: DataFrame) -> DataFrame:
    """Compute the daily purchase rate, the rolling 7-day rate and its week-over-week change."""
    daily_rates = purchase_rate(
        sessions.withColumn("day", to_utc_date("session_start")), "day"
    )
    # Each day contributes to its own date and the next 13, so date gaps need no filling.
    exploded = daily_rates.withColumn("age", explode(sequence(lit(0), lit(13))))

    def rolling_sum(column: str, min_age: int, max_age: int) -> Column:
        return F.sum(when(col("age").between(min_age, max_age), col(column)))

    def rolling_rate(min_age: int, max_age: int) -> Column:
        purchasing_sessions = rolling_sum("purchasing_sessions", min_age, max_age)
        return purchasing_sessions / rolling_sum("session_count", min_age, max_age)

    trend = exploded.groupBy(date_add("day", "age").alias("event_date")).agg(
        rolling_sum("session_count", 0, 0).alias("session_count"),
        rolling_sum("purchasing_sessions", 0, 0).alias("purchasing_sessions"),
        rolling_rate(0, 0).alias("purchase_rate"),
        rolling_rate(0, 6).alias("rate_7d"),
        (rolling_rate(0, 6) - rolling_rate(7, 13)).alias("change_7d"),
    )
    return trend.filter(col("session_count").isNotNull())


def session_funnel(silver: DataFrame) -> DataFrame:
    """Count sessions per platform at each ordered funnel step: page view, cart, purchase.

    Events in the same second are treated as being in order.
    """
    steps = (
        with_session_start(silver)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(_action_timestamp("pageview")).alias("first_view"),
            # The set holds at most 1800 timestamps, one per second of a 30-minute session.
            collect_set(_action_timestamp("add_to_cart")).alias("carts"),
            F.max(_action_timestamp("purchase")).alias("last_purchase"),
        )
        .withColumn(
            "cart", array_min(F.filter("carts", lambda ts: ts >= col("first_view")))
        )
    )
    funnel = steps.groupBy("platform").agg(
        count("*").alias("session_count"),
        count("first_view").alias("viewed"),
        count("cart").alias("carted"),
        count_if(col("last_purchase") >= col("cart")).alias("purchased"),
    )
    return funnel.withColumn("conversion", try_divide("purchased", "viewed"))


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Find sessions with a cart but no purchase, and the user's next purchase on any platform."""
    shopping_events = _shopping_events(silver, "platform")
    abandoned = (
        with_session_start(shopping_events)
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("add_to_cart_count"),
            F.max("event_timestamp").alias("last_cart_at"),
            bool_or(is_action("purchase")).alias("bought"),
        )
        .filter(~col("bought"))
        .drop("bought")
    )
    purchases = (
        shopping_events.filter(is_action("purchase"))
        .select("user_id", col("event_timestamp").alias("next_purchase_at"))
        .distinct()
    )
    timestamp_columns = ("last_cart_at", "next_purchase_at")
    matched = asof_join(
        abandoned, purchases, ["user_id"], *timestamp_columns, forward=True
    )
    return matched.withColumn(
        "seconds_to_purchase", seconds_between(*timestamp_columns)
    )


def purchase_attribution(silver: DataFrame) -> DataFrame:
    """Attribute each purchase to the page of the user's latest cart event, or null if none."""
    shopping_events = _shopping_events(
        silver, strip_query_and_fragment("uri").alias("page")
    )
    carts = (
        shopping_events.filter(is_action("add_to_cart"))
        .groupBy("user_id", col("event_timestamp").alias("carted_at"))
        .agg(F.min("page").alias("page"))
    )
    purchases = (
        shopping_events.filter(is_action("purchase"))
        .groupBy("user_id", "event_timestamp")
        .count()
    )
    weighted_delay = seconds_between("carted_at", "event_timestamp").cast(
        "double"
    ) * col("count")
    return (
        asof_join(purchases, carts, ["user_id"], "event_timestamp", "carted_at")
        .groupBy("page")
        .agg(
            F.sum("count").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            (F.sum(weighted_delay) / F.sum("count")).alias("avg_seconds"),
        )
    )


def carts_before_purchases(
    purchases: DataFrame, carts: DataFrame, lookback: int = CART_LOOKBACK_SECONDS
) -> DataFrame:
    """Count the user's cart events in the `lookback` seconds up to each purchase, bounds inclusive.

    A running sum avoids a range join: each cart event adds 1 at its timestamp and subtracts 1 on
    expiry. The sum is partitioned into time buckets of `lookback` seconds. Cart events are
    replicated into the next bucket, so each bucket is bounded in size and computed independently.
    """
    epoch_seconds = unix_seconds("event_timestamp")
    event_bucket = floor(epoch_seconds / lookback)

    def build_delta(bucket_offset: int, effective_at: Column, change: int) -> Column:
        bucket = (event_bucket + bucket_offset).alias("slice")
        return struct(bucket, effective_at.alias("second"), lit(change).alias("change"))

    cart_deltas = array(
        build_delta(0, epoch_seconds, 1),
        build_delta(1, epoch_seconds, 1),
        build_delta(1, epoch_seconds + lookback + 1, -1),
    )
    deltas = carts.select("user_id", inline(cart_deltas)).unionByName(
        purchases.select("user_id", inline(array(build_delta(0, epoch_seconds, 0))))
    )
    running_window = Window.partitionBy("user_id", "slice").orderBy("second")
    counts = (
        deltas.groupBy("user_id", "slice", "second")
        .agg(
            F.sum("change").alias("net"),
            bool_or(col("change") == 1).alias("has_cart"),
            bool_or(col("change") == 0).alias("has_purchase"),
        )
        .withColumn("cart_events", F.sum("net").over(running_window))
        .withColumn(
            "last_cart",
            F.max(when(col("has_cart"), col("second"))).over(running_window),
        )
        .filter("has_purchase")
    )
    last_cart_at = when(col("cart_events") > 0, timestamp_seconds("last_cart"))
    matched = null_safe_join(
        purchases.withColumn("second", epoch_seconds), counts, ["user_id", "second"]
    )
    return matched.select(
        "event_id",
        "user_id",
        "uri",
        col("event_timestamp").alias("purchased_at"),
        "cart_events",
        last_cart_at.alias("last_cart_at"),
    )


def _action_timestamp(action: str) -> Column:
    return when(is_action(action), col("event_timestamp"))


def _shopping_events(silver: DataFrame, extra_column: Column | str) -> DataFrame:
    """Stage the small cart and purchase subset of silver, since it is read several times."""
    shopping_events = silver.filter(is_shopping_event())
    return stage(
        shopping_events.select("user_id", "event_timestamp", "event_type", extra_column)
    )

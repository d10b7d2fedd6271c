"""Predict whether a session contains a purchase from its non-purchase events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, when

from clickmill.functions.clock import (
    SESSION_SECONDS,
    timestamp_literal,
    seconds_between,
)
from clickmill.functions.events import ACTIONS, is_action
from clickmill.models.classifier import fit_probability
from clickmill.plans.gold import with_session_start
from clickmill.session import stage
from clickmill.tables import SESSION_KEY


def predict_purchase_probability(silver: DataFrame, train_before: date) -> DataFrame:
    """Train on sessions before `train_before` and predict `purchase_probability` for the rest."""
    features = _session_features()
    sessions = stage(
        with_session_start(silver)
        .groupBy(*SESSION_KEY)
        .agg(
            bool_or(is_action("purchase")).cast("int").alias("has_purchase"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
        .fillna(0.0, list(features))
    )
    is_training = col("session_start") < timestamp_literal(train_before)
    probability = fit_probability(
        sessions.filter(is_training), list(features), "has_purchase"
    )
    return sessions.filter(~is_training).select(
        *SESSION_KEY, "has_purchase", probability.alias("purchase_probability")
    )


def _session_features() -> dict[str, Column]:
    """Return per-session feature aggregates, excluding purchase events to avoid target leakage."""
    is_browsing = ~is_action("purchase")
    offset = seconds_between("session_start", "event_timestamp")
    first_offset = F.min(when(is_browsing, offset))
    last_offset = F.max(when(is_browsing, offset))
    last_cart_offset = F.max(when(is_action("add_to_cart"), offset))
    action_counts = {
        f"{action}_events": log1p(count_if(is_action(action)))
        for action in ACTIONS
        if action != "purchase"
    }
    return {
        **action_counts,
        "on_mobile": col("platform") == "mobile",
        "no_browsing": first_offset.isNull(),
        "has_cart": last_cart_offset.isNotNull(),
        "ends_with_cart": last_cart_offset == last_offset,
        # A visit that spans a session window boundary may have its purchase in the adjacent window.
        "time_before": log1p(first_offset),
        "time_after": log1p(SESSION_SECONDS - last_offset),
        "time_after_cart": log1p(last_offset - last_cart_offset),
    }

"""Infer missing session platforms (web or mobile) from the entry host, actions and user."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, log1p, struct, when

from clickmill.functions.clock import timestamp_literal
from clickmill.functions.events import ACTIONS, extract_host, is_action
from clickmill.models.classifier import fit_probability
from clickmill.operators.joins import null_safe_join
from clickmill.plans.gold import with_session_start
from clickmill.session import stage
from clickmill.tables import SESSION_KEY


def infer_platforms(silver: DataFrame, train_before: date) -> DataFrame:
    """Predict the platform for sessions with a null platform and for a labelled holdout set.

    Labelled sessions from `train_before` onwards are excluded from training, so they can be used
    to evaluate the predictions.
    """
    action_counts = {
        f"{action}_events": log1p(count_if(is_action(action))) for action in ACTIONS
    }
    entry_host = F.min(struct("event_timestamp", extract_host("uri").alias("host")))[
        "host"
    ]
    platform = col("platform")
    is_known = platform.isin("web", "mobile")
    is_training = is_known & (col("session_start") < timestamp_literal(train_before))
    sessions = stage(
        with_session_start(silver)
        .groupBy(*SESSION_KEY)
        .agg(
            entry_host.alias("host"),
            *(count.alias(name) for name, count in action_counts.items()),
        )
        .filter(platform.isNull() | is_known)
        .withColumn("is_mobile", when(is_training, (platform == "mobile").cast("int")))
    )
    encoded = sessions
    for column in ("host", "user_id"):
        encoded = _with_mobile_log_odds(encoded, sessions, column)
    encoded = stage(encoded)

    has_label = col("is_mobile").isNotNull()
    features = [*action_counts, "host_odds", "user_id_odds"]
    probability = fit_probability(encoded.filter(has_label), features, "is_mobile")
    return encoded.filter(~has_label).select(
        *SESSION_KEY,
        probability.alias("mobile_probability"),
        when(probability >= 0.5, "mobile").otherwise("web").alias("predicted_platform"),
    )


def _with_mobile_log_odds(df: DataFrame, sessions: DataFrame, column: str) -> DataFrame:
    """Target-encode `column` as the smoothed log odds of mobile among the training sessions.

    The encoding is leave-one-out: a training row's own label is excluded to avoid target leakage.
    """
    mobile, web = (col("is_mobile").eqNullSafe(label).cast("int") for label in (1, 0))
    label_counts = sessions.groupBy(column).agg(
        F.sum(mobile).alias("mobile"), F.sum(web).alias("web")
    )
    log_odds = log((col("mobile") - mobile + 1) / (col("web") - web + 1))
    joined = null_safe_join(df, label_counts, [column])
    return joined.select(*df.columns, log_odds.alias(f"{column}_odds"))

"""Acquisition and conversion reports for entry pages, campaigns and search terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from clickmill.functions.events import (
    is_action,
    strip_query_and_fragment,
    extract_query_parameter,
)
from clickmill.operators.joins import null_safe_join
from clickmill.plans.gold import with_session_start
from clickmill.plans.navigation import EVENT_ORDER
from clickmill.session import stage
from clickmill.tables import SESSION_KEY


def entry_pages(silver: DataFrame) -> DataFrame:
    """Compute session, bounce (single-event session) and purchase metrics per entry page."""
    sessions = (
        with_session_start(silver)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(struct(*EVENT_ORDER))["uri"].alias("uri"),
            (count("*") == 1).alias("bounced"),
            bool_or(is_action("purchase")).alias("bought"),
        )
    )
    session_count = count("*")
    bounces = count_if("bounced")
    conversions = count_if("bought")
    return sessions.groupBy(strip_query_and_fragment("uri").alias("page")).agg(
        session_count.alias("session_count"),
        bounces.alias("bounces"),
        conversions.alias("purchasing_sessions"),
        (bounces / session_count).alias("bounce_rate"),
        (conversions / session_count).alias("purchase_rate"),
    )


def has_query_or_is_purchase() -> Column:
    """Return a filter for the small subset of events used by campaign and search term reports."""
    return col("uri").contains("?") | is_action("purchase")


def campaign_conversion(silver: DataFrame) -> DataFrame:
    """Compute `conversions_by_label` for the `campaign` URL query parameter."""
    return conversions_by_label(
        silver, "campaign", extract_query_parameter("uri", "campaign")
    )


def search_term_conversion(silver: DataFrame) -> DataFrame:
    """Compute `conversions_by_label` for the `q` URL query parameter of search events."""
    term = when(is_action("search"), extract_query_parameter("uri", "q"))
    return conversions_by_label(silver, "search_term", term)


def conversions_by_label(
    silver: DataFrame, label_name: str, label: Column
) -> DataFrame:
    """Compute reach and conversion metrics for each value of `label`, aliased as `label_name`.

    A session is attributed to every label value it contains. It counts as converted if it has a
    purchase at or after the second of its first touch with that value.
    """
    events = stage(
        with_session_start(silver)
        .filter(label.isNotNull() | is_action("purchase"))
        .select(*SESSION_KEY, "event_type", "event_timestamp", label.alias(label_name))
    )
    first_touches = (
        events.dropna(subset=[label_name])
        .groupBy(*SESSION_KEY, label_name)
        .agg(count("*").alias("events"), F.min("event_timestamp").alias("met_at"))
    )
    last_purchases = (
        events.filter(is_action("purchase"))
        .groupBy(*SESSION_KEY)
        .agg(F.max("event_timestamp").alias("bought_at"))
    )
    session_count = count("*")
    conversions = count_if(col("bought_at") >= col("met_at"))
    return (
        null_safe_join(first_touches, last_purchases, SESSION_KEY, "left")
        .groupBy(label_name)
        .agg(
            F.sum("events").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
            session_count.alias("session_count"),
            conversions.alias("purchasing_sessions"),
            (conversions / session_count).alias("purchase_rate"),
        )
    )

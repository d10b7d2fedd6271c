"""Audit and analytics reports that depend only on a daily job's stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmill.jobs.daily import DailyJob
from clickmill.models import anomalies, segments
from clickmill.plans import (
    acquisition,
    audits,
    conversion,
    dashboard,
    engagement,
    gold,
    identity,
    monitoring,
    navigation,
    sketches,
)
from clickmill.plans.navigation import SessionPaths

# Maps each report name to its function and input tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "expectation_metrics": (audits.expectation_metrics, ("raw", "bronze")),
    "source_file_lineage": (audits.file_lineage, ("raw", "bronze", "silver")),
    "duplicate_delivery_audit": (audits.duplicate_deliveries, ("bronze",)),
    "reused_event_ids": (audits.reused_event_ids, ("bronze",)),
    "arrival_lateness": (audits.arrival_lateness, ("bronze",)),
    "rejected_action_spellings": (monitoring.rejected_actions, ("raw",)),
    "approx_heavy_users": (sketches.heavy_users, ("raw",)),
    "exact_dashboard_measures": (dashboard.exact_measures, ("silver",)),
    "user_engagement": (engagement.user_engagement, ("sessions",)),
    "inactivity_sessions": (engagement.visits, ("session_summaries",)),
    "weekly_retention": (engagement.weekly_retention, ("silver",)),
    "rolling_active_users": (engagement.rolling_active_users, ("silver",)),
    "purchase_rate_trend": (conversion.purchase_rate_trend, ("sessions",)),
    "session_funnel": (conversion.session_funnel, ("silver",)),
    "abandoned_carts": (conversion.abandoned_carts, ("silver",)),
    "purchase_attribution": (conversion.purchase_attribution, ("silver",)),
    "entry_page_performance": (acquisition.entry_pages, ("silver",)),
    "campaign_conversion": (acquisition.campaign_conversion, ("silver",)),
    "search_term_conversion": (acquisition.search_term_conversion, ("silver",)),
    "top_pages_per_day": (navigation.top_pages_per_day, ("silver",)),
    "action_transitions": (navigation.action_transitions, ("session_paths",)),
    "page_importance": (navigation.page_importance, ("session_paths",)),
    "purchase_probability_by_page": (
        navigation.purchase_probability_by_page,
        ("session_paths",),
    ),
    "linked_user_ids": (identity.linked_users, ("silver",)),
    "user_segments": (segments.user_segments, ("silver",)),
    "unusual_session_detection": (anomalies.unusual_sessions, ("silver",)),
}


def run_report(job: DailyJob, name: str) -> DataFrame:
    """Run one of the `REPORTS` against the job's current tables. No access policy is applied."""

    def read_session_paths() -> SessionPaths:
        silver = job.silver.read()
        return SessionPaths(silver, navigation.has_skewed_sessions(silver))

    readers = {
        "raw": job.raw.read,
        "bronze": job.bronze.read,
        "silver": job.silver.read,
        "sessions": job.sessions.read,
        "session_summaries": lambda: gold.session_summaries(job.silver.read()),
        "session_paths": read_session_paths,
    }
    report, tables = REPORTS[name]
    return report(*(readers[table]() for table in tables))

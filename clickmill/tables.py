"""The data model: the landing event schema and the five raw, bronze, silver and gold tables."""

from __future__ import annotations

from clickmill.sources.warehouse import TableSpec

# Landing event schema. All fields are nullable; event_date is in epoch seconds.
EVENT_FIELDS = {
    "user_id": "string",
    "platform": "string",
    "event_date": "bigint",
    "action": "string",
    "uri": "string",
    "event_id": "string",
    "file_index": "int",
    "generation_time": "timestamp",
}

SESSION_KEY = ("user_id", "platform", "session_start")

RAW_EVENTS = TableSpec(
    name="raw_events",
    columns={**EVENT_FIELDS, "source_filename": "string"},
    comment="Every landed record, unchecked, with the file that brought it",
    quality="raw",
)

BRONZE_EVENTS = TableSpec(
    name="bronze_events",
    columns={
        **RAW_EVENTS.columns,
        "ingestion_timestamp": "timestamp",
        "load_date": "date",
        "event_timestamp": "timestamp",
    },
    comment="Records that name a user, an action and a time; repeats included",
    quality="bronze",
)

# Deduplication leaves each file sorted by time, so date filters benefit from data skipping. Date
# partitioning is opt-in: it adds a second shuffle and a partition for every bad device date.
SILVER_EVENTS = TableSpec(
    name="silver_events",
    columns={
        "event_id": "string",
        "user_id": "string",
        "event_type": "string",
        "event_timestamp": "timestamp",
        "event_date": "date",
        "uri": "string",
        "platform": "string",
        "file_index": "int",
        "row_hash": "string",
        "source_filename": "string",
        "ingestion_timestamp": "timestamp",
        "load_date": "date",
    },
    comment="Each valid event once, however often it was delivered",
    quality="silver",
    key=("row_hash",),
)

# Silver columns excluding load time metadata, which differs between rebuilds of the same events.
SILVER_CONTENT = {
    name: data_type
    for name, data_type in SILVER_EVENTS.columns.items()
    if name not in ("ingestion_timestamp", "load_date")
}

USER_SESSIONS = TableSpec(
    name="gold_user_sessions",
    columns={
        "user_id": "string",
        "platform": "string",
        "session_status": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "session_duration_seconds": "bigint",
        "event_count": "bigint",
        "unique_actions": "bigint",
        "purchase_count": "bigint",
        "add_to_cart_count": "bigint",
    },
    comment="What each user did on each platform in each half hour of the clock",
    quality="gold",
    key=SESSION_KEY,
    sort_by=("session_start",),
)

DAILY_ACTIONS = TableSpec(
    name="gold_daily_actions",
    columns={
        "event_date": "date",
        "event_type": "string",
        "event_count": "bigint",
        "unique_users": "bigint",
        "total_daily_events": "bigint",
        "action_share_pct": "decimal(5,2)",
    },
    comment="Events, distinct users and share of the day for each day and action",
    quality="gold",
    key=("event_date", "event_type"),
    sort_by=("event_date", "event_type"),
)

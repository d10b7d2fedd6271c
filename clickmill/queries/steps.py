"""Individual raw-to-gold transformations, exposed as queries for tracing metric lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.clock import SESSION_SECONDS, from_epoch, add_seconds
from clickmill.operators.expectations import filter_valid_rows
from clickmill.plans import gold, layers
from clickmill.queries import inputs
from clickmill.queries.audits import ACTIONS_SQL, FIRST_QUARTER
from clickmill.queries.inputs import LAYERS_SQL, LOAD_CLOCK_SQL
from clickmill.queries.security import IS_RECENT_SQL, MASKED_URI_SQL, MASKED_USER_SQL
from clickmill.security.policies import EVENT_MASKS, first_visible_day
from clickmill.tables import SESSION_KEY, SILVER_EVENTS

SESSION_KEY_SQL = ", ".join(SESSION_KEY)


def bronze_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records with a non-null user ID, action and event time."""
    return filter_valid_rows(inputs.raw(spark, data_dir), layers.BRONZE_RULES)


BRONZE_REQUIRED_FIELDS_SQL = f"""{LAYERS_SQL}
SELECT * FROM raw WHERE user_id IS NOT NULL AND action IS NOT NULL AND event_date IS NOT NULL"""


def expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that pass the bronze rules and the optional time range rule."""
    return filter_valid_rows(
        inputs.raw(spark, data_dir), (*layers.BRONZE_RULES, FIRST_QUARTER.rule)
    )


EXPECT_OR_DROP_SQL = f"""{BRONZE_REQUIRED_FIELDS_SQL}
AND event_date >= {FIRST_QUARTER.start} AND event_date < {FIRST_QUARTER.end}"""


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingestion timestamp and load date to each raw record."""
    return layers.with_audit_columns(inputs.raw(spark, data_dir), inputs.LOAD_CLOCK)


AUDIT_COLUMNS_SQL = f"""{LAYERS_SQL}
SELECT *, {LOAD_CLOCK_SQL} AS ingestion_timestamp, {LOAD_CLOCK_SQL}::DATE AS load_date FROM raw"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's epoch seconds to a timestamp, or null if out of range."""
    timestamp = from_epoch("event_date").alias("event_timestamp")
    return inputs.raw(spark, data_dir).select("event_id", "event_date", timestamp)


EPOCH_TO_TIMESTAMP_SQL = """
SELECT event_id, event_date,
       make_timestamp(1000000 * if(event_date BETWEEN -62135596800 AND 253402300799,
                                   event_date, NULL)) AS event_timestamp
FROM delivered_events"""


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project bronze rows to the silver schema, before deduplication and validation."""
    return layers.as_events(inputs.bronze(spark, data_dir)).select(
        *SILVER_EVENTS.columns
    )


SILVER_PROJECTION_SQL = f"{LAYERS_SQL} SELECT * EXCLUDE (generation_time) FROM copies"


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date derived from each bronze row's timestamp."""
    return silver_projection(spark, data_dir).select(
        "event_id", "event_timestamp", "event_date"
    )


EVENT_DAY_SQL = f"{LAYERS_SQL} SELECT event_id, event_timestamp, event_date FROM copies"


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content hash and source file of each bronze row."""
    return silver_projection(spark, data_dir).select(
        "event_id", "source_filename", "row_hash"
    )


ROW_HASH_SQL = f"{LAYERS_SQL} SELECT event_id, source_filename, row_hash FROM copies"


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events before silver validation, keeping the first occurrence of each."""
    return layers.deduplicate(silver_projection(spark, data_dir))


DEDUP_EVENTS_SQL = f"{LAYERS_SQL} SELECT * FROM first_copies"


def valid_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events whose action is one of the six allowed values."""
    return filter_valid_rows(dedup_events(spark, data_dir), [layers.VALID_ACTION])


VALID_ACTION_SQL = f"{DEDUP_EVENTS_SQL} WHERE event_type IN {ACTIONS_SQL}"


def silver_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with a non-null event ID and URI."""
    return filter_valid_rows(
        dedup_events(spark, data_dir), layers.SILVER_REQUIRED_FIELDS
    )


SILVER_REQUIRED_FIELDS_SQL = (
    f"{DEDUP_EVENTS_SQL} WHERE event_id IS NOT NULL AND uri IS NOT NULL"
)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each silver event to a 30-minute tumbling window."""
    events = gold.with_session_start(inputs.silver(spark, data_dir))
    session_end = add_seconds("session_start", SESSION_SECONDS).alias("session_end")
    return events.select("row_hash", "event_timestamp", "session_start", session_end)


TUMBLING_WINDOW_SQL = f"""{LAYERS_SQL}
SELECT row_hash, event_timestamp, session_start, session_start + INTERVAL 30 MINUTE AS session_end
FROM session_events"""


def session_event_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first and last event timestamps, which the session table omits."""
    summaries = gold.session_summaries(inputs.silver(spark, data_dir))
    return summaries.select(*SESSION_KEY, "first_event", "last_event")


SESSION_EVENT_SPAN_SQL = f"""{LAYERS_SQL}
SELECT {SESSION_KEY_SQL}, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM session_events GROUP BY ALL"""


def session_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end of each session's tumbling window."""
    return _select_session_metrics(spark, data_dir, "session_end")


SESSION_BOUNDS_SQL = f"{LAYERS_SQL} SELECT {SESSION_KEY_SQL}, session_end FROM sessions"


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration in seconds, from its first event to its last."""
    return _select_session_metrics(spark, data_dir, "session_duration_seconds")


SESSION_DURATION_SQL = f"""{LAYERS_SQL}
SELECT {SESSION_KEY_SQL}, session_duration_seconds FROM sessions"""


def session_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count for each session."""
    return _select_session_metrics(spark, data_dir, "event_count")


SESSION_EVENT_COUNT_SQL = (
    f"{LAYERS_SQL} SELECT {SESSION_KEY_SQL}, event_count FROM sessions"
)


def session_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's status (active or passive)."""
    return _select_session_metrics(spark, data_dir, "session_status")


SESSION_STATUS_SQL = (
    f"{LAYERS_SQL} SELECT {SESSION_KEY_SQL}, session_status FROM sessions"
)


def session_unique_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct actions in each session."""
    return _select_session_metrics(spark, data_dir, "unique_actions")


SESSION_UNIQUE_ACTIONS_SQL = (
    f"{LAYERS_SQL} SELECT {SESSION_KEY_SQL}, unique_actions FROM sessions"
)


def session_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase and add-to-cart counts for each session."""
    return _select_session_metrics(
        spark, data_dir, "purchase_count", "add_to_cart_count"
    )


SESSION_ACTION_COUNTS_SQL = f"""{LAYERS_SQL}
SELECT {SESSION_KEY_SQL}, purchase_count, add_to_cart_count FROM sessions"""


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by date and action."""
    return gold.daily_action_counts(inputs.silver(spark, data_dir))


DAILY_ACTION_COUNTS_SQL = f"""{LAYERS_SQL}
SELECT event_date, event_type, event_count, unique_users FROM daily"""


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date with its total event count."""
    return (
        inputs.daily(spark, data_dir)
        .select("event_date", "total_daily_events")
        .distinct()
    )


DAILY_TOTALS_SQL = f"""{LAYERS_SQL}
SELECT event_date, count(*) AS total_daily_events FROM silver GROUP BY ALL"""


def attach_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and daily total used to compute each action's share."""
    return inputs.daily(spark, data_dir).drop("unique_users", "action_share_pct")


ATTACH_DAILY_TOTALS_SQL = f"""{LAYERS_SQL}
SELECT event_date, event_type, event_count, total_daily_events FROM daily"""


def action_share_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's percentage of the daily event total."""
    return inputs.daily(spark, data_dir).select(
        "event_date", "event_type", "action_share_pct"
    )


ACTION_SHARE_PCT_SQL = (
    f"{LAYERS_SQL} SELECT event_date, event_type, action_share_pct FROM daily"
)


def daily_actions_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table sorted by date and action, without materializing it."""
    return gold.sort_by_date(inputs.daily(spark, data_dir))


DAILY_ACTIONS_SORTED_SQL = (
    f"{LAYERS_SQL} SELECT * FROM daily ORDER BY event_date, event_type"
)


def recent_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each daily row passes the row filter for unprivileged readers."""
    is_visible = col("event_date") >= first_visible_day(f"DATE '{inputs.TODAY}'")
    return inputs.daily(spark, data_dir).withColumn("visible", is_visible)


RECENT_ROWS_FILTER_SQL = f"{LAYERS_SQL} SELECT *, {IS_RECENT_SQL} AS visible FROM daily"


def mask_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw user ID with its pseudonymized value."""
    return _select_with_masked_value(spark, data_dir, "user_id")


MASK_USER_ID_SQL = f"SELECT user_id, {MASKED_USER_SQL} AS masked FROM delivered_events"


def mask_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event ID with its masked value, which is constant even for nulls."""
    return _select_with_masked_value(spark, data_dir, "event_id")


MASK_EVENT_ID_SQL = "SELECT event_id, 'REDACTED' AS masked FROM delivered_events"


def mask_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw URI with its masked value: host only, or null if it has no valid host."""
    return _select_with_masked_value(spark, data_dir, "uri")


MASK_URI_SQL = f"SELECT uri, {MASKED_URI_SQL} AS masked FROM delivered_events"


def _select_session_metrics(
    spark: SparkSession, data_dir: str, *figures: str
) -> DataFrame:
    return inputs.sessions(spark, data_dir).select(*SESSION_KEY, *figures)


def _select_with_masked_value(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    masked = EVENT_MASKS[column].apply(column)
    return inputs.raw(spark, data_dir).select(column, masked.alias("masked"))

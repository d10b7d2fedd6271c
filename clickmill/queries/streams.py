"""Queries that incrementally update tables from the event stream.

Raw records are replayed in arrival order. Jobs that update their tables are stopped after each
replay batch and resume from their checkpoints for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.events import ACTIONS
from clickmill.jobs import incremental
from clickmill.jobs.silver_log import Delivery, UnorderedSilverLog
from clickmill.plans.layers import to_bronze
from clickmill.queries import inputs
from clickmill.queries.analytics import INACTIVITY_SESSIONS_SQL
from clickmill.queries.inputs import (
    DELIVERED_SQL,
    LAYERS_SQL,
    LAYERS_TEMPLATE,
    LOAD_CLOCK_SQL,
)
from clickmill.sources.deliveries import DeliveryTable, UpsertTable
from clickmill.sources.warehouse import Warehouse
from clickmill.streaming.closed_sessions import CLOSED_SESSIONS, close_sessions
from clickmill.streaming.ingest import RULE_METRICS, monitor_rules, start_bronze
from clickmill.streaming.micro_batches import Update, apply_incremental_updates
from clickmill.streaming.replay import in_arrival_order, replay
from clickmill.tables import DAILY_ACTIONS, SILVER_CONTENT, USER_SESSIONS


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid event to silver once, regardless of how late its duplicates arrive."""

    def append_new_events(warehouse: Warehouse, delivery: Delivery) -> None:
        silver = UnorderedSilverLog(warehouse)
        silver.append(silver.unseen(delivery), delivery.number)

    return (
        UnorderedSilverLog(_run_incremental_stream(spark, data_dir, append_new_events))
        .read()
        .select(*SILVER_CONTENT)
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the session table after each micro-batch; the final result matches a full refresh."""
    warehouse = _run_incremental_stream(
        spark, data_dir, incremental.update_sessions_in_any_order
    )
    return UpsertTable(warehouse, USER_SESSIONS).read()


STREAM_USER_SESSIONS_SQL = f"{LAYERS_SQL} SELECT * FROM sessions"


def stream_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily table after each micro-batch, with exact distinct user counts and shares."""
    warehouse = _run_incremental_stream(
        spark, data_dir, incremental.update_daily_actions_in_any_order
    )
    return UpsertTable(warehouse, DAILY_ACTIONS).read()


STREAM_DAILY_ACTIONS_SQL = f"{LAYERS_SQL} SELECT * FROM daily"


def stream_inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize with a 30-minute inactivity gap, merging sessions that a late event connects."""
    warehouse = _run_incremental_stream(spark, data_dir, incremental.update_visits)
    return UpsertTable(warehouse, incremental.VISITS).read()


STREAM_INACTIVITY_SESSIONS_SQL = f"""
SELECT user_id, platform, session_start, session_end, event_count, purchase_count
FROM ({INACTIVITY_SESSIONS_SQL})"""


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to the user's cart events in the prior 30 minutes, in any arrival order."""
    warehouse = _run_incremental_stream(
        spark, data_dir, incremental.update_cart_matches
    )
    return UpsertTable(warehouse, incremental.CART_MATCHES).read()


STREAM_CART_TO_PURCHASE_SQL = f"""{LAYERS_SQL}
SELECT p.event_id, p.user_id, p.uri, p.event_timestamp AS purchased_at,
       count(c.event_id) AS cart_events, max(c.event_timestamp) AS last_cart_at
FROM (FROM silver WHERE event_type = 'purchase') p
LEFT JOIN (FROM silver WHERE event_type = 'add_to_cart') c
  ON c.user_id = p.user_id
 AND c.event_timestamp BETWEEN p.event_timestamp - INTERVAL 30 MINUTE AND p.event_timestamp
GROUP BY ALL"""


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's running totals, first and last event timestamps, and latest action."""
    warehouse = _run_incremental_stream(spark, data_dir, incremental.update_user_totals)
    return UpsertTable(warehouse, incremental.USER_TOTALS).read()


STREAM_USER_TOTALS_SQL = f"""{LAYERS_SQL}
SELECT user_id, count(*) AS event_count,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       last(event_type ORDER BY event_timestamp, event_type) AS last_action
FROM silver GROUP BY user_id"""


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and maintain running pass and fail counts per rule and input batch."""
    warehouse = inputs.scratch_warehouse(spark)
    for stream in replay(inputs.raw(spark, data_dir)):
        bronze_query = start_bronze(warehouse, stream, inputs.LOAD_CLOCK)
        monitor_rules(warehouse, stream)
        bronze_query.awaitTermination()
    return UpsertTable(warehouse, RULE_METRICS).read()


STREAM_EXPECTATION_METRICS_SQL = """
SELECT file_index, rule_name, count(value) AS passed_rows, count(*) - count(value) AS failed_rows,
       failed_rows / count(*) AS failure_rate
FROM (SELECT file_index, unnest([user_id, action, event_date::VARCHAR]) AS value,
             unnest(['user_id_not_null', 'action_not_null', 'event_date_exists']) AS rule_name
      FROM delivered_events)
GROUP BY file_index, rule_name"""


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each session once, about an hour after it ends, dropping late or clock-skewed events."""
    warehouse = inputs.scratch_warehouse(spark)
    with in_arrival_order(inputs.raw(spark, data_dir)) as backlog:
        close_sessions(warehouse, backlog, inputs.LOAD_CLOCK)
    return DeliveryTable(warehouse, CLOSED_SESSIONS).read()


IS_TIMELY_SQL = (
    "event_date <= arrival + 300 AND arrival < floor(event_date / 1800) * 1800 + 5400"
)

# Event-time range of valid, on-time records. Assumes the backlog fits in one micro-batch.
FEED_CLOCK_SQL = f"""
SELECT min(event_date) AS earliest, max(event_date) AS latest
FROM (SELECT *, floor(epoch(least(generation_time, {LOAD_CLOCK_SQL}))) AS arrival
      FROM ({DELIVERED_SQL}))
WHERE generation_time || user_id || event_id || uri IS NOT NULL AND action IN {ACTIONS}
  AND {IS_TIMELY_SQL}"""

TIMELY_RECORDS_SQL = f"""
SELECT * EXCLUDE (arrival, earliest, latest)
FROM (SELECT *, if(generation_time IS NULL, least(greatest(event_date, earliest), latest),
                   floor(epoch(least(generation_time, {LOAD_CLOCK_SQL})))) AS arrival
      FROM ({DELIVERED_SQL}) JOIN ({FEED_CLOCK_SQL}) ON latest IS NOT NULL)
WHERE {IS_TIMELY_SQL}"""

STREAM_CLOSED_SESSIONS_SQL = f"""
{LAYERS_TEMPLATE.format(raw=TIMELY_RECORDS_SQL, clock=LOAD_CLOCK_SQL)}
SELECT * FROM sessions WHERE epoch(session_end) <= (SELECT latest - 3900 FROM ({FEED_CLOCK_SQL}))"""


def _run_incremental_stream(
    spark: SparkSession, data_dir: str, update: Update
) -> Warehouse:
    warehouse = inputs.scratch_warehouse(spark)
    for stream in replay(inputs.raw(spark, data_dir)):
        apply_incremental_updates(
            warehouse, to_bronze(stream, inputs.LOAD_CLOCK), update
        )
    return warehouse

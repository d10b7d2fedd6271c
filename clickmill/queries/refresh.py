"""Full and incremental refresh queries for the silver and gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.clock import timestamp_literal
from clickmill.jobs import incremental, refresh
from clickmill.jobs.silver_log import Delivery, SilverLog, merge_silver
from clickmill.operators.changes import as_inserts
from clickmill.plans import gold, revisions
from clickmill.plans.layers import to_bronze, to_silver
from clickmill.queries import inputs
from clickmill.queries.inputs import (
    DELIVERED_SQL,
    LAYERS_SQL,
    LAYERS_TEMPLATE,
    LOAD_CLOCK_SQL,
)
from clickmill.sources.deliveries import UpsertTable
from clickmill.sources.warehouse import SnapshotTable, StreamTable, Warehouse
from clickmill.streaming.ingest import start_bronze
from clickmill.streaming.micro_batches import Update
from clickmill.streaming.replay import replay
from clickmill.tables import BRONZE_EVENTS, DAILY_ACTIONS, USER_SESSIONS

# Cutoff for the initial load, which includes records delivered before this time.
EARLIER_LOAD = datetime(2024, 3, 1)

# Retention cutoff: files delivered before this time have expired.
RETAINED_FROM = datetime(2024, 1, 22)

IN_EARLIER_LOAD_SQL = f"coalesce(generation_time < TIMESTAMP '{EARLIER_LOAD}', true)"

EARLIER_LAYERS_SQL = LAYERS_TEMPLATE.format(
    raw=f"FROM ({DELIVERED_SQL}) WHERE {IN_EARLIER_LOAD_SQL}", clock=LOAD_CLOCK_SQL
)

RETAINED_LAYERS_SQL = LAYERS_TEMPLATE.format(
    raw=f"FROM ({DELIVERED_SQL}) WHERE coalesce(generation_time >= '{RETAINED_FROM}', true)",
    clock=LOAD_CLOCK_SQL,
)

TWO_LOAD_LAYERS_SQL = LAYERS_TEMPLATE.format(
    raw=DELIVERED_SQL,
    clock=f"if({IN_EARLIER_LOAD_SQL}, TIMESTAMP '{EARLIER_LOAD}', {LOAD_CLOCK_SQL})",
)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the silver table with one validated row per distinct event."""
    return refresh.refresh_silver(
        inputs.scratch_warehouse(spark), inputs.bronze(spark, data_dir)
    )


SILVER_EVENTS_SQL = f"{LAYERS_SQL} SELECT * FROM silver"


def gold_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the session table, aggregated by user, platform and 30-minute window."""
    return refresh.refresh_sessions(
        inputs.scratch_warehouse(spark), inputs.silver(spark, data_dir)
    )


GOLD_USER_SESSIONS_SQL = f"{LAYERS_SQL} SELECT * FROM sessions"


def gold_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily table and return it sorted by date and action."""
    warehouse = inputs.scratch_warehouse(spark)
    daily = refresh.refresh_daily_actions(warehouse, inputs.silver(spark, data_dir))
    return gold.sort_by_date(daily)


GOLD_DAILY_ACTIONS_SQL = (
    f"{LAYERS_SQL} SELECT * FROM daily ORDER BY event_date, event_type"
)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily table from the initial load, then overwrite it with a full refresh."""
    table = SnapshotTable(inputs.scratch_warehouse(spark), DAILY_ACTIONS)
    initial_delivery, _ = _split_into_deliveries(spark, data_dir)
    table.replace(gold.daily_actions(to_silver(initial_delivery.bronze)))
    return table.replace(inputs.daily(spark, data_dir))


MATERIALIZE_TABLE_SQL = GOLD_DAILY_ACTIONS_SQL


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session table by its fully qualified name, as a SQL client would."""
    warehouse = inputs.scratch_warehouse(spark)
    refresh.refresh_sessions(warehouse, inputs.silver(spark, data_dir))
    return spark.table(
        f"{spark.catalog.currentCatalog()}.{warehouse.name_of(USER_SESSIONS.name)}"
    )


TABLE_SCAN_SQL = GOLD_USER_SESSIONS_SQL


def late_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze in two runs with a full refresh after each, so late events update sessions."""
    warehouse = inputs.scratch_warehouse(spark)
    for stream in replay(inputs.raw(spark, data_dir), instalments=2):
        start_bronze(warehouse, stream, inputs.LOAD_CLOCK).awaitTermination()
        refresh.refresh_all(warehouse, StreamTable(warehouse, BRONZE_EVENTS).read())
    return SnapshotTable(warehouse, USER_SESSIONS).read()


LATE_EVENT_REFRESH_SQL = GOLD_USER_SESSIONS_SQL


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two deliveries into the silver table, inserting only new events from the second."""
    warehouse = _apply_two_deliveries(spark, data_dir, merge_silver)
    return SilverLog(warehouse).read()


SILVER_INCREMENTAL_MERGE_SQL = f"{TWO_LOAD_LAYERS_SQL} SELECT * FROM silver"


def late_event_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sessions from a second delivery and report each session's change type."""
    warehouse = _apply_two_deliveries(spark, data_dir, incremental.update_sessions)
    sessions = UpsertTable(warehouse, USER_SESSIONS)
    return revisions.session_revisions(sessions.read(through=1), sessions.read())


LATE_EVENT_SESSION_UPSERT_SQL = f"""
SELECT new.*,
       CASE WHEN old.event_count IS NULL THEN 'inserted'
            WHEN old.event_count < new.event_count THEN 'updated'
            ELSE 'unchanged' END AS change_type,
       old.event_count AS previous_event_count, old.session_status AS previous_status
FROM ({TWO_LOAD_LAYERS_SQL} FROM sessions) new
LEFT JOIN ({EARLIER_LAYERS_SQL} FROM sessions) old
  ON new.user_id = old.user_id AND new.session_start = old.session_start
 AND new.platform IS NOT DISTINCT FROM old.platform"""


def late_event_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the dates with new events in a second delivery and flag them in the result."""
    warehouse = _apply_two_deliveries(spark, data_dir, incremental.update_daily_actions)
    daily = UpsertTable(warehouse, DAILY_ACTIONS)
    return revisions.daily_revisions(daily.read(through=1), daily.read())


LATE_EVENT_DAILY_REFRESH_SQL = f"""
SELECT new.*, old.event_count AS previous_event_count,
       new.total_daily_events > coalesce(sum(old.event_count) OVER (PARTITION BY event_date), 0)
           AS day_refreshed
FROM ({LAYERS_SQL} FROM daily) new
LEFT JOIN ({EARLIER_LAYERS_SQL} FROM daily) old USING (event_date, event_type)"""


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver change feed between the initial load and a rebuild from retained files."""
    warehouse = inputs.scratch_warehouse(spark)
    for bronze in _build_bronze_snapshots(spark, data_dir):
        refresh.refresh_silver(warehouse, bronze)
    return refresh.publish_silver_changes(warehouse, since=1)


SILVER_CHANGE_FEED_SQL = f"""
WITH old AS ({EARLIER_LAYERS_SQL} SELECT * EXCLUDE (ingestion_timestamp, load_date) FROM silver),
new AS ({RETAINED_LAYERS_SQL} SELECT * EXCLUDE (ingestion_timestamp, load_date) FROM silver)
SELECT if(row_hash IN (SELECT row_hash FROM old), 'update_postimage', 'insert') AS change_type, *
FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT if(row_hash IN (SELECT row_hash FROM new), 'update_preimage', 'delete'), *
FROM (FROM old EXCEPT FROM new)"""


def daily_actions_from_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily table from the change feed after silver is rebuilt from retained files."""
    warehouse = inputs.scratch_warehouse(spark)
    initial_bronze, retained_bronze = _build_bronze_snapshots(spark, data_dir)
    initial_silver = refresh.refresh_silver(warehouse, initial_bronze)
    incremental.apply_silver_changes(warehouse, as_inserts(initial_silver), 1)
    refresh.refresh_silver(warehouse, retained_bronze)
    changes = refresh.publish_silver_changes(warehouse, since=1)
    incremental.apply_silver_changes(warehouse, changes, 2)
    return revisions.with_change_counts(
        UpsertTable(warehouse, DAILY_ACTIONS).read(), changes
    )


DAILY_ACTIONS_FROM_CHANGE_FEED_SQL = f"""
SELECT rebuilt.*, count(*) FILTER (change_type = 'insert') AS inserted_events,
       count(*) FILTER (change_type = 'delete') AS deleted_events
FROM ({RETAINED_LAYERS_SQL} FROM daily) rebuilt
LEFT JOIN ({SILVER_CHANGE_FEED_SQL}) USING (event_date, event_type)
GROUP BY ALL"""


def _null_generation_time_or(condition: Column) -> Column:
    return col("generation_time").isNull() | condition


def _split_into_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[Delivery, Delivery]:
    raw = inputs.raw(spark, data_dir)
    in_initial_load = _null_generation_time_or(
        col("generation_time") < timestamp_literal(EARLIER_LOAD)
    )
    return (
        Delivery(1, to_bronze(raw.filter(in_initial_load), EARLIER_LOAD)),
        Delivery(2, to_bronze(raw.filter(~in_initial_load), inputs.LOAD_CLOCK)),
    )


def _apply_two_deliveries(
    spark: SparkSession, data_dir: str, update: Update
) -> Warehouse:
    warehouse = inputs.scratch_warehouse(spark)
    for delivery in _split_into_deliveries(spark, data_dir):
        update(warehouse, delivery)
    return warehouse


def _build_bronze_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    initial_delivery, _ = _split_into_deliveries(spark, data_dir)
    is_retained = _null_generation_time_or(
        col("generation_time") >= timestamp_literal(RETAINED_FROM)
    )
    return initial_delivery.bronze, inputs.bronze(spark, data_dir).filter(is_retained)

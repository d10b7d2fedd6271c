"""Shared inputs for the named queries: layer loaders and date constants for the dataset."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.plans import gold
from clickmill.plans.layers import to_bronze, to_silver
from clickmill.session import make_scratch_folder
from clickmill.sources import datasets
from clickmill.sources.warehouse import Warehouse

# The data covers the first quarter of 2024. Fixed dates and times keep results deterministic.
FIRST_DAY = date(2024, 1, 1)
TODAY = date(2024, 3, 31)
LOAD_CLOCK = datetime(2024, 4, 1)

# The landing zone that `delivered_events` came from.
MAIN_LANDING_ROOT = "/landing/main/"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table by name."""
    _configure_session(spark)
    return datasets.load(spark, data_dir, name)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records from `delivered_events`."""
    return table(spark, data_dir, "delivered_events")


def raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw records directly from the `delivered_events` files."""
    _configure_session(spark)
    return datasets.stream(spark, data_dir, "delivered_events")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass bronze validation, computed on read."""
    return to_bronze(raw(spark, data_dir), LOAD_CLOCK)


def silver(spark: SparkSession, data_dir: str, only: Column | None = None) -> DataFrame:
    """Return valid, deduplicated events, computed on read. See `to_silver` for `only`."""
    return to_silver(bronze(spark, data_dir), only)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold user sessions, computed on read."""
    return gold.user_sessions(silver(spark, data_dir))


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold daily action aggregates, computed on read."""
    return gold.daily_actions(silver(spark, data_dir))


def main_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory listing of the main landing zone."""
    entries_df = table(spark, data_dir, "landing_entries")
    return entries_df.filter(entries_df.landing_root == MAIN_LANDING_ROOT)


def scratch_namespace() -> str:
    """Generate a unique name for a scratch namespace."""
    return f"scratch_{uuid.uuid4().hex}"


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts until the application exits."""
    return Warehouse(spark, scratch_namespace(), make_scratch_folder(spark))


def _configure_session(spark: SparkSession) -> None:
    # Dates and 30-minute windows are always computed in UTC, so display timestamps in UTC too.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


DELIVERED_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(generation_time)) AS generation_time)
FROM delivered_events"""

LOAD_CLOCK_SQL = f"TIMESTAMP '{LOAD_CLOCK}'"

# Query prefix that defines a CTE for every layer derived from `{raw}`.
LAYERS_TEMPLATE = """
WITH RECURSIVE raw AS ({raw}),
bronze AS (
    SELECT *, {clock} AS ingestion_timestamp, ingestion_timestamp::DATE AS load_date,
           make_timestamp(event_date * 1000000) AS event_timestamp
    FROM raw
    WHERE user_id IS NOT NULL AND action IS NOT NULL
      AND event_date BETWEEN -62135596800 AND 253402300799),
copies AS (
    SELECT event_id, user_id, action AS event_type, event_timestamp,
           event_timestamp::DATE AS event_date, uri, platform, file_index,
           sha256(concat_ws('|', event_id, user_id, event_timestamp::VARCHAR, action, uri))
               AS row_hash,
           source_filename, ingestion_timestamp, load_date, generation_time
    FROM bronze),
first_copies AS (
    SELECT * EXCLUDE (generation_time) FROM copies
    QUALIFY row_number() OVER (
        PARTITION BY row_hash
        ORDER BY ingestion_timestamp, file_index, source_filename, platform) = 1),
silver AS (
    SELECT * FROM first_copies
    WHERE event_id IS NOT NULL AND uri IS NOT NULL
      AND event_type IN ('click', 'pageview', 'scroll', 'add_to_cart', 'purchase', 'search')),
session_events AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, event_timestamp) AS session_start,
           regexp_extract(uri, '^[^?#]*') AS page
    FROM silver),
sessions AS (
    SELECT user_id, platform, if(count(*) >= 3, 'active', 'passive') AS session_status,
           session_start, session_start + INTERVAL 30 MINUTE AS session_end,
           date_diff('second', min(event_timestamp), max(event_timestamp))
               AS session_duration_seconds,
           count(*) AS event_count, count(DISTINCT event_type) AS unique_actions,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(*) FILTER (event_type = 'add_to_cart') AS add_to_cart_count
    FROM session_events GROUP BY user_id, platform, session_start),
daily AS (
    SELECT *, (event_count / total_daily_events * 100)::VARCHAR::DECIMAL(5, 2) AS action_share_pct
    FROM (SELECT event_date, event_type, count(*) AS event_count,
                 count(DISTINCT user_id) AS unique_users
          FROM silver GROUP BY ALL)
    JOIN (SELECT event_date, count(*) AS total_daily_events FROM silver GROUP BY ALL)
    USING (event_date))"""

LAYERS_SQL = LAYERS_TEMPLATE.format(raw=DELIVERED_SQL, clock=LOAD_CLOCK_SQL)

BATCH_NUMBERS_SQL = r"""
SELECT landing_root,
       CASE WHEN contains(entry_name, 'events_batch_') AND regexp_full_match(digits, '\d{1,18}')
            THEN TRY_CAST(digits AS BIGINT) END AS number
FROM (SELECT *, replace(regexp_extract(entry_name, '([^_]*?)/?$', 1), '.json', '') AS digits
      FROM landing_entries)"""
